"""Deal-to-company links and their continuation pages.

A deal lists its first company links inline.  When the list is long, the
rest arrives as continuation pages (``association_pages``) keyed by tenant,
scan and deal.  The full list is the inline ids followed by every
continuation id ordered by page and position; repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.operators.pages import LINK_PAGE_KEY

_LINKS = "struct<results: array<struct<id: string>>>"


def continuation_links(association_pages: DataFrame) -> DataFrame:
    """One row per (tenant_id, scan_id, deal_id) with its continuation ids in order.

    ``cont_ids`` holds the ids (numbers as digits); ``cont_missing`` is true
    when some continuation link has no id.  Redelivered pages are identical
    copies and count once (a hash distinct, not a sort of the bodies).
    The collected list is one deal's own link list, never a whole tenant.
    """
    pages = association_pages.select(*LINK_PAGE_KEY, "body").distinct()
    links = pages.select(
        "tenant_id", "scan_id", "deal_id", "page",
        F.posexplode(F.from_json("body", _LINKS).getField("results")).alias("pos", "link"),
    ).select(
        "tenant_id", "scan_id", "deal_id",
        F.struct("page", "pos", F.col("link").getField("id").alias("id")).alias("entry"),
    )
    grouped = links.groupBy("tenant_id", "scan_id", "deal_id").agg(
        F.sort_array(F.collect_list("entry")).alias("entries"),
        F.max(F.col("entry.id").isNull()).alias("cont_missing"),
    )
    return grouped.select(
        "tenant_id", "scan_id", "deal_id",
        F.col("entries").getField("id").alias("cont_ids"),
        "cont_missing",
    )


def with_company_ids(records: DataFrame, continuation: DataFrame) -> DataFrame:
    """Adds ``company_ids`` (inline then continuation ids) and ``link_missing``.

    ``records`` carries ``inline_ids`` from parsing.  Only deals take part in
    the join; the continuation side is one row per continued deal, so it is
    small and adaptive execution broadcasts it once its size is measured.
    """
    cont = continuation.select(
        F.col("tenant_id").alias("_c_tenant"), F.col("scan_id").alias("_c_scan"),
        F.col("deal_id").alias("_c_deal"), "cont_ids", "cont_missing",
    )
    cond = (
        (F.col("resource") == "deals")
        & (F.col("tenant_id") == F.col("_c_tenant"))
        & (F.col("scan_id") == F.col("_c_scan"))
        & (F.col("id") == F.col("_c_deal"))
    )
    joined = records.join(cont, cond, "left")
    inline = F.coalesce(F.col("inline_ids"), F.array().cast("array<string>"))
    company_ids = F.concat(inline, F.coalesce(F.col("cont_ids"), F.array().cast("array<string>")))
    link_missing = F.exists(inline, lambda x: x.isNull()) | F.coalesce(F.col("cont_missing"), F.lit(False))
    return joined.withColumn("company_ids", company_ids).withColumn("link_missing", link_missing).drop(
        "_c_tenant", "_c_scan", "_c_deal", "cont_ids", "cont_missing"
    )
