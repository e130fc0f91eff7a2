"""Validation of landed data: rejected records and cursor cycles.

Rejected records and unreadable pages are quarantined with a reason rather
than failing the whole load; cursor cycles are reported per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.operators.pages import LINK_PAGE_KEY, PAGE_KEY

QUARANTINE_COLUMNS = ["tenant_id", "scan_id", "resource", "page", "record_pos", "reason"]
CYCLE_COLUMNS = ["tenant_id", "scan_id", "resource", "deal_id", "page", "next_cursor"]


def rejected(classified: DataFrame) -> DataFrame:
    """Quarantine rows: unreadable pages (null record_pos) and rejected records."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _cycles(pages: DataFrame, chain: list[str]) -> DataFrame:
    """Pages whose next cursor repeats a cursor seen earlier in their chain.

    Every cursor value is reduced to the first page of its chain where it
    occurs (as a page's cursor or next cursor); a page is flagged when its
    next cursor first occurred on an earlier page or equals its own cursor.
    This is one aggregate and one equi-join, never a pairwise comparison.
    """
    seen = (
        pages.select(*chain, F.col("cursor").alias("value"), "page")
        .unionByName(pages.select(*chain, F.col("next_cursor").alias("value"), "page"))
        .where(F.col("value").isNotNull())
        .groupBy(*chain, "value")
        .agg(F.min("page").alias("first_page"))
    )
    candidates = pages.where(F.col("next_cursor").isNotNull())
    joined = candidates.join(
        seen.withColumnRenamed("value", "next_cursor"), [*chain, "next_cursor"], "left"
    )
    repeated = (F.col("first_page") < F.col("page")) | (F.col("cursor") == F.col("next_cursor"))
    return joined.where(F.coalesce(repeated, F.lit(False)))


def cursor_cycles(raw_pages: DataFrame, association_pages: DataFrame) -> DataFrame:
    """Cursor cycles in page chains and in deal link continuation chains.

    Page chains are (tenant_id, scan_id, resource) with null deal_id; link
    chains are (tenant_id, scan_id, deal_id) reported under resource 'deals'.
    """
    pages = raw_pages.select(*PAGE_KEY, "cursor", "next_cursor").distinct()
    page_cycles = _cycles(pages, ["tenant_id", "scan_id", "resource"]).select(
        "tenant_id", "scan_id", "resource", F.lit(None).cast("string").alias("deal_id"),
        "page", "next_cursor",
    )
    links = association_pages.select(*LINK_PAGE_KEY, "cursor", "next_cursor").distinct()
    link_cycles = _cycles(links, ["tenant_id", "scan_id", "deal_id"]).select(
        "tenant_id", "scan_id", F.lit("deals").alias("resource"), "deal_id", "page", "next_cursor",
    )
    return page_cycles.unionByName(link_cycles).select(*CYCLE_COLUMNS)


def rejection_summary(rejections: DataFrame) -> DataFrame:
    """Per tenant, resource and reason: rejected records and the pages they sit on."""
    return rejections.groupBy("tenant_id", "resource", "reason").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.count_distinct("scan_id", "page").alias("pages"),
    )
