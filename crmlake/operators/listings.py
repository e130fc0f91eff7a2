"""What page chains say beyond their records: what is gone, and where to fetch on.

A listing is one scan's pages of one resource, numbered from 0.  Every scan
lists all live records of a resource, whatever its watermark, so a record
that a later complete listing lacks no longer exists at the provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlake.functions import batch_identity
from crmlake.operators.current import RECORD_KEY
from crmlake.operators.incremental import WATERMARK_KEY
from crmlake.operators.normalize import listed_identity, with_variant
from crmlake.operators.pages import distinct_pages, unnest_pages

LISTING = ["tenant_id", "scan_id", "resource"]

#: States of a scan that may fetch on.
RESUMABLE = ["pending", "running", "pausing", "paused", "failed"]


def last_listed(elements: DataFrame) -> DataFrame:
    """When each record was last on a landed page, loaded from it or not."""
    known = with_variant(elements.where(F.col("record_pos").isNotNull()).select(*WATERMARK_KEY, "extracted_at", "record"))
    ids = known.select(*WATERMARK_KEY, "extracted_at", listed_identity(F.col("v")).alias("id"))
    return ids.where(F.col("id").isNotNull()).groupBy(*RECORD_KEY).agg(F.max("extracted_at").alias("last_listed_at"))


def last_complete(elements: DataFrame) -> DataFrame:
    """When the last complete listing of each tenant's resource began.

    Complete means that page numbers have no gap from 0, that the last page
    leads to no further one and that every body can be read.
    """
    pages = elements.where(F.coalesce("record_pos", F.lit(0)) == 0)  # one row for each page
    listings = pages.groupBy(*LISTING).agg(
        F.count(F.lit(1)).alias("pages"), F.max("page").alias("last"), F.min("page").alias("first"),
        F.bool_or("bad_body").alias("damaged"), F.max_by(F.col("next_cursor").isNull(), "page").alias("ended"),
        F.min_by("extracted_at", "page").alias("began"),
    )
    whole = (F.col("first") == 0) & (F.col("pages") == F.col("last") + 1) & F.col("ended") & ~F.col("damaged")
    return listings.where(whole).groupBy(*WATERMARK_KEY).agg(F.max("began").alias("complete_since"))


def reconcile_deletions(current: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """Every current record with the time it was last listed, and whether it is gone since.

    A record is deleted when a complete listing began after that time.
    Unfinished or damaged listings never delete anything.
    """
    elements = unnest_pages(distinct_pages(raw_pages, columns=("extracted_at", "body", "next_cursor")), keep_pages=True)
    found = current.select(*RECORD_KEY).join(last_listed(elements), RECORD_KEY, "left").join(last_complete(elements), WATERMARK_KEY, "left")
    gone = F.coalesce(F.col("complete_since") > F.col("last_listed_at"), F.lit(False))
    return found.select(*RECORD_KEY, "last_listed_at", gone.alias("deleted"))


def landed_prefixes(raw_pages: DataFrame) -> DataFrame:
    """Per scan and resource: the first page number that is missing, and the cursor that leads there."""
    pages = raw_pages.select("scan_id", "resource", "page", "next_cursor").distinct()
    number = F.row_number().over(Window.partitionBy("scan_id", "resource").orderBy("page")) - 1
    before_gap = pages.withColumn("number", number).where(F.col("page") == F.col("number"))
    return before_gap.groupBy("scan_id", "resource").agg(
        F.count(F.lit(1)).cast("int").alias("next_page"), F.max_by("next_cursor", "page").alias("cursor")
    )


def requested_chains(scan_log: DataFrame, status: DataFrame) -> DataFrame:
    """(scan_id, tenant_id, resource) of scans that may fetch on, with resources named on any of their log rows."""
    named = scan_log.select("scan_id", F.explode("resources").alias("resource")).distinct()
    return status.where(F.col("status").isin(RESUMABLE)).select("scan_id", "tenant_id").join(named, "scan_id")


def resume_points(chains: DataFrame, raw_pages: DataFrame, bounds: DataFrame) -> DataFrame:
    """Where each unfinished chain continues.

    A chain is finished when the pages landed without a gap end in one that
    leads no further.  ``repeated`` warns that the next cursor was used
    before in the chain, so that fetching on would go in circles.  ``bounds``
    has each chain's lower bound as ``watermark``.
    """
    points = chains.join(landed_prefixes(raw_pages), ["scan_id", "resource"], "left").withColumn("next_page", F.coalesce("next_page", F.lit(0)))
    open_chains = points.where((F.col("next_page") == 0) | F.col("cursor").isNotNull())
    used = raw_pages.where(F.col("cursor").isNotNull()).groupBy("scan_id", "resource", "cursor").agg(F.min("page").alias("used_on"))
    seen = open_chains.join(used, ["scan_id", "resource", "cursor"], "left")
    repeated: Column = F.coalesce(F.col("used_on") < F.col("next_page"), F.lit(False))
    identity = batch_identity(F.col("tenant_id"), F.col("scan_id"), F.col("resource"), F.col("next_page"))
    return seen.join(bounds.select(*LISTING, "watermark"), LISTING, "left").select(
        "scan_id", "tenant_id", "resource", "next_page", "cursor", identity.alias("batch_id"), "watermark", repeated.alias("repeated")
    )
