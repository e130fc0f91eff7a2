"""Scan ledgers: state, progress, summaries, listings and HTTP retry outcomes.

``scan_log`` is an append-only log of state changes; a scan's state is its
row with the greatest ``seq``.  Removed scans end with a tombstone row and
are left out of summaries and statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlake.functions.json_fields import PLAIN_NUMBER

SCAN_STATUS_COLUMNS = [
    "scan_id", "tenant_id", "status", "resources", "page_limit", "created_at",
    "changed_at", "error", "removed",
]

# Attempts allowed after the first: attempts 0..3 may be retried, attempt 4 is the last.
MAX_RETRIES = 4


def scan_status(scan_log: DataFrame) -> DataFrame:
    """One row per scan: its log row with the greatest ``seq``.

    Rows logged twice share (scan_id, seq) and are identical, so either copy
    may win.  A scan's log is small, and the window keeps only its top row.
    """
    w = Window.partitionBy("scan_id").orderBy(F.col("seq").desc())
    ranked = scan_log.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).select(*SCAN_STATUS_COLUMNS)


def live_scans(status: DataFrame) -> DataFrame:
    """Scans whose latest state is not a removal."""
    return status.where(~F.coalesce(F.col("removed"), F.lit(False)))


def resource_progress(status: DataFrame, page_log: DataFrame, stored: DataFrame) -> DataFrame:
    """Per live scan and requested resource: pages, rows kept, next cursor, done, newest.

    ``page_log`` has one row per distinct landed page (tenant_id, scan_id,
    resource, page, next_cursor, records, newest), as the ingest writes it;
    ``stored`` has the stored watermark per (tenant_id, resource).  Pages
    are reduced per chain (combined map-side) before joining the requested
    resources, and requested resources with no pages still get a row: 0
    pages and not done.
    """
    requested = live_scans(status).select(
        "scan_id", "tenant_id", F.explode("resources").alias("resource")
    )
    keys = ["tenant_id", "scan_id", "resource"]
    chains = page_log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pages"),
        F.max_by("next_cursor", "page").alias("next_cursor"),
        F.sum("records").alias("records"),
        F.max("newest").alias("newest_seen"),
    )
    joined = requested.join(chains, keys, "left").join(stored, ["tenant_id", "resource"], "left")
    n_pages = F.coalesce(F.col("pages"), F.lit(0)).cast("bigint")
    return joined.select(
        "scan_id", "tenant_id", "resource",
        n_pages.alias("pages"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        "next_cursor",
        ((n_pages > 0) & F.col("next_cursor").isNull()).alias("done"),
        F.greatest(F.when(n_pages > 0, F.col("newest_seen")), F.col("watermark")).alias("newest"),
    )


def scan_summary(status: DataFrame, progress: DataFrame) -> DataFrame:
    """Per live scan: latest status, rows kept and how many requested resources are done."""
    per_scan = progress.groupBy("scan_id").agg(
        F.sum("records").alias("records_extracted"),
        F.count(F.lit(1)).alias("resources_total"),
        F.count_if("done").alias("resources_done"),
        F.bool_and("done").alias("all_done"),
    )
    return live_scans(status).join(per_scan, "scan_id", "left").select(
        "scan_id", "tenant_id", "status",
        F.coalesce("records_extracted", F.lit(0)).cast("bigint").alias("records_extracted"),
        F.coalesce("resources_total", F.lit(0)).cast("bigint").alias("resources_total"),
        F.coalesce("resources_done", F.lit(0)).cast("bigint").alias("resources_done"),
        F.coalesce("all_done", F.lit(True)).alias("all_done"),
    )


def tenant_statistics(summary: DataFrame) -> DataFrame:
    """Per tenant and status: number of scans and rows kept."""
    return summary.groupBy("tenant_id", "status").agg(
        F.count(F.lit(1)).alias("scans"),
        F.sum("records_extracted").cast("bigint").alias("records_extracted"),
    )


def list_scans(summary: DataFrame, status: DataFrame, tenant_id: str, limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of a tenant's scans, newest first, with a 1-based ``rank``.

    ``limit`` is clamped to 1..100 and ``offset`` to at least 0.  The sort
    is a top-k of ``offset + limit`` rows (each partition keeps only its
    best rows), and ranks are numbered over that bounded result.
    """
    limit = min(max(int(limit), 1), 100)
    offset = max(int(offset), 0)
    rows = summary.where(F.col("tenant_id") == F.lit(tenant_id)).join(
        status.select("scan_id", "created_at"), "scan_id"
    )
    order = [F.col("created_at").desc(), F.col("scan_id").asc()]
    top = rows.orderBy(*order).limit(offset + limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") > offset).select(
        "rank", "scan_id", "status", "created_at", "records_extracted"
    )


#: States that a scan doesn't leave any more.
FINAL = ["completed", "failed", "cancelled"]


def scan_durations(status: DataFrame, raw_pages: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Per scan that isn't removed: seconds from its creation to its end, its pages and their rate.

    The rate counts from the scan's first request to its last landed page.
    """
    landed = raw_pages.groupBy("scan_id").agg(F.count_distinct("resource", "page").alias("pages"), F.max("extracted_at").alias("last"))
    asked = fetch_log.groupBy("scan_id").agg(F.min("requested_at").alias("first"))

    def seconds(start: str, end: str) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)

    rows = live_scans(status).where(F.col("status") != "removed").join(landed, "scan_id", "left").join(asked, "scan_id", "left")
    pages, span = F.coalesce("pages", F.lit(0)), seconds("first", "last")
    return rows.select(
        "scan_id", "tenant_id", "status", F.when(F.col("status").isin(FINAL), seconds("created_at", "changed_at")).alias("duration_seconds"),
        pages.cast("long").alias("pages"), F.when(span > 0, pages / (span / 60)).alias("pages_per_minute"),
    )


def _number(text: Column) -> Column:
    """A header value as a number when it is a plain decimal, blanks around allowed."""
    t = F.btrim(text, F.lit(" \t\r\n"))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def _http_date(text: Column) -> Column:
    """A date in one of the three forms that HTTP allows to an instant; the forms without a zone mean GMT."""
    t = F.regexp_replace(F.btrim(text, F.lit(" \t\r\n")), r"^[A-Za-z]+,?\s+", "")
    common = F.try_to_timestamp(t, F.lit("dd MMM yyyy HH:mm:ss z"))
    dashed = F.try_to_timestamp(t, F.lit("dd-MMM-yy HH:mm:ss z"))
    plain = F.concat(F.regexp_replace(t, r"\s+", " "), F.lit(" GMT"))
    return F.coalesce(common, dashed, F.try_to_timestamp(plain, F.lit("MMM d HH:mm:ss yyyy z")))


def retry_schedule(fetch_log: DataFrame) -> DataFrame:
    """Outcome of every HTTP attempt and the wait before the next one.

    Transport errors, 429 and 5xx are retryable; they are retried while the
    attempt number is below 4 and exhausted after.  A retry waits
    ``2^attempt`` seconds unless ``Retry-After`` gives seconds or an HTTP
    date, or, without it, the rate-limit interval header gives milliseconds.
    Negative waits become 0.
    """
    code = F.col("status_code")
    retryable = code.isNull() | (code == 429) | code.between(500, 599)
    attempt = F.col("attempt")
    outcome = (
        F.when(retryable & (attempt < MAX_RETRIES), F.lit("retry"))
        .when(retryable, F.lit("exhausted"))
        .when((code == 200) & F.col("error").isNull(), F.lit("ok"))
        .otherwise(F.lit("fatal"))
    )
    backoff = F.pow(F.lit(2.0), attempt)
    retry_after = F.col("retry_after")
    from_date = F.unix_micros(_http_date(retry_after)) - F.unix_micros(F.col("requested_at"))
    header_wait = (
        F.when(retry_after.isNotNull(),
               F.coalesce(_number(retry_after), from_date / F.lit(1e6), backoff))
        .otherwise(F.coalesce(_number(F.col("interval_ms")) / F.lit(1000.0), backoff))
    )
    wait = F.when(code.isNull(), backoff).otherwise(header_wait)
    return fetch_log.select(
        "request_id",
        outcome.alias("outcome"),
        F.when(outcome == "retry", F.greatest(wait, F.lit(0.0))).alias("wait_seconds"),
    )
