"""Per-tenant watermarks: the stored lower bound of each (tenant, resource).

The watermark log is append-only; the stored value of a key is its greatest
entry, so a later, lower append never lowers it.  A record is loaded when it
has no source time, its key has no watermark, or its source time is at or
after the watermark (equal times reload).

This is a stored bound that moves only when a scan completes, not Spark's
event-time ``withWatermark``: a busy tenant never moves a quiet tenant's
bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.operators.joins import broadcast_if_small

WATERMARK_KEY = ["tenant_id", "resource"]


def stored_watermarks(watermark_log: DataFrame) -> DataFrame:
    """One row per (tenant_id, resource) with its greatest logged watermark."""
    return watermark_log.groupBy(*WATERMARK_KEY).agg(F.max("watermark").alias("watermark"))


def join_watermarks(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Attaches each record's stored ``watermark`` (null when none).

    The stored table has one row per tenant and resource.  It is broadcast
    once its row count is checked against a bound; a table above the bound
    joins by sort-merge, where adaptive execution splits a hot tenant.
    """
    return records.join(broadcast_if_small(stored), WATERMARK_KEY, "left")


def is_kept(src_ts: Column, watermark: Column) -> Column:
    """The incremental filter: no source time, no bound, or at/after the bound."""
    return src_ts.isNull() | watermark.isNull() | (src_ts >= watermark)


def high_watermarks(chains: DataFrame, records: DataFrame, stored: DataFrame) -> DataFrame:
    """Newest source time per (tenant_id, scan_id, resource), seeded with the stored bound.

    ``chains`` lists every (tenant_id, scan_id, resource) with landed pages,
    so chains whose pages hold no usable record still appear; ``records``
    are parsed records with ``src_ts`` (kept and dropped alike; unparsable
    times carry none).  Records are reduced per chain map-side first.
    """
    keys = ["tenant_id", "scan_id", "resource"]
    newest = records.groupBy(*keys).agg(F.max("src_ts").alias("newest_seen"))
    return (
        chains.join(newest, keys, "left")
        .join(stored, WATERMARK_KEY, "left")
        .select(*keys, F.greatest("newest_seen", "watermark").alias("newest"))
    )


def scan_contributions(newest_per_chain: DataFrame, completed_scans: DataFrame) -> DataFrame:
    """Watermark candidates of completed scans: ``least(newest, created_at)``.

    ``newest_per_chain`` has (tenant_id, scan_id, resource, newest_seen) with
    the newest parsed source time of the scan's pages (null when none);
    ``completed_scans`` has (scan_id, tenant_id, resources, created_at) for
    scans with a 'completed' state.  Scans without source times add nothing,
    and only resources the scan requested count.
    """
    requested = completed_scans.select(
        "scan_id", "tenant_id", "created_at", F.explode("resources").alias("resource")
    )
    return (
        requested.join(newest_per_chain, ["tenant_id", "scan_id", "resource"], "inner")
        .where(F.col("newest_seen").isNotNull())
        .select(
            "tenant_id", "resource", "scan_id", "created_at",
            F.least("newest_seen", "created_at").alias("watermark"),
        )
    )


def commit_watermarks(stored: DataFrame, contributions: DataFrame) -> DataFrame:
    """Stored watermarks after committing: the greatest of old and new candidates.

    Taking the maximum over the union makes the result monotonic and
    replay-safe: committing the same scan twice changes nothing.
    """
    union = stored.select(*WATERMARK_KEY, "watermark").unionByName(
        contributions.select(*WATERMARK_KEY, "watermark")
    )
    return union.groupBy(*WATERMARK_KEY).agg(F.max("watermark").alias("watermark"))


def watermark_lag(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Per (tenant_id, resource) with landed records: stored bound, newest source time, lag.

    ``lag_seconds`` is how far the stored watermark trails the newest parsed
    source time landed for the key (null when either is missing); a lag that
    keeps growing means the key's scans stop completing.  Records are
    reduced per key map-side before the small join with the stored bounds.
    """
    newest = records.groupBy(*WATERMARK_KEY).agg(F.max("src_ts").alias("newest_landed"))
    joined = newest.join(stored, WATERMARK_KEY, "left")
    lag = (F.unix_micros("newest_landed") - F.unix_micros("watermark")) / F.lit(1e6)
    return joined.select(*WATERMARK_KEY, "watermark", "newest_landed", lag.alias("lag_seconds"))
