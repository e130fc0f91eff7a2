"""Audits over the record history: counts, versions, late arrivals.

All of them aggregate by record or by (tenant, resource); none gathers a
group's rows into one list, so a hot tenant or resource only makes its
partial aggregates larger, not one task's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.operators.current import RECORD_KEY

# Relative standard deviation asked of the distinct-id sketch.
APPROX_RSD = 0.01


def history_counts(history: DataFrame) -> DataFrame:
    """Per resource: physical history rows and distinct (tenant_id, id) records."""
    return history.groupBy("resource").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count_distinct("tenant_id", "id").alias("current_rows"),
    )


def approx_history_counts(history: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per tenant and resource: HyperLogLog++ estimate of distinct record ids.

    The sketch is merged map-side, so memory per group is fixed whatever
    the number of ids.
    """
    return history.groupBy("tenant_id", "resource").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids")
    )


def record_versions(history: DataFrame) -> DataFrame:
    """Per record: rows loaded, distinct versions and scans, and the update-time span."""
    return history.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_distinct("updated_at").alias("versions"),
        F.count_distinct("scan_id").alias("scans"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    )


def late_versions(history: DataFrame, status: DataFrame) -> DataFrame:
    """History rows older than a version of the same record from an earlier scan.

    ``newer_seen`` is the greatest ``updated_at`` of the record among rows
    of scans created strictly earlier (scan order is ``created_at``).  Rows
    are first reduced to one per record and scan (combined map-side), the
    running maximum runs over those per-scan rows with a range frame, and
    the result joins back to the rows on (record, scan).  A record loaded
    very often therefore never sends all its rows to one window task, and
    no pairs of versions are formed.
    """
    created = status.select("scan_id", F.unix_micros("created_at").alias("_created"))
    per_scan = history.groupBy(*RECORD_KEY, "scan_id").agg(F.max("updated_at").alias("_scan_newest"))
    earlier = (
        Window.partitionBy(*RECORD_KEY)
        .orderBy("_created")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = per_scan.join(created, "scan_id", "left").withColumn(
        "newer_seen", F.max("_scan_newest").over(earlier)
    ).where(F.col("newer_seen").isNotNull()).select(*RECORD_KEY, "scan_id", "newer_seen")
    rows = history.join(seen, [*RECORD_KEY, "scan_id"])
    return rows.where(F.col("updated_at") < F.col("newer_seen")).select(
        "tenant_id", "resource", "id", "scan_id", "batch_id", "record_pos", "updated_at", "newer_seen"
    )
