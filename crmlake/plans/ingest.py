"""Batch ingest: landed pages to a replay-safe history, with ledgers.

One pass over the landed page bodies is parsed into a staging table on shared
storage, and four outputs are written from it:

1. history rows, partitioned by resource, extraction year and month,
   tenant hash and load (the scan), each load replaced wholly on rewrite;
2. the quarantine: unreadable pages and rejected records with a reason;
3. the page log: one progress row per landed page, with the rows kept;
4. watermark commits: for completed scans, the newest source time capped at
   scan creation, appended to the lake's watermark log.

Writing history before the page log and the watermarks means a crash leaves
at worst a load without its progress rows; running the job again rewrites
that load in place and then records it.

:func:`incremental_sync` is the chained form: every scan is filtered
against the bound left by the completed scans of its tenant created before
it, which is frozen per scan in ``scan_bounds``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.operators.incremental import commit_watermarks, scan_contributions, stored_watermarks
from crmlake.operators.pages import PAGE_KEY
from crmlake.operators.records import classify, landed_records, to_history
from crmlake.operators.runs import scan_status
from crmlake.operators.validate import rejected
from crmlake.schemas import ENVELOPE_COLUMNS
from crmlake.sources import lake as lk
from crmlake.sources.lake import Lake
from crmlake.sources.staging import staged

PAGE_COLUMNS = ("extracted_at", "body", "next_cursor")

BOUNDS_SCHEMA = "scan_id string, resource string, created_at timestamp, watermark timestamp, tenant_id string"


@dataclass(frozen=True)
class LandingFrames:
    """The landing tables an ingest reads."""

    raw_pages: DataFrame
    association_pages: DataFrame
    scan_log: DataFrame
    watermark_log: DataFrame


def landed(land: LandingFrames) -> DataFrame:
    """Every record (and every page without records) of the landed pages, parsed."""
    return landed_records(land.raw_pages, land.association_pages, keep_pages=True, page_columns=PAGE_COLUMNS)


def classified_pages(land: LandingFrames, records: DataFrame | None = None, bounds: DataFrame | None = None,
                     bound_keys=None) -> DataFrame:
    """Every record classified against its bound, with its load (the scan)."""
    records = landed(land) if records is None else records
    if bounds is None:
        out = classify(records, land.watermark_log)
    else:
        out = classify(records, bounds=bounds, bound_keys=bound_keys)
    return out.withColumn("load_id", F.col("scan_id"))


def page_progress(classified: DataFrame) -> DataFrame:
    """One page-log row per landed page: rows kept, next cursor, newest source time."""
    loaded = F.col("kept") & F.col("reason").isNull()
    return classified.groupBy(*PAGE_KEY, "batch_id", "load_id", "next_cursor").agg(
        F.count_if(loaded).cast("bigint").alias("records"),
        F.max("src_ts").alias("newest"),
    )


def chain_newest(classified: DataFrame) -> DataFrame:
    """Newest parsed source time per (tenant_id, scan_id, resource), kept or dropped."""
    return classified.groupBy("tenant_id", "scan_id", "resource").agg(
        F.max("src_ts").alias("newest_seen")
    )


def completed_scans(scan_log: DataFrame) -> DataFrame:
    """Scans with a 'completed' state, with that row's resources and times."""
    done = scan_log.where(F.col("status") == "completed")
    w = Window.partitionBy("scan_id").orderBy(F.col("seq").desc())
    latest_done = done.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return latest_done.select("scan_id", "tenant_id", "resources", "created_at", F.col("changed_at").alias("committed_at"))


def watermark_commits(classified: DataFrame, scan_log: DataFrame) -> DataFrame:
    """Watermark log rows appended for completed scans (one per scan and resource)."""
    completed = completed_scans(scan_log)
    contrib = scan_contributions(chain_newest(classified), completed)
    return contrib.join(completed.select("scan_id", "committed_at"), "scan_id").select(
        "tenant_id", "resource", "watermark", "committed_at", "scan_id"
    )


def write_outputs(classified: DataFrame, scan_log: DataFrame, lake: Lake) -> None:
    """Writes history, quarantine, page log and watermark commits, in this order."""
    with staged(classified.select("load_id", "scan_id").distinct(), lake.root) as loads:
        history = to_history(classified).withColumn("load_id", F.col("scan_id"))
        lk.write_history(history, lake.history, loads)
        lk.write_quarantine(rejected(classified).withColumn("load_id", F.col("scan_id")), lake.quarantine, loads)
        lk.write_page_log(page_progress(classified), lake.page_log, loads)
        lk.append_watermarks(watermark_commits(classified, scan_log), lake.watermark_log, loads)


def ingest(land: LandingFrames, lake: Lake) -> None:
    """Batch-ingest all landed pages against the stored watermarks."""
    with staged(landed(land), lake.root) as records:
        write_outputs(classified_pages(land, records), land.scan_log, lake)


def scan_bounds(land: LandingFrames, records: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """The frozen bound of every (tenant, scan, resource) in ``chains``, by default all landed ones.

    bound = greatest(stored watermark, max over completed scans of the same
    tenant created strictly earlier that requested the resource of
    least(newest source time, scan creation)).  Computed as a running
    maximum over each (tenant, resource) ordered by scan creation, so it is
    one window per key, never a pairing of scans.  ``records`` are the landed
    records with their ``src_ts``.
    """
    newest = chain_newest(records)
    contrib = scan_contributions(newest, completed_scans(land.scan_log))
    created = scan_status(land.scan_log).select("scan_id", "created_at")
    chains = newest if chains is None else chains
    probes = chains.select("tenant_id", "scan_id", "resource").join(created, "scan_id", "left")
    events = probes.select(
        "tenant_id", "resource", "scan_id", "created_at",
        F.lit(None).cast("timestamp").alias("contribution"), F.lit(True).alias("_probe"),
    ).unionByName(
        contrib.select(
            "tenant_id", "resource", "scan_id", "created_at",
            F.col("watermark").alias("contribution"), F.lit(False).alias("_probe"),
        )
    )
    earlier = (
        Window.partitionBy("tenant_id", "resource")
        .orderBy(F.unix_micros("created_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    running = events.withColumn("_earlier", F.max("contribution").over(earlier))
    stored = stored_watermarks(land.watermark_log)
    bounds = running.where(F.col("_probe")).join(stored, ["tenant_id", "resource"], "left")
    return bounds.select(
        "tenant_id", "scan_id", "resource", "created_at",
        F.greatest(F.when(F.col("created_at").isNotNull(), F.col("_earlier")), F.col("watermark")).alias("watermark"),
    )


def incremental_sync(land: LandingFrames, lake: Lake) -> None:
    """Runs every scan against the bound its tenant's earlier completed scans left.

    Bounds are written first (frozen per scan), then history, quarantine,
    page log and watermark commits exactly as :func:`ingest` does.
    """
    with staged(landed(land), lake.root) as records:
        (
            scan_bounds(land, records).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("tenant_id").parquet(lake.scan_bounds)
        )
        frozen = land.raw_pages.sparkSession.read.schema(BOUNDS_SCHEMA).parquet(lake.scan_bounds)
        classified = classified_pages(land, records, bounds=frozen, bound_keys=["tenant_id", "scan_id", "resource"])
        write_outputs(classified, land.scan_log, lake)


def final_watermarks(spark: SparkSession, land: LandingFrames, lake: Lake) -> DataFrame:
    """Stored watermarks once the lake's commits are applied."""
    appended = lk.read_watermark_log(spark, lake.watermark_log)
    return commit_watermarks(stored_watermarks(land.watermark_log), appended)


def history_of(spark: SparkSession, lake: Lake) -> DataFrame:
    """The written history as envelope rows."""
    return lk.read_history(spark, lake.history).select(*ENVELOPE_COLUMNS)
