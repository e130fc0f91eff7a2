"""Monthly runs of the ingest on one lasting lake.

A run loads the scans created in one UTC month.  It reads their landed pages
and what earlier runs left on the lake: the stored watermarks, and for a run
that is repeated also the bound that each scan was filtered by the first
time.  History, quarantine, page log and watermarks stay on the lake, so
current state and reports need no landed pages.  Repeating any run, or one
that stopped half way, gives the same lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.timestamps import utc_month, utc_year
from crmlake.operators.incremental import WATERMARK_KEY, stored_watermarks
from crmlake.operators.runs import resource_progress, scan_status
from crmlake.plans.ingest import BOUNDS_SCHEMA, LandingFrames, classified_pages, landed, scan_bounds, watermark_commits, write_outputs
from crmlake.sources import lake as lk
from crmlake.sources.lake import Lake
from crmlake.sources.places import read_if_written
from crmlake.sources.staging import staged

SCAN_KEY = ["tenant_id", "scan_id", "resource"]
REPORT_SCHEMA = (
    "run_month string, tenant_id string, resource string, pages long, bad_pages long, kept long, skipped long, rejected long, watermark timestamp"
)


def start_lake(watermark_log: DataFrame, lake: Lake) -> None:
    """Stores the watermarks that loads before this lake committed."""
    lk.append_watermarks(watermark_log, lake.watermark_log)


def run_months(scan_log: DataFrame) -> DataFrame:
    """(scan_id, run_month) of every scan: the UTC month of its creation, such as 2026-01."""
    month = F.concat_ws("-", utc_year(F.col("created_at")), utc_month(F.col("created_at")))
    return scan_status(scan_log).select("scan_id", month.alias("run_month"))


def _frozen_bounds(spark: SparkSession, land: LandingFrames, records: DataFrame, lake: Lake, month: str) -> DataFrame:
    """Each scan's lower bounds, as stored when the month first ran; computed and stored now if it never did."""
    path = f"{lake.scan_bounds}/run_month={month}"
    if read_if_written(spark, BOUNDS_SCHEMA, path) is None:
        scan_bounds(land, records).coalesce(1).write.parquet(path)
    return spark.read.schema(BOUNDS_SCHEMA).parquet(path)


def run_report(classified: DataFrame, bounds: DataFrame, commits: DataFrame) -> DataFrame:
    """What a run did for each tenant and resource, and the watermark that it left.

    The watermark follows from the run's own bounds and commits: the first
    scan's bound is the value that the run started from.
    """
    record = F.col("record_pos").isNotNull()
    counts = classified.groupBy(*WATERMARK_KEY).agg(
        F.count_distinct("scan_id", "page").alias("pages"),
        F.count_if("bad_body").alias("bad_pages"),
        F.count_if(record & F.col("kept") & F.col("reason").isNull()).alias("kept"),
        F.count_if(record & ~F.col("kept") & F.col("reason").isNull()).alias("skipped"),
        F.count_if(record & F.col("reason").isNotNull()).alias("rejected"),
    )
    left = bounds.select(*WATERMARK_KEY, "watermark").unionByName(commits.select(*WATERMARK_KEY, "watermark"))
    return counts.join(left.groupBy(*WATERMARK_KEY).agg(F.max("watermark").alias("watermark")), WATERMARK_KEY, "left")


def run_month(spark: SparkSession, land: LandingFrames, lake: Lake, month: str) -> None:
    """Loads the scans created in ``month`` into the lake, replacing all that an earlier run of it wrote."""
    scans = run_months(land.scan_log).where(F.col("run_month") == month).select("scan_id")

    def of_month(rows: DataFrame) -> DataFrame:
        return rows.join(scans, "scan_id", "left_semi").select(*rows.columns)

    own = LandingFrames(
        of_month(land.raw_pages), of_month(land.association_pages), of_month(land.scan_log), lk.read_watermark_log(spark, lake.watermark_log)
    )
    with staged(landed(own), lake.root) as records:
        bounds = _frozen_bounds(spark, own, records, lake, month)
        classified = classified_pages(own, records, bounds=bounds, bound_keys=SCAN_KEY)
        report = run_report(classified, bounds, watermark_commits(classified, own.scan_log)).withColumn("run_month", F.lit(month))
        lk.replace_partitions(report, lake.run_reports, ["run_month"], report.select("run_month"))
        write_outputs(classified, own.scan_log, lake)


def read_reports(spark: SparkSession, lake: Lake) -> DataFrame:
    """The reports of all runs so far."""
    columns = [field.split()[0] for field in REPORT_SCHEMA.split(", ")]
    return spark.read.schema(REPORT_SCHEMA).parquet(lake.run_reports).select(*columns)


def progress(spark: SparkSession, lake: Lake, scan_log: DataFrame) -> DataFrame:
    """Progress of every scan's resources from the lake's page log, without reading a landed page.

    Scan summaries, statistics and listings follow from it as they do from
    freshly landed pages.
    """
    return resource_progress(scan_status(scan_log), lk.read_page_log(spark, lake.page_log), stored_watermarks(lk.read_watermark_log(spark, lake.watermark_log)))
