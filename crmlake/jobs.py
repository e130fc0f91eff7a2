"""Job entry points: each takes a session and a landing folder and returns a DataFrame.

The landing folder holds the tables described in :mod:`crmlake.sources.landing`.
Report jobs build the history plan lazily from the landing tables and let
Catalyst prune it to the resources they read; jobs that write (ingest,
sinks, views, streams) put their output in a fresh folder under the
cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.operators import audit, forecast, listings, people, reports, runs, validate, versions
from crmlake.operators import current as cur
from crmlake.operators import incremental as inc
from crmlake.operators import pages as pg
from crmlake.operators.normalize import parse_records
from crmlake.operators.pages import distinct_pages
from crmlake.operators.records import classify, history_rows, landed_records
from crmlake.plans import current_table, monthly, upkeep, views
from crmlake.plans import ingest as ingest_plan
from crmlake.plans.ingest import LandingFrames
from crmlake.schemas import ENVELOPE_COLUMNS
from crmlake.session import run_dir
from crmlake.sources import chains
from crmlake.sources import lake as lk
from crmlake.sources.lake import Lake
from crmlake.sources.landing import Landing
from crmlake.sources.provider import DEFAULT_DEAL_PROPERTIES, RESOURCES, link_continuations
from crmlake.streaming import ingest as streaming
from crmlake.streaming import state
from crmlake.streaming.ingest import MicroBatchLoader

# The tenant and resource the single-tenant reports and lake reads use.
REPORT_TENANT = "org-0000-meridian"
ACTIVE_RESOURCE = "companies"
LAKE_RESOURCE = "deals"
LIST_LIMIT = 20
LIST_OFFSET = 0

REPORT_RESOURCES = ["deals", "companies", "pipelines"]


def _history(spark: SparkSession, root: str, resources: Iterable[str] | None = None) -> DataFrame:
    land = Landing(spark, root)
    return history_rows(land.raw_pages, land.association_pages, land.watermark_log, resources)


def _current(spark: SparkSession, root: str, resources: Iterable[str] | None = None) -> DataFrame:
    return cur.current_records(_history(spark, root, resources))


def _report(spark: SparkSession, root: str) -> DataFrame:
    """The deal report over current state that is stored first, so its three branches don't parse pages again."""
    path = f"{run_dir(spark, 'report_state')}/current"
    _current(spark, root, REPORT_RESOURCES).write.partitionBy("resource").parquet(path)
    return reports.deal_report(current_table.read_current(spark, path))


# -- current state and reports ------------------------------------------------


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every record per tenant, resource and id."""
    return _current(spark, root)


def filter_active(spark: SparkSession, root: str, resource: str = ACTIVE_RESOURCE) -> DataFrame:
    """Current, non-archived records of one resource (companies by default)."""
    rows = cur.active(_current(spark, root, [resource]), resource)
    return rows.select("tenant_id", "id", "updated_at")


def deal_report(spark: SparkSession, root: str) -> DataFrame:
    """Deals with amount, stage, pipeline label and linked companies."""
    return _report(spark, root)


def filter_tenant(spark: SparkSession, root: str, tenant_id: str = REPORT_TENANT) -> DataFrame:
    """The deal report of one tenant; only its pages are read."""
    return reports.filter_tenant(reports.deal_report(_current(spark, root, REPORT_RESOURCES)), tenant_id)


def deal_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Name, amount, stage and pipeline id of current active deals."""
    return reports.deal_attributes(_current(spark, root, ["deals"]))


def explode_companies(spark: SparkSession, root: str) -> DataFrame:
    """One row per company link of each current active deal."""
    return reports.explode_companies(_current(spark, root, ["deals"]))


def join_deal_companies(spark: SparkSession, root: str) -> DataFrame:
    """Deal links with the linked company's name and domain."""
    return reports.join_deal_companies(_current(spark, root, ["deals", "companies"]))


def join_deal_funnels(spark: SparkSession, root: str) -> DataFrame:
    """Active deals with their pipeline's label."""
    return reports.join_deal_funnels(_current(spark, root, ["deals", "pipelines"]))


def deal_grain_totals(spark: SparkSession, root: str) -> DataFrame:
    """Deal amounts per tenant, pipeline and stage, each deal counted once."""
    return reports.deal_totals(_current(spark, root, ["deals", "pipelines"]))


def company_deal_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per linked company: distinct active deals and their total amount."""
    return reports.company_deal_totals(_report(spark, root))


def orphan_company_links(spark: SparkSession, root: str) -> DataFrame:
    """Deal links to companies that are not active in the same tenant."""
    return reports.orphan_company_links(_current(spark, root, ["deals", "companies"]))


def unknown_funnels(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline ids of active deals with no active pipeline."""
    return reports.unknown_funnels(_current(spark, root, ["deals", "pipelines"]))


def project_properties(spark: SparkSession, root: str) -> DataFrame:
    """Long table of each resource's requested properties."""
    return reports.property_values(_current(spark, root, list(reports.REQUESTED_PROPERTIES)))


def json_string(spark: SparkSession, root: str) -> DataFrame:
    """The four deal fields of current deals as text."""
    return reports.deal_json_strings(_current(spark, root, ["deals"]))


def parse_amount(spark: SparkSession, root: str) -> DataFrame:
    """Amount text and parsed amount of current deals and line items."""
    return reports.amounts(_current(spark, root, ["deals", "line_items"]))


def format_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each current record's update time as fixed-width UTC text."""
    return reports.update_times(_current(spark, root))


# -- records of landed pages ---------------------------------------------------

RECORD_KEY_COLUMNS = ["tenant_id", "scan_id", "resource", "page", "record_pos"]


def _parsed(spark: SparkSession, root: str, *fields: str, resources: Iterable[str] | None = None) -> DataFrame:
    land = Landing(spark, root)
    pages = distinct_pages(land.raw_pages, resources)
    return parse_records(pg.unnest_pages(pages), fields)


def unnest_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every distinct landed page, with its JSON text."""
    pages = distinct_pages(Landing(spark, root).raw_pages)
    return pg.unnest_pages(pages).select(*RECORD_KEY_COLUMNS, "record")


def record_identity(spark: SparkSession, root: str) -> DataFrame:
    """Each record's id as text (null when it must be rejected)."""
    return _parsed(spark, root, "id").select(*RECORD_KEY_COLUMNS, "id")


def record_json(spark: SparkSession, root: str) -> DataFrame:
    """Each record's property bag and whole record as key-sorted JSON."""
    return _parsed(spark, root, "properties", "payload").select(*RECORD_KEY_COLUMNS, "properties", "payload")


def association_ids(spark: SparkSession, root: str) -> DataFrame:
    """Company ids listed inline in each deal record (null when a link has no id)."""
    rows = _parsed(spark, root, "inline_ids", resources=["deals"])
    ids = F.when(~F.exists(F.coalesce("inline_ids", F.array().cast("array<string>")), lambda x: x.isNull()),
                 F.coalesce("inline_ids", F.array().cast("array<string>")))
    return rows.select(*RECORD_KEY_COLUMNS, ids.alias("company_ids"))


def source_association_pages(spark: SparkSession, root: str) -> DataFrame:
    """Deal records with inline links followed by their continuation pages' links."""
    land = Landing(spark, root)
    rows = landed_records(land.raw_pages, land.association_pages, ["deals"])
    return rows.where(~F.col("link_missing")).select(
        *RECORD_KEY_COLUMNS, F.col("id").alias("deal_id"), "company_ids"
    )


def resolve_updated_at(spark: SparkSession, root: str) -> DataFrame:
    """Each record's source time and version time (extraction time as fallback)."""
    rows = _parsed(spark, root, "src_ts", "bad_time").where(~F.col("bad_time"))
    return rows.select(
        *RECORD_KEY_COLUMNS, "src_ts", F.coalesce("src_ts", "extracted_at").alias("updated_at")
    )


def normalize_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each record's chosen time value as text and as a UTC instant."""
    rows = _parsed(spark, root, "time_raw", "src_ts").where(F.col("time_raw").isNotNull())
    return rows.select(*RECORD_KEY_COLUMNS, F.col("time_raw").alias("raw"), F.col("src_ts").alias("ts"))


def batch_identity(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed page with its 64-hex batch id."""
    return pg.page_identities(Landing(spark, root).raw_pages)


def partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed page with its storage partition."""
    return pg.page_partitions(Landing(spark, root).raw_pages)


def duplicate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages landed more than once."""
    return pg.duplicate_pages(Landing(spark, root).raw_pages)


def normalize_records(spark: SparkSession, root: str) -> DataFrame:
    """Every valid landed record as an envelope row (no watermark filter)."""
    land = Landing(spark, root)
    rows = landed_records(land.raw_pages, land.association_pages)
    valid = ~F.col("bad_time") & F.col("id").isNotNull() & ~F.col("link_missing")
    return rows.where(valid).withColumn(
        "updated_at", F.coalesce("src_ts", "extracted_at")
    ).select(*ENVELOPE_COLUMNS)


def _classified(spark: SparkSession, root: str, keep_pages: bool = False) -> DataFrame:
    land = Landing(spark, root)
    records = landed_records(land.raw_pages, land.association_pages, keep_pages=keep_pages)
    return classify(records, land.watermark_log)


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Writes unreadable pages and rejected records, with the reason, to a quarantine table."""
    target = Lake(run_dir(spark, "validate_records"))
    rejects = validate.rejected(_classified(spark, root, keep_pages=True))
    lk.write_quarantine(rejects.withColumn("load_id", F.col("scan_id")), target.quarantine)
    return lk.read_quarantine(spark, target.quarantine).select(*validate.QUARANTINE_COLUMNS)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records and unreadable pages counted per tenant, resource and reason."""
    return validate.rejection_summary(validate.rejected(_classified(spark, root, keep_pages=True)))


def validate_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose next cursor repeats an earlier cursor of their chain."""
    land = Landing(spark, root)
    return validate.cursor_cycles(land.raw_pages, land.association_pages)


def join_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Each record with a parsable time, with its stored watermark."""
    land = Landing(spark, root)
    rows = inc.join_watermarks(_parsed(spark, root, "src_ts", "bad_time"), inc.stored_watermarks(land.watermark_log))
    return rows.where(~F.col("bad_time")).select(*RECORD_KEY_COLUMNS, "src_ts", "watermark")


def filter_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Records kept by the incremental filter against the stored watermark."""
    land = Landing(spark, root)
    rows = inc.join_watermarks(_parsed(spark, root, "src_ts", "bad_time"), inc.stored_watermarks(land.watermark_log))
    kept = ~F.col("bad_time") & inc.is_kept(F.col("src_ts"), F.col("watermark"))
    return rows.where(kept).select(*RECORD_KEY_COLUMNS)


def high_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Newest source time per scan and resource, seeded with the stored watermark."""
    land = Landing(spark, root)
    chains = land.raw_pages.select("tenant_id", "scan_id", "resource").distinct()
    return inc.high_watermarks(chains, _parsed(spark, root, "src_ts"), inc.stored_watermarks(land.watermark_log))


def watermark_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each stored watermark trails the newest landed source time."""
    land = Landing(spark, root)
    return inc.watermark_lag(_parsed(spark, root, "src_ts"), inc.stored_watermarks(land.watermark_log))


def current_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """The stored watermark of every (tenant, resource) in the log."""
    return inc.stored_watermarks(Landing(spark, root).watermark_log)


def sink_raw_pages(spark: SparkSession, root: str) -> DataFrame:
    """Lands every distinct page durably and reads the landing copy back."""
    land = Landing(spark, root)
    target = Lake(run_dir(spark, "sink_raw_pages"))
    pages = land.raw_pages.distinct()
    lk.write_raw_pages(pages, target.raw_pages)
    return lk.read_raw_pages(spark, target.raw_pages)


def _chains_of(spark: SparkSession, root: str, *paging: str) -> DataFrame:
    resources = [name for name, (_, _, style) in RESOURCES.items() if style in paging]
    return chains.resource_pages(Landing(spark, root).raw_pages, resources)


def source_cursor_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages reached by following next cursors, for the resources that page by cursor."""
    return _chains_of(spark, root, "cursor")


def source_offset_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of engagements, reached while more of them exist."""
    return _chains_of(spark, root, "offset")


def source_snapshot_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline definitions, mostly one page for each scan."""
    return _chains_of(spark, root, "snapshot")


def source_multi_resource(spark: SparkSession, root: str) -> DataFrame:
    """Pages of all resources of all tenants, one chain for each scan and resource."""
    return _chains_of(spark, root, "cursor", "offset", "snapshot")


def source_deals_custom(
    spark: SparkSession, root: str, properties: Iterable[str] = DEFAULT_DEAL_PROPERTIES, archived: bool = False, limit: int = 100, after: str | None = None,
) -> DataFrame:
    """Deals with chosen properties, archived or not, in pages of a chosen size."""
    return chains.custom_deals(Landing(spark, root).raw_pages, list(properties), archived, limit, after)


def source_property_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The deal properties of each tenant as one JSON row."""
    return chains.property_catalog(Landing(spark, root).raw_pages)


def fetch_link_pages(spark: SparkSession, root: str) -> DataFrame:
    """The further company-link pages of every deal whose inline list goes on."""
    land = Landing(spark, root)
    deals = land.raw_pages.where(F.col("resource") == "deals").distinct()
    return chains.continued_links(link_continuations(deals), land.association_pages)


# -- scan ledgers ----------------------------------------------------------------


def scan_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every scan."""
    return runs.scan_status(Landing(spark, root).scan_log)


def retry_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and wait of every HTTP attempt."""
    return runs.retry_schedule(Landing(spark, root).fetch_log)


def _progress(spark: SparkSession, root: str, tenant_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Latest state of all scans, or of one tenant's, and the progress of their resources."""
    land = Landing(spark, root)
    log, pages, links = (
        rows if tenant_id is None else rows.where(F.col("tenant_id") == tenant_id) for rows in (land.scan_log, land.raw_pages, land.association_pages)
    )
    status = runs.scan_status(log)
    records = landed_records(pages, links, keep_pages=True, page_columns=ingest_plan.PAGE_COLUMNS)
    classified = classify(records, land.watermark_log).withColumn("load_id", F.col("scan_id"))
    progress = runs.resource_progress(status, ingest_plan.page_progress(classified), inc.stored_watermarks(land.watermark_log))
    return status, progress


def resource_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per scan and requested resource: pages, rows kept, cursor, done, newest."""
    return _progress(spark, root)[1]


def scan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per scan: status, rows kept and resources done."""
    status, progress = _progress(spark, root)
    return runs.scan_summary(status, progress)


def tenant_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and status: scans and rows kept."""
    status, progress = _progress(spark, root)
    return runs.tenant_statistics(runs.scan_summary(status, progress))


def list_scans(
    spark: SparkSession, root: str, tenant_id: str = REPORT_TENANT, limit: int = LIST_LIMIT, offset: int = LIST_OFFSET
) -> DataFrame:
    """One page of a tenant's scans, newest first."""
    status, progress = _progress(spark, root, tenant_id)
    summary = runs.scan_summary(status, progress)
    return runs.list_scans(summary, status, tenant_id, limit, offset)


# -- ingest and the lake -----------------------------------------------------------


def _frames(spark: SparkSession, root: str) -> LandingFrames:
    land = Landing(spark, root)
    return LandingFrames(land.raw_pages, land.association_pages, land.scan_log, land.watermark_log)


def _ingested(spark: SparkSession, root: str, job: str) -> tuple[LandingFrames, Lake]:
    frames = _frames(spark, root)
    target = Lake(run_dir(spark, job))
    ingest_plan.ingest(frames, target)
    return frames, target


def ingest_scans(spark: SparkSession, root: str) -> DataFrame:
    """Ingests all landed pages into a fresh lake and returns the written history."""
    _, target = _ingested(spark, root, "ingest_scans")
    return ingest_plan.history_of(spark, target)


def commit_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Stored watermarks after committing the completed scans of an ingest."""
    frames, target = _ingested(spark, root, "commit_watermarks")
    return ingest_plan.final_watermarks(spark, frames, target)


def incremental_sync(spark: SparkSession, root: str) -> DataFrame:
    """Chained sync of all scans in creation order; returns the written history."""
    frames = _frames(spark, root)
    target = Lake(run_dir(spark, "incremental_sync"))
    ingest_plan.incremental_sync(frames, target)
    return ingest_plan.history_of(spark, target)


def scan_lake(
    spark: SparkSession, root: str, resource: str = LAKE_RESOURCE, tenant_id: str = REPORT_TENANT
) -> DataFrame:
    """One resource and tenant of the written history, partition-pruned."""
    _, target = _ingested(spark, root, "scan_lake")
    return lk.read_history(spark, target.history, resource, tenant_id)


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """All written loads of all resources and scans as one bag of rows."""
    _, target = _ingested(spark, root, "union_batches")
    return lk.read_history(spark, target.history)


def sink_partitioned_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Rows per written history partition."""
    _, target = _ingested(spark, root, "sink_partitioned_parquet")
    parts = lk.read_history_partitions(spark, target.history)
    return parts.groupBy("resource", "year", "month", "tenant").agg(F.count(F.lit(1)).alias("rows"))


def sink_replace_batch(spark: SparkSession, root: str) -> DataFrame:
    """Writes every load twice and counts rows per batch afterwards."""
    frames, target = _ingested(spark, root, "sink_replace_batch")
    ingest_plan.ingest(frames, target)
    history = lk.read_history(spark, target.history)
    return history.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


def cluster_history(spark: SparkSession, root: str) -> DataFrame:
    """The written history, read back in its stored order within each file."""
    _, target = _ingested(spark, root, "cluster_history")
    return lk.read_history(spark, target.history)


def history_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per resource: history rows against distinct records."""
    return audit.history_counts(_history(spark, root))


def approx_history_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and resource: approximate distinct record ids."""
    return audit.approx_history_counts(_history(spark, root))


def record_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per record: loads, versions, scans and update-time span."""
    return audit.record_versions(_history(spark, root))


def late_versions(spark: SparkSession, root: str) -> DataFrame:
    """History rows older than a version an earlier scan already loaded."""
    land = Landing(spark, root)
    return audit.late_versions(_history(spark, root), runs.scan_status(land.scan_log))


def record_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed in each record from version to version."""
    return versions.record_changes(_history(spark, root))


def funnel_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Deals and their value per pipeline and stage at each month's end."""
    return versions.funnel_snapshots(_history(spark, root, ["deals"]))


def deal_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Open deals per pipeline and stage, and what they are likely to bring in."""
    return forecast.deal_forecast(_history(spark, root, ["deals"]))


def reconcile_deletions(spark: SparkSession, root: str) -> DataFrame:
    """Current records that the provider no longer lists."""
    return listings.reconcile_deletions(_current(spark, root), Landing(spark, root).raw_pages)


def merge_contacts(spark: SparkSession, root: str) -> DataFrame:
    """One best record per person among a tenant's contacts."""
    return people.merge_contacts(_current(spark, root, ["contacts"]))


def resume_points(spark: SparkSession, root: str) -> DataFrame:
    """Where each unfinished page chain continues."""
    frames = _frames(spark, root)
    chains = listings.requested_chains(frames.scan_log, runs.scan_status(frames.scan_log))
    times = parse_records(pg.unnest_pages(distinct_pages(frames.raw_pages)), fields=["src_ts"])
    return listings.resume_points(chains, frames.raw_pages, ingest_plan.scan_bounds(frames, times, chains))


def scan_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long each scan took, and how many pages it fetched per minute."""
    land = Landing(spark, root)
    return runs.scan_durations(runs.scan_status(land.scan_log), land.raw_pages, land.fetch_log)


# -- upkeep of a lasting lake ---------------------------------------------------------


def lake_runs(spark: SparkSession, root: str) -> DataFrame:
    """Ingests month after month into one lake and returns what each run did."""
    frames = _frames(spark, root)
    target = Lake(run_dir(spark, "lake_runs"))
    monthly.start_lake(frames.watermark_log, target)
    for row in monthly.run_months(frames.scan_log).select("run_month").distinct().orderBy("run_month").collect():
        monthly.run_month(spark, frames, target, row.run_month)
    return monthly.read_reports(spark, target)


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Joins the small files of a written history and returns each partition's files before and after.

    The scan created last is loaded again in between, so that the result also
    covers packed rows that were replaced.
    """
    frames, target = _ingested(spark, root, "compact_history")
    files_before = f"{target.root}/files_before"
    lk.history_files(spark, target.history).write.parquet(files_before)
    upkeep.compact_history(spark, target)
    last = runs.scan_status(frames.scan_log).join(frames.raw_pages, "scan_id", "left_semi").agg(F.max_by("scan_id", "created_at")).first()[0]
    again = LandingFrames(*[x.where(F.col("scan_id") == last) for x in (frames.raw_pages, frames.association_pages, frames.scan_log)], frames.watermark_log)
    ingest_plan.ingest(again, target)
    upkeep.compact_history(spark, target)
    before = spark.read.parquet(files_before).select(*lk.HISTORY_PARTITION, F.col("files").alias("files_before"))
    after = lk.history_files(spark, target.history).join(before, lk.HISTORY_PARTITION)
    return after.select(*lk.HISTORY_PARTITION, "rows", "scans", "files_before", F.col("files").alias("files_after"))


def expire_history(spark: SparkSession, root: str, keep_days: int = upkeep.KEEP_DAYS) -> DataFrame:
    """Removes old superseded versions from a written history and returns the rows that remain."""
    _, target = _ingested(spark, root, "expire_history")
    upkeep.expire_history(spark, target, keep_days)
    rows = lk.read_history(spark, target.history)
    return rows.select("tenant_id", "resource", "id", "scan_id", "batch_id", "record_pos", "updated_at", "extracted_at")


# -- streaming, stored current state and views ---------------------------------------


class _FailOnce:
    """Crashes the first micro-batch after its load is written, before progress is recorded."""

    def __init__(self) -> None:
        self.failed = False

    def __call__(self, epoch_id: int) -> None:
        if not self.failed:
            self.failed = True
            raise RuntimeError(f"stopped after writing micro-batch {epoch_id}")


def _stream_lake(spark: SparkSession, root: str, job: str) -> tuple[LandingFrames, Lake, str]:
    frames = _frames(spark, root)
    target = Lake(run_dir(spark, job))
    return frames, target, f"{target.root}/_checkpoints/ingest"


def _loader(frames: LandingFrames, target: Lake, **options) -> MicroBatchLoader:
    return MicroBatchLoader(target, frames.association_pages, frames.watermark_log, **options)


def _land_and_stream(spark: SparkSession, frames: LandingFrames, target: Lake, ckpt: str, loader) -> None:
    lk.write_raw_pages(frames.raw_pages, target.raw_pages)
    streaming.run(spark, target.raw_pages, loader, ckpt)


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Lands pages, ingests them as a stream, and returns the written history."""
    frames, target, ckpt = _stream_lake(spark, root, "stream_ingest")
    _land_and_stream(spark, frames, target, ckpt, _loader(frames, target, name="ingest"))
    return lk.read_history(spark, target.history)


def stream_replay(spark: SparkSession, root: str) -> DataFrame:
    """Crashes the stream between writing a load and recording it, then restarts it."""
    frames, target, ckpt = _stream_lake(spark, root, "stream_replay")
    lk.write_raw_pages(frames.raw_pages, target.raw_pages)
    crashing = _loader(frames, target, name="ingest", after_load=_FailOnce())
    try:
        streaming.run(spark, target.raw_pages, crashing, ckpt)
    except Exception as err:
        if "stopped after writing micro-batch" not in str(err):
            raise
    streaming.run(spark, target.raw_pages, _loader(frames, target, name="ingest"), ckpt)
    return lk.read_history(spark, target.history)


def stream_resume(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the pages landed so far, pauses, then resumes once the rest are landed.

    Pages land in extraction-time order: those fetched up to the median
    extraction time first, the rest afterwards.
    """
    frames, target, ckpt = _stream_lake(spark, root, "stream_resume")
    pages = frames.raw_pages
    cutoff = pages.agg(F.percentile_approx("extracted_at", 0.5).alias("t")).first()["t"]
    loader = _loader(frames, target, name="ingest")
    lk.write_raw_pages(pages.where(F.col("extracted_at") <= F.lit(cutoff)), target.raw_pages)
    streaming.run(spark, target.raw_pages, loader, ckpt)
    lk.write_raw_pages(pages.where(F.col("extracted_at") > F.lit(cutoff)), target.raw_pages)
    streaming.run(spark, target.raw_pages, loader, ckpt)
    return lk.read_history(spark, target.history)


def stream_current_records(spark: SparkSession, root: str) -> DataFrame:
    """Current state maintained per micro-batch as pages stream in."""
    frames, target, ckpt = _stream_lake(spark, root, "stream_current_records")
    _land_and_stream(spark, frames, target, ckpt, _loader(frames, target, name="ingest", maintain_current=True))
    return streaming.current_records(spark, target)


def stream_deal_report(spark: SparkSession, root: str) -> DataFrame:
    """The deal report refreshed after each micro-batch as pages stream in."""
    frames, target, ckpt = _stream_lake(spark, root, "stream_deal_report")
    _land_and_stream(spark, frames, target, ckpt, _loader(frames, target, name="ingest", maintain_report=True))
    return streaming.read_report(spark, target)


def stream_scan_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest scan states maintained while scan log rows stream in."""
    land = Landing(spark, root)
    target = Lake(run_dir(spark, "stream_scan_status"))
    log_path, table_path = f"{target.root}/scan_log", f"{target.root}/scan_status"
    lk.write_scan_log(land.scan_log, log_path)
    state.run_scan_status(spark, log_path, table_path, f"{target.root}/_checkpoints/scan_status")
    return state.read_scan_status(spark, table_path)


def merge_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Upserts each written load into a stored current-state table, one load at a time."""
    _, target = _ingested(spark, root, "merge_current_state")
    history = lk.read_history_partitions(spark, target.history)
    loads = [r["load_id"] for r in history.select("load_id").distinct().orderBy("load_id").collect()]
    for load_id in loads:
        rows = history.where(F.col("load_id") == F.lit(load_id)).select(*ENVELOPE_COLUMNS)
        current_table.merge_load(spark, rows, target.current)
    return current_table.current_view(spark, target.current)


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Ingests, publishes the history, current-state and deal report views, returns the report view."""
    _, target = _ingested(spark, root, "register_views")
    views.register(spark, target)
    views.register(spark, target)
    return spark.table(views.REPORT_VIEW)


def end_to_end_report(spark: SparkSession, root: str) -> DataFrame:
    """From landed pages to the published deal report, read only from written history."""
    _, target = _ingested(spark, root, "end_to_end_report")
    views.register(spark, target)
    return spark.table(views.REPORT_VIEW)
