"""From landed pages to classified records and history rows.

This is the one record pipeline every job shares:

1. keep one copy of each landed page (the only shuffle of page bodies);
2. unnest ``results`` and parse each record once (narrow);
3. complete deals' company lists from continuation pages;
4. attach the stored watermark and classify each record as loaded,
   filtered out, or rejected with a reason.

Filters on ``resource`` given by callers reach the Parquet scan, so a report
that needs deals, companies and pipelines never decodes other pages.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.operators.associations import continuation_links, with_company_ids
from crmlake.operators.incremental import is_kept, join_watermarks, stored_watermarks
from crmlake.operators.joins import broadcast_if_small
from crmlake.operators.normalize import parse_records
from crmlake.operators.pages import distinct_pages, unnest_pages, with_batch_identity
from crmlake.schemas import ENVELOPE_COLUMNS

REASON_BAD_BODY = "bad_body"
REASON_BAD_TIME = "bad_time"
REASON_MISSING_ID = "missing_id"
REASON_LINK_WITHOUT_ID = "link_without_id"


def landed_records(
    raw_pages: DataFrame,
    association_pages: DataFrame,
    resources: Iterable[str] | None = None,
    keep_pages: bool = False,
    page_columns: Iterable[str] = ("extracted_at", "body"),
) -> DataFrame:
    """Parsed records of distinct pages, with full company lists and ``batch_id``.

    With ``keep_pages`` every page without records also gives one row with
    null ``record_pos`` (``bad_body`` tells an unreadable body), and extra
    ``page_columns`` such as ``next_cursor`` are carried along.
    """
    resources = None if resources is None else list(resources)
    pages = distinct_pages(raw_pages, resources, columns=page_columns)
    unnested = unnest_pages(pages, keep_pages=keep_pages)
    if not keep_pages:
        unnested = unnested.withColumn("bad_body", F.lit(False))
    records = parse_records(unnested)
    if resources is None or "deals" in resources:
        records = with_company_ids(records, continuation_links(association_pages))
    else:
        empty = F.array().cast("array<string>")
        records = records.withColumn("company_ids", F.coalesce("inline_ids", empty)).withColumn(
            "link_missing", F.exists(F.coalesce("inline_ids", empty), lambda x: x.isNull())
        )
    return with_batch_identity(records)


def classify(
    records: DataFrame,
    watermark_log: DataFrame | None = None,
    bounds: DataFrame | None = None,
    bound_keys: list[str] | None = None,
) -> DataFrame:
    """Adds ``watermark``, ``kept`` (passes the incremental filter) and ``reason``.

    The bound is the stored watermark of the record's tenant and resource
    (from ``watermark_log``), or, when ``bounds`` is given, its
    ``watermark`` column joined on ``bound_keys``.

    ``reason`` is 'bad_body' for an unreadable page, 'bad_time' when the
    chosen time does not parse; otherwise, for a record the filter keeps,
    'missing_id' or 'link_without_id'; else null.  Filtered-out records are
    not validated further.
    """
    if bounds is None:
        joined = join_watermarks(records, stored_watermarks(watermark_log))
    else:
        lookup = broadcast_if_small(bounds.select(*bound_keys, "watermark"))
        joined = records.join(lookup, bound_keys, "left")
    passes = is_kept(F.col("src_ts"), F.col("watermark"))
    is_record = F.col("record_pos").isNotNull()
    reason = (
        F.when(F.col("bad_body"), F.lit(REASON_BAD_BODY))
        .when(~is_record, F.lit(None).cast("string"))
        .when(F.col("bad_time"), F.lit(REASON_BAD_TIME))
        .when(passes & F.col("id").isNull(), F.lit(REASON_MISSING_ID))
        .when(passes & F.col("link_missing"), F.lit(REASON_LINK_WITHOUT_ID))
    )
    kept = is_record & ~F.col("bad_time") & passes
    return joined.withColumn("kept", kept).withColumn("reason", reason)


def to_history(classified: DataFrame) -> DataFrame:
    """History rows: kept records without a rejection, as envelope columns."""
    rows = classified.where(F.col("kept") & F.col("reason").isNull())
    rows = rows.withColumn("updated_at", F.coalesce("src_ts", "extracted_at"))
    return rows.select(*ENVELOPE_COLUMNS)


def history_rows(
    raw_pages: DataFrame,
    association_pages: DataFrame,
    watermark_log: DataFrame,
    resources: Iterable[str] | None = None,
) -> DataFrame:
    """The rows an ingest of these landing tables loads, as a lazy plan."""
    records = landed_records(raw_pages, association_pages, resources)
    return to_history(classify(records, watermark_log))
