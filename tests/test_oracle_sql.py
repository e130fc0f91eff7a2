"""Spark jobs compared with DuckDB statements of the same rules on the same tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from crmlake import jobs
from crmlake.operators import records_sql as rs
from crmlake.operators import reports_sql as ps
from crmlake.operators import runs_sql as us

STATEMENTS = {
    "record_identity": rs.RECORD_IDENTITY_SQL,
    "association_ids": rs.ASSOCIATION_IDS_SQL,
    "source_association_pages": rs.SOURCE_ASSOCIATION_PAGES_SQL,
    "resolve_updated_at": rs.RESOLVE_UPDATED_AT_SQL,
    "normalize_timestamp": rs.NORMALIZE_TIMESTAMP_SQL,
    "join_watermarks": rs.JOIN_WATERMARKS_SQL,
    "filter_incremental": rs.FILTER_INCREMENTAL_SQL,
    "high_watermark": rs.HIGH_WATERMARK_SQL,
    "validate_records": rs.VALIDATE_RECORDS_SQL,
    "quarantine_summary": rs.QUARANTINE_SUMMARY_SQL,
    "batch_identity": rs.BATCH_IDENTITY_SQL,
    "partition_keys": rs.PARTITION_KEYS_SQL,
    "duplicate_pages": rs.DUPLICATE_PAGES_SQL,
    "sink_raw_pages": rs.SINK_RAW_PAGES_SQL,
    "current_watermarks": rs.CURRENT_WATERMARKS_SQL,
    "watermark_lag": rs.WATERMARK_LAG_SQL,
    "validate_cursors": rs.VALIDATE_CURSORS_SQL,
    "deal_report": ps.DEAL_REPORT_SQL,
    "filter_tenant": ps.FILTER_TENANT_SQL,
    "deal_attributes": ps.DEAL_ATTRIBUTES_SQL,
    "explode_companies": ps.EXPLODE_COMPANIES_SQL,
    "join_deal_companies": ps.JOIN_DEAL_COMPANIES_SQL,
    "join_deal_funnels": ps.JOIN_DEAL_FUNNELS_SQL,
    "deal_grain_totals": ps.DEAL_GRAIN_TOTALS_SQL,
    "company_deal_totals": ps.COMPANY_DEAL_TOTALS_SQL,
    "orphan_company_links": ps.ORPHAN_COMPANY_LINKS_SQL,
    "unknown_funnels": ps.UNKNOWN_FUNNELS_SQL,
    "json_string": ps.JSON_STRING_SQL,
    "parse_amount": ps.PARSE_AMOUNT_SQL,
    "format_timestamp": ps.FORMAT_TIMESTAMP_SQL,
    "filter_active": ps.FILTER_ACTIVE_SQL,
    "project_properties": ps.PROJECT_PROPERTIES_SQL,
    "history_counts": ps.HISTORY_COUNTS_SQL,
    "record_versions": ps.RECORD_VERSIONS_SQL,
    "late_versions": ps.LATE_VERSIONS_SQL,
    "scan_status": us.SCAN_STATUS_SQL,
    "resource_progress": us.RESOURCE_PROGRESS_SQL,
    "scan_summary": us.SCAN_SUMMARY_SQL,
    "tenant_statistics": us.TENANT_STATISTICS_SQL,
    "list_scans": us.LIST_SCANS_SQL,
    "retry_schedule": us.RETRY_SCHEDULE_SQL,
    "commit_watermarks": us.COMMIT_WATERMARKS_SQL,
}

TABLES = ["raw_pages", "association_pages", "scan_log", "watermark_log", "fetch_log"]


def norm(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def duck(root: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, table_dir, name):
    got = Counter(tuple(norm(v) for v in r) for r in getattr(jobs, name)(spark, table_dir).collect())
    want = duck(table_dir, STATEMENTS[name])
    assert got == want
