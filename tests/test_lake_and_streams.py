"""The lake and the streaming jobs: layout, replacement, pruning and equivalence with batch."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crmlake import jobs, schemas
from crmlake.operators import current as cur
from crmlake.plans import ingest as ingest_plan
from crmlake.session import run_dir
from crmlake.sources import lake as lk
from crmlake.sources.lake import Lake

KEY = ["batch_id", "record_pos"]


def keyed(df):
    return Counter((r.batch_id, r.record_pos, r.id, r.updated_at, r.extracted_at) for r in df.collect())


def test_history_layout_and_rewrite(spark, small_dir):
    frames = jobs._frames(spark, small_dir)
    lake = Lake(run_dir(spark, "test_layout"))
    ingest_plan.ingest(frames, lake)
    first = keyed(lk.read_history(spark, lake.history))
    files = sorted(Path(lake.history).rglob("*.parquet"))
    assert files, "history wrote no files"
    rel = files[0].relative_to(lake.history).parts
    assert [p.split("=")[0] for p in rel[:-1]] == ["resource", "year", "month", "tenant", "load_id"]
    assert len(rel[3].split("=")[1]) == 64
    assert rel[1].split("=")[1].isdigit() and len(rel[2].split("=")[1]) == 2
    assert files[0].name.endswith(".snappy.parquet")
    ingest_plan.ingest(frames, lake)
    assert keyed(lk.read_history(spark, lake.history)) == first


def test_rewrite_of_one_load_leaves_others(spark, small_dir):
    frames = jobs._frames(spark, small_dir)
    lake = Lake(run_dir(spark, "test_one_load"))
    ingest_plan.ingest(frames, lake)
    parts = lk.read_history_partitions(spark, lake.history)
    before = Counter(r.load_id for r in parts.select("load_id").collect())
    one = sorted(before)[0]
    again = ingest_plan.classified_pages(frames).where(F.col("scan_id") == one)
    from crmlake.operators.records import to_history

    lk.write_history(to_history(again).withColumn("load_id", F.col("scan_id")), lake.history)
    after = Counter(r.load_id for r in lk.read_history_partitions(spark, lake.history).select("load_id").collect())
    assert after == before


def test_a_smaller_rewrite_leaves_nothing_of_its_load(spark):
    def envelope(*resources):
        rows = [("t", r, "1", "s", "b", 0, None, None, None, False, None, datetime(2026, 1, 2), load) for r, load in resources]
        return spark.createDataFrame(rows, StructType([*schemas.ENVELOPE.fields, StructField("load_id", StringType())]))

    lake = Lake(run_dir(spark, "test_smaller_rewrite"))
    lk.write_history(envelope(("deals", "7"), ("companies", "7"), ("companies", "8")), lake.history)
    lk.write_history(envelope(("deals", "7")), lake.history)
    left = lk.read_history_partitions(spark, lake.history).select("resource", "load_id").collect()
    assert sorted(map(tuple, left)) == [("companies", "8"), ("deals", "7")]

    rejects = spark.createDataFrame([("t", "s", "deals", 0, 0, "missing_id", "7"), ("t", "s", "deals", 0, 1, "missing_id", "8")], schemas.QUARANTINE)
    loads = rejects.where("load_id = '7'").select("load_id")
    lk.write_quarantine(rejects, lake.quarantine)
    lk.write_quarantine(rejects.limit(0), lake.quarantine, loads)
    assert [r.load_id for r in lk.read_quarantine(spark, lake.quarantine).collect()] == ["8"]


def test_scan_lake_prunes_partitions(spark, small_dir):
    frames = jobs._frames(spark, small_dir)
    lake = Lake(run_dir(spark, "test_prune"))
    ingest_plan.ingest(frames, lake)
    df = lk.read_history(spark, lake.history, "deals", jobs.REPORT_TENANT)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(resource" in plan and "tenant" in plan.split("PartitionFilters")[1]
    assert all(r.resource == "deals" and r.tenant_id == jobs.REPORT_TENANT for r in df.collect())


def test_missing_history_is_an_error(spark):
    missing = os.path.join(run_dir(spark, "test_missing"), "history")
    try:
        lk.read_history(spark, missing).collect()
    except Exception as err:
        assert "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)
    else:
        raise AssertionError("reading a missing history must fail")


def test_stream_ingest_equals_batch_ingest(spark, small_dir):
    batch = keyed(jobs.ingest_scans(spark, small_dir))
    assert keyed(jobs.stream_ingest(spark, small_dir)) == batch


def test_stream_replay_after_crash_has_no_duplicates(spark, small_dir):
    batch = keyed(jobs.ingest_scans(spark, small_dir))
    replayed = keyed(jobs.stream_replay(spark, small_dir))
    assert replayed == batch
    assert max(replayed.values()) == 1


def test_stream_resume_completes_history(spark, small_dir):
    assert keyed(jobs.stream_resume(spark, small_dir)) == keyed(jobs.ingest_scans(spark, small_dir))


def _current(df):
    return {(r.tenant_id, r.resource, r.id): (r.scan_id, r.updated_at, r.archived) for r in df.collect()}


def test_stored_current_state_equals_current_records(spark, small_dir):
    want = _current(jobs.current_records(spark, small_dir))
    assert _current(jobs.merge_current_state(spark, small_dir)) == want
    assert _current(jobs.stream_current_records(spark, small_dir)) == want


def test_stream_deal_report_equals_batch_report(spark, small_dir):
    want = Counter(tuple(r) for r in jobs.deal_report(spark, small_dir).collect())
    assert Counter(tuple(r) for r in jobs.stream_deal_report(spark, small_dir).collect()) == want
    assert Counter(tuple(r) for r in jobs.end_to_end_report(spark, small_dir).collect()) == want


def _status_rows(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_stream_scan_status_equals_batch(spark, small_dir):
    want = _status_rows(jobs.scan_status(spark, small_dir))
    assert _status_rows(jobs.stream_scan_status(spark, small_dir)) == want


def test_views_register_repeatably(spark, small_dir):
    first = Counter(tuple(r) for r in jobs.register_views(spark, small_dir).collect())
    again = Counter(tuple(r) for r in jobs.register_views(spark, small_dir).collect())
    assert first == again
    names = {t.name for t in spark.catalog.listTables()}
    assert {"crm_history", "crm_records", "crm_deal_report"} <= names


def test_current_plan_limits_window_groups(spark, small_dir):
    plan = cur.current_records(jobs._history(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_report_reads_only_needed_resources(spark, small_dir):
    plan = jobs.filter_tenant(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(resource" in plan or "PushedFilters: [IsNotNull(resource), In(resource" in plan


def test_report_parses_pages_once(spark, small_dir):
    plan = jobs.deal_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "raw_pages" not in plan and "from_json(body" not in plan


def test_only_requested_fields_are_computed(spark, small_dir):
    plan = jobs.record_identity(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "engagement.id" in plan and "lastmodifieddate" not in plan and "associations" not in plan


def test_stream_over_redelivered_pages_adds_nothing(spark, odd_dir):
    batch = keyed(jobs.ingest_scans(spark, odd_dir))
    streamed = keyed(jobs.stream_ingest(spark, odd_dir))
    assert streamed == batch
    assert max(streamed.values()) == 1


def test_scan_logs_of_many_tenants_share_files(spark):
    path = run_dir(spark, "test_scan_log_files")
    log = spark.createDataFrame([(f"tenant {k}", f"scan {k}") for k in range(60)], "tenant_id string, scan_id string")
    columns = [F.col(f.name) if f.name in log.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SCAN_LOG.fields]
    lk.write_scan_log(log.select(*columns), path)
    found = spark.read.schema(schemas.SCAN_LOG).parquet(path)
    assert {tuple(r) for r in found.select("tenant_id", "scan_id").collect()} == {tuple(r) for r in log.collect()}
    assert len(found.inputFiles()) <= 8
