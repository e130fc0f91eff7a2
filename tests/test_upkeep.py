"""Stored history over time: reloads, packing, expiry, monthly runs and stops half way."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crmlake import jobs, schemas
from crmlake.operators.current import current_records
from crmlake.operators.reports import deal_report
from crmlake.plans import monthly, upkeep
from crmlake.plans import ingest as ingest_plan
from crmlake.session import run_dir
from crmlake.sources import lake as lk
from crmlake.sources.lake import Lake
from crmlake.sources.places import Places

NOW = datetime(2026, 6, 1)
LOADED = StructType([*schemas.ENVELOPE.fields, StructField("load_id", StringType())])


def bag(df) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def history(spark, *rows):
    """Rows of (id, load, days before now, archived), all of one deal list; made up for the tests."""
    made = [("t", "deals", i, load, f"{load}-{i}", 0, f'{{"dealname":"{load}"}}', "{}", [], gone, NOW - timedelta(days), NOW - timedelta(days), load)
            for i, load, days, gone in rows]
    return spark.createDataFrame(made, LOADED)


def loads_of(spark, lake):
    return sorted((r.id, r.load_id) for r in lk.read_history_partitions(spark, lake.history).collect())


class Stop(Exception):
    """A stop of the job, just before readers are switched to its files."""


def stop_before_switch(monkeypatch):
    def switch(self, moved):
        raise Stop
    monkeypatch.setattr(Places, "switch", switch)


@pytest.mark.parametrize("load", ["s:1", "s 1", "50%", "ü/1"])
def test_a_rewrite_replaces_loads_of_any_name(spark, load):
    lake = Lake(run_dir(spark, "test_names"))
    lk.write_history(history(spark, ("1", load, 0, False), ("2", load, 40, False), ("3", "other", 0, False)), lake.history)
    lk.write_history(history(spark, ("1", load, 0, False)), lake.history)
    assert loads_of(spark, lake) == [("1", load), ("3", "other")]


def test_packed_history_keeps_rows_and_takes_reloads(spark, monkeypatch):
    lake = Lake(run_dir(spark, "test_pack"))
    rows = [(str(k), f"s{k % 4}", 1 + k % 2, False) for k in range(12)]
    lk.write_history(history(spark, *rows), lake.history)
    before = bag(lk.read_history(spark, lake.history))
    with monkeypatch.context() as patch:
        stop_before_switch(patch)
        with pytest.raises(Stop):
            upkeep.compact_history(spark, lake)
    assert bag(lk.read_history(spark, lake.history)) == before
    files = lk.history_files(spark, lake.history).first()
    assert (files.rows, files.scans, files.files) == (12, 4, 4)
    for _ in range(2):
        upkeep.compact_history(spark, lake)
        assert bag(lk.read_history(spark, lake.history)) == before
        assert lk.history_files(spark, lake.history).first().files == 1
    # A packed load comes again with fewer rows, then with none in this month.
    lk.write_history(history(spark, ("1", "s1", 2, False)), lake.history)
    assert loads_of(spark, lake) == sorted([("1", "s1"), *((i, s) for i, s, _, _ in rows if s != "s1")])
    upkeep.compact_history(spark, lake)
    lk.write_history(history(spark, ("1", "s1", 80, False)), lake.history)
    assert loads_of(spark, lake) == sorted([("1", "s1"), *((i, s) for i, s, _, _ in rows if s != "s1")])
    assert lk.read_history(spark, lake.history, "deals", "t").count() == 10


def test_only_old_superseded_versions_expire(spark, monkeypatch):
    lake = Lake(run_dir(spark, "test_expire"))
    rows = [("1", "a", 200, False), ("1", "b", 91, False), ("1", "c", 90, False), ("1", "d", 0, False),
            ("2", "a", 200, False), ("2", "b", 150, True), ("3", "a", 300, True), ("4", "d", 0, False)]
    lk.write_history(history(spark, *rows), lake.history)
    current = bag(current_records(lk.read_history(spark, lake.history)))
    with monkeypatch.context() as patch:
        stop_before_switch(patch)
        with pytest.raises(Stop):
            upkeep.expire_history(spark, lake)
    assert len(loads_of(spark, lake)) == len(rows)
    for _ in range(2):
        upkeep.expire_history(spark, lake)
        assert loads_of(spark, lake) == [("1", "c"), ("1", "d"), ("2", "b"), ("3", "a"), ("4", "d")]
    assert bag(current_records(lk.read_history(spark, lake.history))) == current


@pytest.fixture(scope="module")
def monthly_lake(spark, small_dir):
    frames = jobs._frames(spark, small_dir)
    lake = Lake(run_dir(spark, "test_monthly"))
    monthly.start_lake(frames.watermark_log, lake)
    months = sorted({r.run_month for r in monthly.run_months(frames.scan_log).collect()})
    for month in months:
        monthly.run_month(spark, frames, lake, month)
    return frames, lake, months


def tables(spark, lake):
    return [bag(x) for x in (lk.read_history(spark, lake.history), lk.read_quarantine(spark, lake.quarantine), lk.read_page_log(spark, lake.page_log),
                             lk.read_watermark_log(spark, lake.watermark_log), monthly.read_reports(spark, lake))]


def test_monthly_runs_equal_one_sync(spark, small_dir, monthly_lake):
    frames, lake, _ = monthly_lake
    assert bag(lk.read_history(spark, lake.history)) == bag(jobs.incremental_sync(spark, small_dir))
    pages = frames.raw_pages.select("tenant_id", "scan_id", "resource", "page").distinct().count()
    totals = monthly.read_reports(spark, lake).agg(F.sum("pages"), F.sum("kept"), F.sum("rejected") + F.sum("bad_pages")).first()
    assert tuple(totals) == (pages, lk.read_history(spark, lake.history).count(), lk.read_quarantine(spark, lake.quarantine).count())
    assert deal_report(current_records(lk.read_history(spark, lake.history))).count() > 0


def test_a_repeated_month_changes_nothing(spark, monthly_lake):
    frames, lake, months = monthly_lake
    before = tables(spark, lake)
    monthly.run_month(spark, frames, lake, months[1])
    assert tables(spark, lake) == before


def test_watermarks_after_each_month(spark, monthly_lake):
    frames, lake, months = monthly_lake
    rows = monthly.read_reports(spark, lake).collect()
    last = {(r.tenant_id, r.resource): (r.run_month, r.watermark) for r in sorted(rows, key=lambda r: r.run_month)}
    final = {(r.tenant_id, r.resource): r.watermark for r in ingest_plan.final_watermarks(spark, frames, lake).collect()}
    assert {k: v for k, (_, v) in last.items()} == {k: final.get(k) for k in last}
    for r in rows:
        assert r.watermark is None or r.watermark <= last[r.tenant_id, r.resource][1]


def test_progress_comes_from_the_page_log(spark, monthly_lake):
    frames, lake, _ = monthly_lake
    found = monthly.progress(spark, lake, frames.scan_log)
    kept = lk.read_history(spark, lake.history).groupBy("scan_id", "resource").count().withColumnRenamed("count", "records")
    assert bag(found.where("records > 0").select("scan_id", "resource", "records").join(kept.select("scan_id"), "scan_id", "left_semi")) == bag(
        kept.join(found.select("scan_id", "resource"), ["scan_id", "resource"], "left_semi"))
    assert found.where("pages > 0 and done").count() > 0
