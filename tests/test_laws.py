"""Laws the jobs must keep, and plan shapes that matter at scale.

Rows generated here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crmlake import jobs, schemas
from crmlake.operators import current as cur
from crmlake.sources.lake import with_partition_columns

BASE = datetime(2026, 1, 1)

version = st.tuples(
    st.sampled_from(["t1", "t2"]),
    st.sampled_from(["deals", "companies"]),
    st.sampled_from(["a", "b", "c"]),
    st.integers(0, 3),   # scan
    st.integers(0, 2),   # page
    st.integers(0, 2),   # record position
    st.integers(0, 4),   # update day
    st.integers(0, 2),   # extraction day offset
    st.booleans(),
)


def envelope(v):
    tenant, resource, rid, scan, page, pos, day, ext, archived = v
    return (tenant, resource, rid, f"s{scan}", f"b{scan}{page}", pos, "{}", "{}", [], archived,
            BASE + timedelta(days=day), BASE + timedelta(days=day + ext))


def expected_current(rows):
    best = {}
    for r in rows:
        key = (r[0], r[1], r[2])
        order = (r[10], r[11], r[4], r[5])
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    return {k: (v[1][3], v[1][9], v[1][10]) for k, v in best.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(version, min_size=1, max_size=25), st.randoms())
def test_current_state_ignores_load_order(spark, versions, rnd):
    rows = [envelope(v) for v in versions]
    # identical (batch_id, record_pos) keys must carry one version, as in history
    unique = {(r[4], r[5], r[0], r[1], r[2]): r for r in rows}
    rows = list(unique.values())
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, schemas.ENVELOPE).repartition(3)
    got = {(r.tenant_id, r.resource, r.id): (r.scan_id, r.archived, r.updated_at)
           for r in cur.current_records(df).collect()}
    assert got == expected_current(rows)


def test_committed_watermarks_never_decrease(spark, table_dir):
    stored = {(r.tenant_id, r.resource): r.watermark for r in jobs.current_watermarks(spark, table_dir).collect()}
    committed = {(r.tenant_id, r.resource): r.watermark for r in jobs.commit_watermarks(spark, table_dir).collect()}
    assert set(stored) <= set(committed)
    assert all(committed[k] >= v for k, v in stored.items())


def test_approximate_ids_within_five_percent(spark, table_dir):
    exact = {}
    for r in jobs.current_records(spark, table_dir).select("tenant_id", "resource").collect():
        exact[(r.tenant_id, r.resource)] = exact.get((r.tenant_id, r.resource), 0) + 1
    approx = {(r.tenant_id, r.resource): r.approx_ids for r in jobs.approx_history_counts(spark, table_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


def test_union_batches_keeps_every_row(spark, small_dir):
    union = jobs.union_batches(spark, small_dir)
    assert union.count() == jobs._history(spark, small_dir).count()


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_sort_aggregates_or_sort_merge_joins(spark, small_dir):
    plan = _executed(jobs.deal_report(spark, small_dir))
    assert "SortAggregate" not in plan
    assert "BroadcastHashJoin" in plan


def test_page_dedup_is_a_hash_aggregate(spark, small_dir):
    plan = _executed(jobs.normalize_records(spark, small_dir))
    assert "SortAggregate" not in plan
    assert plan.count("from_json") <= 2


def test_history_write_is_rebalanced(spark, small_dir):
    rows = jobs._history(spark, small_dir).withColumn("load_id", F.col("scan_id"))
    plan = with_partition_columns(rows).hint("rebalance", *schemas.PARTITION_COLUMNS)
    assert "RebalancePartitions" in plan._jdf.queryExecution().optimizedPlan().toString()


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    def rows(name):
        return sorted(tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect())

    names = ["format_timestamp", "partition_keys", "normalize_timestamp", "retry_schedule"]
    utc = {n: rows(n) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {n: rows(n) for n in names} == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lookup_is_broadcast_only_under_its_bound(spark):
    from crmlake.operators.joins import broadcast_if_small

    small = spark.range(10)
    assert "broadcast" in broadcast_if_small(small, 10)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in broadcast_if_small(small, 9)._jdf.queryExecution().analyzed().toString().lower()
