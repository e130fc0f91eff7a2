"""What a load costs on a lake that holds thousands of folders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crmlake import schemas
from crmlake.session import run_dir
from crmlake.sources import lake as lk
from crmlake.sources.lake import Lake


def history(spark, *rows):
    envelope = [("t", resource, "1", "s", "b", 0, None, None, None, False, None, datetime(2026, 1, 2), load) for resource, load in rows]
    return spark.createDataFrame(envelope, StructType([*schemas.ENVELOPE.fields, StructField("load_id", StringType())]))


def stored(spark, lake):
    return sorted(map(tuple, lk.read_history_partitions(spark, lake.history).select("resource", "load_id").collect()))


def test_only_a_repeated_load_looks_at_stored_folders(spark, monkeypatch):
    lake = Lake(run_dir(spark, "test_new_load"))
    looks, look = [], lk._files_of
    monkeypatch.setattr(lk, "_files_of", lambda *args: looks.append(args[1]) or look(*args))
    lk.write_history(history(spark, ("deals", "first")), lake.history)
    looks.clear()
    lk.write_history(history(spark, ("deals", "second"), ("companies", "second")), lake.history)
    assert looks == []
    assert stored(spark, lake) == [("companies", "second"), ("deals", "first"), ("deals", "second")]
    lk.write_history(history(spark, ("deals", "second")), lake.history)
    assert looks
    assert stored(spark, lake) == [("deals", "first"), ("deals", "second")]


def test_a_load_that_stopped_half_way_is_replaced(spark, monkeypatch):
    lake = Lake(run_dir(spark, "test_stopped_load"))
    lk.write_history(history(spark, ("deals", "first")), lake.history)
    replace = lk.replace_partitions

    def stop_after_writing(*args):
        replace(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(lk, "replace_partitions", stop_after_writing)
        try:
            lk.write_history(history(spark, ("deals", "second"), ("companies", "second")), lake.history)
        except RuntimeError:
            pass
    lk.write_history(history(spark, ("deals", "second")), lake.history)
    assert stored(spark, lake) == [("deals", "first"), ("deals", "second")]


def test_loads_of_an_older_history_are_replaced(spark, monkeypatch):
    lake = Lake(run_dir(spark, "test_older_history"))
    with monkeypatch.context() as patch:
        patch.setattr(lk, "_begin", lambda *args: False)
        lk.write_history(history(spark, ("deals", "old")), lake.history)
    lk.write_history(history(spark, ("deals", "later")), lake.history)
    lk.write_history(history(spark, ("deals", "old")), lake.history)
    assert stored(spark, lake) == [("deals", "later"), ("deals", "old")]


def test_folders_are_not_listed_by_a_task_each(spark):
    path = f"{run_dir(spark, 'test_listing')}/quarantine"
    rows = spark.range(60).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.QUARANTINE.fields if f.name != "load_id"], F.col("id").cast("string").alias("load_id"))
    lk.write_quarantine(rows, path)
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        table = lk.read_quarantine(spark, path)
        tracker = spark.sparkContext.statusTracker()
        stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < sum(stage.numTasks for stage in stages) <= spark.sparkContext.defaultParallelism
    assert table.count() == 60


def test_ledger_rows_of_many_loads_share_files(spark):
    lake = Lake(run_dir(spark, "test_ledger_files"))
    ledgers = [
        (lk.write_quarantine, lk.read_quarantine, schemas.QUARANTINE, lake.quarantine, "load_id"),
        (lk.write_page_log, lk.read_page_log, schemas.PAGE_LOG, lake.page_log, "load_id"),
        (lk.append_watermarks, lk.read_watermark_log, schemas.WATERMARK_LOG, lake.watermark_log, "scan_id"),
    ]
    for write, read, schema, path, key in ledgers:
        def rows(first, last, tenant):
            named = {key: F.when(F.col("id") > 0, F.col("id").cast("string")), "tenant_id": F.lit(tenant)}
            return spark.range(first, last).select(*[named.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])

        write(rows(0, 60, "old"), path)
        write(rows(0, 2, "new"), path)  # load 0 has no name
        write(rows(2, 3, "none").limit(0), path, rows(2, 3, "none"))
        found = read(spark, path)
        assert len([f for f in found.inputFiles() if "_places" not in f]) <= 16
        counts = {r.tenant_id: r["count"] for r in found.groupBy("tenant_id").count().collect()}
        assert counts == {"old": 57, "new": 2}


def test_ledgers_of_an_older_lake_are_read_and_replaced(spark):
    path = Lake(run_dir(spark, "test_older_ledger")).quarantine
    cells = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.QUARANTINE.fields if f.name != "load_id"]
    rows = spark.range(3).select(*cells, F.col("id").cast("string").alias("load_id"))
    rows.write.partitionBy("load_id").parquet(path)
    assert lk.read_quarantine(spark, path).count() == 3
    lk.write_quarantine(rows.where("load_id = '1'").limit(0), path, rows.where("load_id = '1'"))
    assert sorted(r.load_id for r in lk.read_quarantine(spark, path).collect()) == ["0", "2"]
