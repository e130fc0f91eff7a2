"""The history lake: partitioned Parquet history plus its ledgers.

Layout under one root folder::

    history/resource=<r>/year=<yyyy>/month=<MM>/tenant=<sha256>/load_id=<load>/part-*.parquet
    page_log_shared/place=<id>/...       one progress row per landed page
    quarantine_shared/place=<id>/...     rejected records and unreadable pages
    watermark_log_shared/place=<id>/...  watermarks appended by completed scans
    <ledger>_places/...                  in which place of these three a load is read
    raw_pages/tenant_id=<t>/...                  durable landing copy of fetched pages
    history_packs/resource=<r>/year=<yyyy>/month=<MM>/tenant=<sha256>/pack=<id>/...
    history_places/...                 which loads of a partition are read from which pack
    history_begun/...                  the loads that were ever started

Every write is keyed by the load: writing a load again replaces all of its
earlier rows, also where it has none any more, and leaves other loads alone.
History does so by overwriting partitions, the ledgers by switching readers
to the new rows.
A load is a deterministic unit (one scan in batch ingest, one micro-batch in
streaming), never a per-run id, so a replay lands in the same folders.
Year and month come from the page's extraction time, which is stored with
the landed page and never re-stamped, so a replay in a later month still
overwrites the same partition.

Small files of many loads can be packed together (:func:`repack`).  The rows
of a packed load are read from its pack until the load is written again.

History files are sorted by tenant, resource and id within each written
partition so Parquet statistics can skip row groups on those keys.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmlake import schemas
from crmlake.functions import partition_keys, tenant_hash
from crmlake.operators.joins import broadcast_if_small
from crmlake.schemas import ENVELOPE_COLUMNS, PARTITION_COLUMNS
from crmlake.sources.places import Places, read_folders, read_if_written


@dataclass(frozen=True)
class Lake:
    """Paths of one lake root (any Hadoop file system URI)."""

    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def page_log(self) -> str:
        return f"{self.root}/page_log"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def watermark_log(self) -> str:
        return f"{self.root}/watermark_log"

    @property
    def raw_pages(self) -> str:
        return f"{self.root}/raw_pages"

    @property
    def current(self) -> str:
        return f"{self.root}/current"

    @property
    def scan_bounds(self) -> str:
        return f"{self.root}/scan_bounds"

    @property
    def run_reports(self) -> str:
        return f"{self.root}/run_reports"


def _files_of(spark: SparkSession, path: str, touched: DataFrame) -> set[str] | None:
    """Files under ``path`` with rows in the partitions that ``touched`` names; None before the first write."""
    names = touched.columns
    table = read_if_written(spark, ", ".join(f"{name} string" for name in names), path)
    if table is None:
        return None
    stored = table.select(*names, F.col("_metadata.file_path").alias("file"))
    # Spark prunes partitions by the other side of a join only where that side is filtered.
    wanted = touched.distinct().where(F.col(names[0]) >= "")
    files = stored.join(wanted, names, "left_semi").select("file").distinct()
    return {unquote(r.file) for r in files.toLocalIterator()}  # Spark reports paths URL-encoded


def replace_partitions(rows: DataFrame, path: str, partition_by: list[str], touched: DataFrame, new: bool = False) -> None:
    """Writes ``rows`` so that they are all that is left in the partitions that ``touched`` names.

    ``touched`` has some of the partition columns, for example the loads
    being written.  Spark's overwrite replaces the partitions that get rows;
    those of ``touched`` that get none any more are overwritten with an
    empty table afterwards.  Readers may see such a partition's old rows
    until then, and running the write again finishes an interrupted one.

    Where nothing can be replaced, because the table isn't there yet or the
    caller knows that all partitions of ``rows`` are ``new``, the rows are
    appended: an overwrite has the driver move each partition by itself.
    """
    spark = rows.sparkSession
    before = None if new else _files_of(spark, path, touched)
    if before is None:
        rows.write.mode("append").partitionBy(*partition_by).parquet(path)
        return
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    if before:
        nothing = rows.drop(*partition_by).schema
        for folder in sorted({file.rpartition("/")[0] for file in before & _files_of(spark, path, touched)}):
            spark.createDataFrame([], nothing).write.mode("overwrite").parquet(folder)


def with_partition_columns(rows: DataFrame) -> DataFrame:
    """Adds year, month and tenant hash from the row's extraction time and tenant."""
    keys = partition_keys(F.col("extracted_at"), F.col("tenant_id"))
    return rows.select("*", *[c.alias(n) for n, c in keys.items()])


def _begin(spark: SparkSession, path: str, loads: DataFrame) -> bool:
    """Notes that ``loads`` are being written to the table at ``path``; True if none of them ever was before.

    A load that stopped half way has been noted, so its next run looks for
    what the first one left.  A new load needs no look at the stored folders,
    which grow in number with every load.
    """
    noted = f"{path}_begun"
    loads = loads.select("load_id").distinct()
    begun = read_if_written(spark, "load_id string", noted)
    new = begun is not None and loads.intersect(begun).isEmpty()
    stored = read_if_written(spark, "load_id string", path) if begun is None else None
    if stored is not None:  # a history from before loads were noted
        loads = loads.union(stored.select("load_id")).distinct()
    loads.coalesce(1).write.mode("append").parquet(noted)
    return new


def write_history(rows: DataFrame, path: str, loads: DataFrame | None = None) -> None:
    """Writes envelope rows carrying ``load_id`` as partitioned Parquet.

    All earlier rows of the loads in ``loads`` (by default those of ``rows``)
    are replaced, other loads stay; ``rows`` has no row of those.  Rows are
    rebalanced on the partition columns first: adaptive execution packs
    small folders into few tasks and splits a hot tenant's folder into
    several files of the advisory size, so neither tiny files nor one giant
    task appear.  Within each file rows are sorted by tenant and id.  An
    empty input writes no data files.
    """
    out = with_partition_columns(rows).select(
        *[c for c in ENVELOPE_COLUMNS if c != "resource"], *PARTITION_COLUMNS
    )
    balanced = out.hint("rebalance", *PARTITION_COLUMNS)
    clustered = balanced.sortWithinPartitions(*PARTITION_COLUMNS, "tenant_id", "id")
    loads = rows.select("load_id") if loads is None else loads
    new = _begin(rows.sparkSession, path, loads)
    replace_partitions(clustered, path, PARTITION_COLUMNS, loads, new)
    if not new:
        _unpack(rows.sparkSession, path, loads)


# -- packed history -----------------------------------------------------------

# A partition that several loads share, and what it holds of one load.
HISTORY_PARTITION = ["resource", "year", "month", "tenant"]
LOAD_KEY = [*HISTORY_PARTITION, "load_id"]
OWN_FOLDER = "own"


def _places(path: str) -> Places:
    return Places(f"{path}_places", tuple(LOAD_KEY))


def stored_history(spark: SparkSession, path: str, *extra: Column) -> DataFrame:
    """History rows with their partition columns and load, each from the place where its load is read.

    ``extra`` may name columns of the files' metadata.  Before anything is
    packed this is a plain read; afterwards packed loads are left out of the
    loads' own folders and read from their packs, by a join with the ledger
    on partition columns.
    """
    loads = read_folders(spark, schemas.HISTORY, path).select("*", *extra)
    places = _places(path).current(spark)
    if places is None:
        return loads
    packed = broadcast_if_small(places.where(F.col("place") != OWN_FOLDER).withColumnRenamed("place", "pack"))
    packs = read_folders(spark, f"{_ddl(schemas.HISTORY)}, pack string", f"{path}_packs").select("*", *extra)
    return loads.join(packed, LOAD_KEY, "left_anti").unionByName(packs.join(packed, [*LOAD_KEY, "pack"], "left_semi").drop("pack"))


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _unpack(spark: SparkSession, path: str, loads: DataFrame) -> None:
    """Reads ``loads``, which were written again, from their own folders."""
    places = _places(path)
    current = places.current(spark)
    if current is not None:
        back = current.where(F.col("place") != OWN_FOLDER).join(loads.select("load_id").distinct(), "load_id", "left_semi")
        places.switch(back.withColumn("place", F.lit(OWN_FOLDER)))


def history_files(spark: SparkSession, path: str) -> DataFrame:
    """Per partition of the history: rows, distinct scans, data files and their size in bytes."""
    rows = stored_history(spark, path, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    found = rows.groupBy(*HISTORY_PARTITION).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("scan_id").alias("scans"), F.collect_set(F.struct("file", "size")).alias("found"),
    )
    total = F.aggregate("found", F.lit(0).cast("long"), lambda size, file: size + file["size"])
    return found.select(*HISTORY_PARTITION, "rows", "scans", F.size("found").cast("long").alias("files"), total.alias("bytes"))


def repack(spark: SparkSession, path: str, partitions: DataFrame, without: DataFrame | None = None) -> None:
    """Rewrites whole partitions of the history, each into the number of ``files`` that ``partitions`` gives.

    All loads of a partition go into one pack.  Rows whose (batch_id,
    record_pos) is in ``without`` are left out; no other row changes.
    A stop before the end changes nothing for readers, and a load that is
    written again later replaces its packed rows.
    """
    targets = broadcast_if_small(partitions.select(*HISTORY_PARTITION, "files"))
    rows = stored_history(spark, path).join(targets, HISTORY_PARTITION)
    pack = uuid.uuid4().hex
    moved = rows.select(*LOAD_KEY).distinct().withColumn("place", F.lit(pack))
    kept = rows if without is None else rows.join(without, ["batch_id", "record_pos"], "left_anti")
    slot = F.pmod(F.xxhash64("tenant_id", "id"), F.col("files")).alias("slot")
    dealt = kept.withColumn("slot", slot).repartition(*HISTORY_PARTITION, "slot").sortWithinPartitions(*HISTORY_PARTITION, "tenant_id", "id")
    columns = [f.name for f in schemas.HISTORY.fields]
    packed = dealt.select(*columns).withColumn("pack", F.lit(pack))
    packed.write.mode("append").partitionBy(*HISTORY_PARTITION, "pack").parquet(f"{path}_packs")
    _places(path).switch(moved)


def read_history(
    spark: SparkSession,
    path: str,
    resource: str | None = None,
    tenant_id: str | None = None,
) -> DataFrame:
    """Reads history back with the explicit schema, as envelope columns.

    ``resource`` and ``tenant_id`` prune partitions: the tenant filter is
    applied to the hashed ``tenant`` folder as well as the column.  A
    missing history folder is an error; an empty selection gives no rows.
    """
    df = stored_history(spark, path)
    if resource is not None:
        df = df.where(F.col("resource") == F.lit(resource))
    if tenant_id is not None:
        df = df.where(
            (F.col("tenant") == tenant_hash(F.lit(tenant_id))) & (F.col("tenant_id") == F.lit(tenant_id))
        )
    return df.select(*ENVELOPE_COLUMNS)


def read_history_partitions(spark: SparkSession, path: str) -> DataFrame:
    """History with its partition columns, for per-partition reports."""
    return stored_history(spark, path)


# -- ledgers ------------------------------------------------------------------


def _write_ledger(rows: DataFrame, path: str, key: str, touched: DataFrame) -> None:
    """Writes ``rows`` so that they are all that the ledger holds of the loads or scans in ``touched``.

    A load has few rows in a ledger, so all that are written together share
    files; with a folder for each, making the folders would take longer than
    everything else.  Readers are switched to the new rows at the end.
    """
    place = uuid.uuid4().hex
    rows.withColumn("place", F.lit(place)).hint("rebalance").write.mode("append").partitionBy("place").parquet(f"{path}_shared")
    Places(f"{path}_places", (key,)).switch(touched.select(key).distinct().withColumn("place", F.lit(place)))


def _read_ledger(spark: SparkSession, schema: StructType, path: str, key: str) -> DataFrame:
    """The ledger's rows, each load's or scan's from where it was written last.

    Those of a lake from before they shared files are in folders of their own.
    """
    places = Places(f"{path}_places", (key,)).current(spark)
    if places is None:
        return read_folders(spark, schema, path)
    places = broadcast_if_small(places.withColumnsRenamed({key: "_key", "place": "_place"}))
    own = F.col(key).eqNullSafe(F.col("_key"))
    names = [f.name for f in schema.fields]
    shared = read_folders(spark, f"{_ddl(schema)}, place string", f"{path}_shared")
    rows = shared.join(places, own & (F.col("place") == F.col("_place")), "left_semi").select(*names)
    older = read_if_written(spark, schema, path)
    return rows if older is None else rows.unionByName(older.join(places, own, "left_anti").select(*names))


def write_page_log(pages: DataFrame, path: str, loads: DataFrame | None = None) -> None:
    """Writes page progress rows; earlier ones of the loads in ``loads``, by default those of ``pages``, are replaced."""
    cols = [f.name for f in schemas.PAGE_LOG.fields]
    _write_ledger(pages.select(*cols), path, "load_id", pages if loads is None else loads)


def read_page_log(spark: SparkSession, path: str) -> DataFrame:
    return _read_ledger(spark, schemas.PAGE_LOG, path, "load_id")


def write_quarantine(rows: DataFrame, path: str, loads: DataFrame | None = None) -> None:
    """Writes rejected rows; earlier ones of the loads in ``loads``, by default those of ``rows``, are replaced."""
    cols = [f.name for f in schemas.QUARANTINE.fields]
    _write_ledger(rows.select(*cols), path, "load_id", rows if loads is None else loads)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _read_ledger(spark, schemas.QUARANTINE, path, "load_id")


def append_watermarks(rows: DataFrame, path: str, scans: DataFrame | None = None) -> None:
    """Appends committed watermarks.

    Earlier commits of the scans in ``scans``, by default those of ``rows``,
    are replaced, so the log stays free of growing duplicates; readers take
    the maximum per key anyway.
    """
    cols = [f.name for f in schemas.WATERMARK_LOG.fields]
    _write_ledger(rows.select(*cols), path, "scan_id", rows if scans is None else scans)


def read_watermark_log(spark: SparkSession, path: str) -> DataFrame:
    return _read_ledger(spark, schemas.WATERMARK_LOG, path, "scan_id")


def write_raw_pages(pages: DataFrame, path: str) -> None:
    """Lands fetched pages durably, partitioned by tenant, before any load reads them.

    Landing only appends: pages arrive over time and the landed copy is the
    one every later step (and every replay) reads, so nothing is re-fetched
    or re-stamped.  Pages are gathered by tenant first, so that a tenant's
    folder gets few files, however many tasks read the pages.
    """
    cols = [f.name for f in schemas.RAW_PAGES.fields]
    pages.select(*cols).hint("rebalance", "tenant_id").write.mode("append").partitionBy("tenant_id").parquet(path)


def write_scan_log(rows: DataFrame, path: str) -> None:
    """Appends scan log rows for streaming readers.

    A tenant has few of them, so they share files: streams list every folder
    and file, and with one for each tenant that would cost more than the rows.
    """
    cols = [f.name for f in schemas.SCAN_LOG.fields]
    rows.select(*cols).hint("rebalance").write.mode("append").parquet(path)


def read_raw_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_folders(spark, schemas.RAW_PAGES, path).select(
        *[f.name for f in schemas.RAW_PAGES.fields]
    )
