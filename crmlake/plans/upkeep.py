"""Upkeep of stored history: joining small files and removing old versions.

Both rewrite whole partitions into packs and switch readers to them at the
end (see :func:`crmlake.sources.lake.repack`), so a stop half way loses
nothing and the job can simply run again.  What to rewrite is found once and
stored for the run: finding it opens every file of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.operators.current import RECORD_KEY, VERSION_ORDER
from crmlake.sources import lake as lk
from crmlake.sources.lake import HISTORY_PARTITION, Lake
from crmlake.sources.staging import staged

#: Size that data files are joined up to.
FILE_BYTES = 256 << 20
#: Superseded versions are kept this long, counted back from the newest fetched page.
KEEP_DAYS = 90


def compact_history(spark: SparkSession, lake: Lake, file_bytes: int = FILE_BYTES) -> None:
    """Joins the files of every partition that can do with fewer.

    Each load adds a file to every partition it has rows in, so a tenant's
    month gathers as many small files as it has loads.
    """
    files = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1))
    crowded = lk.history_files(spark, lake.history).where(files < F.col("files"))
    with staged(crowded.select(*HISTORY_PARTITION, files.alias("files")), lake.root) as targets:
        lk.repack(spark, lake.history, targets)


def superseded(history: DataFrame, keep_days: int = KEEP_DAYS) -> DataFrame:
    """History rows that may go: a newer version exists, and they were fetched too long ago.

    The newest version of each record comes from one aggregation, combined
    before the shuffle; only rows past the time limit are compared with it.
    """
    newest_page = history.agg(F.max(F.unix_micros("extracted_at"))).first()[0]
    if newest_page is None:
        return history
    limit = newest_page - keep_days * 86_400_000_000
    version = F.struct(*VERSION_ORDER)
    latest = history.groupBy(*RECORD_KEY).agg(F.max(version).alias("latest"))
    old = history.where(F.unix_micros("extracted_at") < limit)
    return old.join(latest, RECORD_KEY).where(version < F.col("latest")).select(*history.columns)


def expire_history(spark: SparkSession, lake: Lake, keep_days: int = KEEP_DAYS) -> None:
    """Rewrites the partitions that hold superseded rows past the limit, without these rows.

    Current state doesn't change, nor does any report on it.  A scan that is
    loaded again brings its old versions back until the next run.
    """
    history = lk.read_history_partitions(spark, lake.history)
    with staged(superseded(history, keep_days).select(*HISTORY_PARTITION, "batch_id", "record_pos"), lake.root) as gone:
        holding = lk.history_files(spark, lake.history).join(gone, HISTORY_PARTITION, "left_semi")
        with staged(holding.select(*HISTORY_PARTITION, "files"), lake.root) as targets:
            lk.repack(spark, lake.history, targets, without=gone.select("batch_id", "record_pos"))
