"""Where the parts of a table are read from: one ledger row switches a part to new files.

Rewriting stored files in place loses rows when the job stops half way.
Instead the new files are written beside the old ones, in a folder that no
reader looks at yet, and one append to a ledger then names that folder as the
place of every part that moved.  The append is a single file, so readers see
all of a switch or nothing of it, and a job that stops before it leaves the
table as it was.

Files that no part is read from any more stay on storage, because a reader
that started before the switch may still need them; ``replaced`` lists their
places for the storage's own clean-up.  One writer at a time may switch parts
of one table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Setting for the most tasks that list the folders of a table.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_folders(spark: SparkSession, schema, path: str) -> DataFrame:
    """The Parquet table at ``path``, its folders listed by no more tasks than there are cores.

    Left alone, Spark lists every folder in a task of its own.  A history has
    thousands, and starting a task and sending its result to the driver takes
    longer than listing a folder.
    """
    most = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(most), spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema(schema).parquet(path)
    finally:
        spark.conf.set(LISTING_TASKS, most)


def read_if_written(spark: SparkSession, schema, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return read_folders(spark, schema, path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@dataclass(frozen=True)
class Places:
    """The ledger at ``path`` of the places of parts, each named by the columns ``keys``."""

    path: str
    keys: tuple[str, ...]

    def _log(self, spark: SparkSession) -> DataFrame | None:
        columns = ", ".join(f"{key} string" for key in self.keys)
        return read_if_written(spark, f"{columns}, place string, turn long", self.path)

    def current(self, spark: SparkSession) -> DataFrame | None:
        """One row per part that ever moved, with its ``place``; None when none has."""
        log = self._log(spark)
        return None if log is None else log.groupBy(*self.keys).agg(F.max_by("place", "turn").alias("place"))

    def switch(self, moved: DataFrame) -> None:
        """Makes ``place`` in ``moved`` the place of each part there, for all of them at once."""
        log = self._log(moved.sparkSession)
        last = None if log is None else log.agg(F.max("turn")).first()[0]
        rows = moved.select(*self.keys, "place", F.lit((last or 0) + 1).cast("long").alias("turn"))
        rows.coalesce(1).write.mode("append").parquet(self.path)

    def replaced(self, spark: SparkSession) -> DataFrame | None:
        """Earlier places of parts that have moved on."""
        log = self._log(spark)
        return None if log is None else log.select(*self.keys, "place").distinct().exceptAll(self.current(spark).select(*self.keys, "place"))
