"""Small pieces that several operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.session import shared_dir

# White space that ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Setting that has Spark delete a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null or blank text."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BLANK_RUN)).otherwise(F.array().cast("array<string>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    The optimizer may copy an expression into the lambda of a higher-order
    function, which then computes it for every element; a lambda's own
    variable cannot be copied.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` computed now and kept in the cluster's shared checkpoint folder.

    Later steps read the stored rows, so they neither repeat the work nor
    depend on the executors that did it.  Nothing reads the shuffle files of
    this step again, so they are freed at once and don't pile up on the
    executors' disks step by step.
    """
    spark = frame.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return frame.select("*").checkpoint()  # a new frame, as one made earlier keeps the earlier setting
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def broadcast_small(frame: DataFrame, rows: int, most: int = 500_000) -> DataFrame:
    """``frame`` marked for broadcast when its counted ``rows`` are few; else left to a shuffled join."""
    return F.broadcast(frame) if rows <= most else frame
