"""Rows that several outputs are derived from, stored once on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


# Long texts that hardly repeat, so that looking for repeats among them only costs time.
_UNLIKE = {f"parquet.enable.dictionary#{name}": "false" for name in ("properties", "payload")}


@contextmanager
def staged(rows: DataFrame, root: str) -> Iterator[DataFrame]:
    """``rows`` written below ``root`` and read back; removed again at the end.

    Each reader takes only the columns it needs from storage, so nothing has
    to fit in the executors' memory and a lost executor costs no parsing.
    """
    spark = rows.sparkSession
    folder = f"{root}/_staging/{uuid.uuid4().hex}"
    rows.write.options(**_UNLIKE).parquet(folder)
    try:
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
