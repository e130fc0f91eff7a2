"""Streaming state kept by Spark's state store.

The scan ledger is small (one entry per scan), so its latest state is a
streaming aggregation: ``max_by`` over the whole row, ordered by ``seq``.
In complete mode the state store holds one entry per scan and each trigger
rewrites the maintained table from it.  Late or out-of-order log rows are
handled by the ordering, not by arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmlake import schemas
from crmlake.operators.runs import SCAN_STATUS_COLUMNS

#: Log files that one micro-batch takes; each batch writes the whole status table again.
BATCH_BYTES = 16 << 20


def latest_scan_state(scan_log_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the row with the greatest ``seq`` per scan."""
    row = F.struct(*[c for c in SCAN_STATUS_COLUMNS if c != "scan_id"])
    return scan_log_stream.groupBy("scan_id").agg(F.max_by(row, "seq").alias("s")).select("scan_id", "s.*")


def run_scan_status(
    spark: SparkSession, log_path: str, table_path: str, checkpoint: str, batch_bytes: int = BATCH_BYTES
) -> None:
    """Maintains the scan status table at ``table_path`` from the log files at ``log_path``."""
    stream = (
        spark.readStream.schema(schemas.SCAN_LOG)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(log_path)
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    query = (
        latest_scan_state(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_scan_status(spark: SparkSession, table_path: str) -> DataFrame:
    fields = [schemas.SCAN_LOG[c] for c in SCAN_STATUS_COLUMNS]
    return spark.read.schema(StructType(fields)).parquet(table_path)
