"""Session settings and the shared work folder.

The jobs compare and render instants in UTC and rely on a few settings:

* ``spark.sql.session.timeZone=UTC`` so time text without a zone means UTC
  and partition folders use UTC year and month;
* ``spark.sql.variant.allowDuplicateKeys=true`` so a record with a repeated
  JSON key keeps the last value, as ordinary JSON readers do;
* adaptive execution on, so small join sides are broadcast only after their
  size has been measured at run time and skewed partitions are split.

Jobs that write (history, ledgers, streaming checkpoints) put their output
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder
must be on shared storage; on a cluster the library never invents one, and
only in local mode, where every task runs on one machine, does it name a
scratch folder when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
}



# Settings for a large cluster.  Shuffles start from many partitions and
# adaptive execution coalesces them to the advisory size, so the same job
# fits both a small and a very large input; skewed join partitions above the
# thresholds are split.  Input splits of 256 MB keep tasks few without
# holding more than a few thousand landed pages each.
SCALE_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.speculation": "false",
}


def build_session(master: str = "local[*]", app_name: str = "crmlake", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, where every task shares
    one machine, a fresh scratch folder is named and recorded in the
    session.  On a cluster an unset folder is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="crmlake-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage "
        "(for example an s3a:// or hdfs:// folder) before running jobs that write"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/crmlake/{job}/{uuid.uuid4().hex}"
