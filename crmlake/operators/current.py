"""Current state: the latest version of every record.

The winner per (tenant_id, resource, id) is the row with the greatest
``(updated_at, extracted_at, batch_id, record_pos)``, and every value comes
from that one row.  Archived rows take part, so an archived latest version
hides the record instead of reviving an older active one.  Rows from scans
of any status count.  The result does not depend on load order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.schemas import CURRENT_COLUMNS

RECORD_KEY = ["tenant_id", "resource", "id"]
VERSION_ORDER = ["updated_at", "extracted_at", "batch_id", "record_pos"]


def latest_version_window() -> Window:
    return Window.partitionBy(*RECORD_KEY).orderBy(*[F.col(c).desc() for c in VERSION_ORDER])


def current_records(history: DataFrame) -> DataFrame:
    """One row per record key holding all values of its latest version.

    Planned as ``row_number() = 1``: Spark limits each window group to its
    top row before and after the shuffle, and unused columns are pruned.
    """
    ranked = history.withColumn("_rank", F.row_number().over(latest_version_window()))
    return ranked.where(F.col("_rank") == 1).select(*CURRENT_COLUMNS)


def active(current: DataFrame, resource: str) -> DataFrame:
    """One resource's current records that are not archived.

    Applied after the latest version is chosen: filtering earlier would
    revive an older active version of an archived record.
    """
    return current.where((F.col("resource") == resource) & ~F.col("archived"))
