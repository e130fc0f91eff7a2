"""Published views over a lake: history, current state and the deal report.

Registering is repeatable: each call replaces the session views with plans
over the lake's written history, so reports always read written data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from crmlake.operators.current import current_records
from crmlake.operators.reports import deal_report
from crmlake.sources.lake import Lake, read_history

HISTORY_VIEW = "crm_history"
CURRENT_VIEW = "crm_records"
REPORT_VIEW = "crm_deal_report"


def register(spark: SparkSession, lake: Lake) -> list[str]:
    """Creates or replaces the three views and returns their names."""
    read_history(spark, lake.history).createOrReplaceTempView(HISTORY_VIEW)
    current_records(spark.table(HISTORY_VIEW)).createOrReplaceTempView(CURRENT_VIEW)
    deal_report(spark.table(CURRENT_VIEW)).createOrReplaceTempView(REPORT_VIEW)
    return [HISTORY_VIEW, CURRENT_VIEW, REPORT_VIEW]
