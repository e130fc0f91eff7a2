"""What open deals are likely to bring in, judged by how earlier deals ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.functions import json_string, object_fields, parse_amount
from crmlake.operators.current import VERSION_ORDER

WON, LOST = "closedwon", "closedlost"


def deal_forecast(history: DataFrame) -> DataFrame:
    """Open deals per tenant, pipeline and stage, with the amount to expect of them.

    The expected amount is that of the open deals times the share of won ones
    among the won and lost deals of the pipeline that once stood in the stage.
    A deal belongs to the pipeline its latest version names, and counts once
    for a stage however many versions it has there.  Archived deals don't
    count, and the case of stages doesn't matter.  Without an amount or an
    ended deal to judge by, nothing is expected (null).

    One shuffle brings a deal's versions together, already merged on the map
    side to the latest one and the few stages passed; a second one adds up.
    """
    fields = object_fields(F.col("properties"), ["amount", "dealstage", "pipeline"])
    versions = history.where(F.col("resource") == "deals").select(
        "tenant_id", "id", "archived", F.struct(*VERSION_ORDER).alias("version"), fields.alias("f"),
    ).select(
        "tenant_id", "id", "archived", "version", json_string(F.col("f.pipeline")).alias("pipeline_id"),
        F.lower(json_string(F.col("f.dealstage"))).alias("stage"), parse_amount(json_string(F.col("f.amount"))).alias("amount"),
    )
    latest = F.max_by(F.struct("pipeline_id", "stage", "amount", "archived"), "version")
    deals = versions.groupBy("tenant_id", "id").agg(latest.alias("now"), F.collect_set("stage").alias("passed")).where(~F.col("now.archived"))

    ended = F.col("now.stage").isin(WON, LOST)
    stages = F.explode(F.when(ended, F.col("passed")).otherwise(F.array("now.stage")))
    counted = deals.select("tenant_id", "now.pipeline_id", stages.alias("deal_stage"), ended.alias("ended"), (F.col("now.stage") == WON).alias("won"), "now.amount")
    sums = counted.groupBy("tenant_id", "pipeline_id", "deal_stage").agg(
        F.count_if(~F.col("ended")).alias("open_deals"), F.sum(F.when(~F.col("ended"), F.col("amount"))).alias("open_amount"),
        F.count_if("ended").alias("ended"), F.count_if("won").alias("won"),
    )
    return sums.where("open_deals > 0").withColumn("expected_amount", F.try_divide(F.col("open_amount") * F.col("won"), F.col("ended")))
