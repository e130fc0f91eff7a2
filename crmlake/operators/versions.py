"""What history tells about records over time: their changes, and the sales funnel at past months' ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlake.functions import json_string, object_fields, parse_amount
from crmlake.functions.timestamps import utc_month, utc_year
from crmlake.operators.current import RECORD_KEY, VERSION_ORDER

#: Properties that only say when a record changed.
TIME_PROPERTIES = ["hs_lastmodifieddate", "lastmodifieddate", "updatedAt"]

_VALUES = "array<struct<key: string, value: string>>"


def property_values(properties: Column) -> Column:
    """The top-level keys of a JSON object with their values as JSON text.

    Keys with a JSON null are left out, as are those that only say when a
    record changed; anything but an object has none.
    """
    values = F.map_entries(F.try_variant_get(F.try_parse_json(properties), "$", "map<string, variant>"))
    texts = F.transform(values, lambda x: F.struct(x["key"].alias("key"), F.to_json(x["value"]).alias("value")))
    told = F.filter(texts, lambda x: (x["value"] != "null") & ~x["key"].isin(TIME_PROPERTIES))
    return F.coalesce(told, F.array().cast(_VALUES))


def record_changes(history: DataFrame) -> DataFrame:
    """One row for each version of a record that differs from the one before it.

    The first version counts as created and is compared with an empty record.
    ``changed`` names the properties whose values differ, in code point
    order.  Loading an unchanged record again adds no row.
    """
    versions = history.select(
        *RECORD_KEY, "batch_id", "record_pos", "updated_at", "extracted_at", "archived", "company_ids",
        property_values(F.col("properties")).alias("values"),
    )
    in_order = Window.partitionBy(*RECORD_KEY).orderBy(*VERSION_ORDER)
    state = F.struct("values", "company_ids", "archived")
    compared = versions.withColumn("was", F.lag(state).over(in_order))
    before = F.coalesce(F.col("was.values"), F.array().cast(_VALUES))
    links_before = F.coalesce(F.col("was.company_ids"), F.array().cast("array<string>"))
    differing = F.concat(F.array_except("values", before), F.array_except(before, "values"))
    changed = F.array_sort(F.array_distinct(F.transform(differing, lambda x: x["key"])))
    first, was_archived = F.col("was").isNull(), F.coalesce(F.col("was.archived"), F.lit(False))
    kind = (
        F.when(first, "created").when(F.col("archived") & ~was_archived, "archived")
        .when(~F.col("archived") & was_archived, "restored").otherwise("updated")
    )
    rows = compared.select(
        *RECORD_KEY, "batch_id", "record_pos", "updated_at", kind.alias("kind"), changed.alias("changed"),
        (~F.col("company_ids").eqNullSafe(links_before)).alias("links_changed"),
    )
    return rows.where((F.col("kind") != "updated") | (F.size("changed") > 0) | F.col("links_changed"))


# -- funnel ---------------------------------------------------------------------

#: Sums of entries and exits must come out even, so amounts are added as decimals where these hold them exactly.
_EXACT = "decimal(38, 12)"


def _month_number(time: Column) -> Column:
    return utc_year(time).cast("int") * 12 + utc_month(time).cast("int") - 1


def _stays(history: DataFrame) -> DataFrame:
    """How long each deal kept a state: from the month whose end first saw it to that which saw the next."""
    deals = history.where(F.col("resource") == "deals").withColumn("month", _month_number(F.col("updated_at")))
    latest = Window.partitionBy("tenant_id", "id", "month").orderBy(*[F.col(c).desc() for c in VERSION_ORDER])
    at_end = deals.withColumn("rank", F.row_number().over(latest)).where(F.col("rank") == 1)
    fields = object_fields(F.col("properties"), ["amount", "dealstage", "pipeline"])
    return at_end.select(
        "tenant_id", "archived", "month", F.lead("month").over(Window.partitionBy("tenant_id", "id").orderBy("month")).alias("until"),
        json_string(fields["pipeline"]).alias("pipeline_id"), json_string(fields["dealstage"]).alias("deal_stage"),
        parse_amount(json_string(fields["amount"])).alias("amount"),
    ).where(~F.col("archived"))


def funnel_snapshots(history: DataFrame) -> DataFrame:
    """Deals and their value per tenant, pipeline and stage at each month's end.

    A deal enters its stage in one month and leaves it with the next change,
    so history gives two entries per change and not one row per deal and
    month.  These are summed for each month, and a running total gives the
    state.  Months run to that of the tenant's last change of any deal.
    """
    stays = _stays(history)
    stage = ["tenant_id", "pipeline_id", "deal_stage"]
    exact = F.col("amount").try_cast(_EXACT)
    fits = F.coalesce(exact.cast("double") == F.col("amount"), F.lit(False))
    turns = F.inline(F.array(
        F.struct(F.col("month").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")),
    ))
    moves = stays.select(*stage, F.when(fits, exact).alias("exact"), F.when(~fits, F.col("amount")).alias("rest"), "amount", turns).where("at is not null")
    monthly = moves.groupBy(*stage, "at").agg(
        F.sum("sign").alias("deals"), F.sum(F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)).alias("priced"),
        F.sum(F.when(F.col("sign") > 0, F.col("exact")).otherwise(-F.col("exact"))).cast(_EXACT).alias("exact"), F.sum(F.col("rest") * F.col("sign")).alias("rest"),
    )
    last = history.where(F.col("resource") == "deals").groupBy("tenant_id").agg(F.max("updated_at").alias("last"))
    so_far = Window.partitionBy(*stage).orderBy("at")
    held = monthly.select(
        *stage, "at", F.lead("at").over(so_far).alias("next"),
        *[F.sum(name).over(so_far).alias(name) for name in ("deals", "priced", "exact", "rest")],
    ).where(F.col("deals") > 0).join(last, "tenant_id")
    end = F.coalesce(F.col("next") - 1, _month_number(F.col("last")))
    total = F.coalesce(F.col("exact").cast("double"), F.lit(0.0)) + F.coalesce("rest", F.lit(0.0))
    months = held.select(*stage, "deals", F.when(F.col("priced") > 0, total).alias("amount_total"), F.explode(F.sequence("at", end)).alias("number"))
    name = F.format_string("%04d-%02d", F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1)
    return months.select("tenant_id", name.alias("month"), "pipeline_id", "deal_stage", F.col("deals").cast("long").alias("deals"), "amount_total")
