"""Page chains as the provider serves them, computed from landed pages.

Once pages are landed, a question about what a fetch returns needs no
request: which pages a reader reaches by following cursors, what a custom
deal request answers, and which properties a tenant's deals have.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlake.functions.json_fields import PLAIN_NUMBER, json_flag
from crmlake.operators.normalize import with_variant
from crmlake.operators.pages import distinct_pages, unnest_pages

PAGE_CHAIN = ["tenant_id", "scan_id", "resource"]
LINK_CHAIN = ["tenant_id", "scan_id", "deal_id"]

_DEAL = (
    "struct<id: string, createdAt: string, updatedAt: string, properties: map<string, string>, associations: struct<companies: "
    "struct<results: array<struct<id: string, type: string>>, paging: struct<next: struct<after: string>>>>>"
)


def followed(pages: DataFrame, chain: list[str]) -> DataFrame:
    """The pages that a reader reaches from page 0 of each chain by following next cursors.

    It stops at a missing page, where a page doesn't answer the cursor of the
    one before, and before a cursor that it has sent already.  Repeated
    deliveries count once.  Only page numbers and cursors are put in order;
    bodies are looked up afterwards.
    """
    links = pages.select(*chain, "page", "cursor", "next_cursor").distinct()
    in_order = Window.partitionBy(*chain).orderBy("page")
    expected = F.col("page") == F.row_number().over(in_order) - 1
    leads_here = (F.col("page") == 0) | F.coalesce(F.col("cursor") == F.lag("next_cursor").over(in_order), F.lit(False))
    sent_before = F.row_number().over(Window.partitionBy(*chain, "cursor").orderBy("page")) > 1
    steps = links.withColumn("fits", expected & leads_here & ~sent_before)
    reached = steps.withColumn("reached", F.min("fits").over(in_order)).where("reached")
    ends = reached.groupBy(*chain).agg(F.max("page").alias("end"))
    return pages.distinct().join(ends, chain).where(F.col("page") <= F.col("end")).select(*pages.columns)


def resource_pages(raw_pages: DataFrame, resources: Iterable[str]) -> DataFrame:
    """The followed chains of some resources, of all tenants and scans at once."""
    return followed(raw_pages.where(F.col("resource").isin(list(resources))), PAGE_CHAIN)


def custom_deals(raw_pages: DataFrame, properties: list[str], archived: bool = False, limit: int = 100, after: str | None = None) -> DataFrame:
    """The answer to a deal request with chosen properties, page size and start, in pages like the landed ones.

    Deals keep their landed order.  ``archived`` chooses archived deals or the
    others, ``limit`` is clamped to 1..100, and ``after`` is the id of the
    deal to start behind.  A property that a deal lacks is null.
    """
    size = min(max(int(limit), 1), 100)
    pages = resource_pages(raw_pages, ["deals"])
    records = unnest_pages(distinct_pages(pages)).withColumn("deal", F.from_json("record", _DEAL))
    records = with_variant(records).where(json_flag(F.try_variant_get("v", "$.archived", "variant")) == F.lit(archived))
    chain = Window.partitionBy("tenant_id", "scan_id").orderBy("page", "record_pos")
    if after is not None:
        passed = F.max(F.coalesce(F.col("deal.id") == after, F.lit(False))).over(chain.rowsBetween(Window.unboundedPreceding, -1))
        records = records.withColumn("passed", passed).where("passed")
    chosen = F.map_from_arrays(F.array(*map(F.lit, properties)), F.array(*[F.element_at("deal.properties", F.lit(x)) for x in properties]))
    answer = F.to_json(F.struct("deal.id", chosen.alias("properties"), "deal.createdAt", "deal.updatedAt", F.lit(archived).alias("archived"), "deal.associations"))
    dealt = records.select(
        "tenant_id", "scan_id", "extracted_at", F.col("deal.id").alias("id"), answer.alias("answer"), (F.row_number().over(chain) - 1).alias("number"),
    ).withColumn("page", F.floor(F.col("number") / size).cast("int"))
    cut = dealt.groupBy("tenant_id", "scan_id", "page").agg(
        F.sort_array(F.collect_list(F.struct("number", "answer"))).alias("answers"), F.max_by("id", "number").alias("last"), F.max("extracted_at").alias("extracted_at"),
    )
    along = Window.partitionBy("tenant_id", "scan_id").orderBy("page")
    following = F.when(F.lead("page").over(along).isNotNull(), F.col("last"))
    paged = cut.withColumn("next_cursor", following).withColumn("cursor", F.coalesce(F.lag("next_cursor").over(along), F.lit(after).cast("string")))
    paging = F.coalesce(F.concat(F.lit(',"paging":'), F.to_json(F.struct(F.struct(F.col("next_cursor").alias("after")).alias("next")))), F.lit(""))
    body = F.concat(F.lit('{"results":['), F.array_join("answers.answer", ","), F.lit("]"), F.when(F.col("next_cursor").isNull(), "").otherwise(paging), F.lit("}"))
    return paged.select("tenant_id", "scan_id", F.lit("deals").alias("resource"), "page", "cursor", "next_cursor", "extracted_at", body.alias("body"))


def _kind(value: Column) -> Column:
    """The narrowest type that all values of a property fit."""
    fits = {"number": value.rlike(PLAIN_NUMBER), "bool": value.isin("true", "false"), "datetime": value.rlike(r"^\d{4}-\d\d-\d\d(T.*)?\z")}
    kinds = F.when(F.count(value) == 0, "string")
    for name, fit in fits.items():
        kinds = kinds.when(F.bool_and(F.when(value.isNotNull() & (value != ""), fit)), name)
    return kinds.otherwise("string")


def property_catalog(raw_pages: DataFrame) -> DataFrame:
    """One row per tenant with the properties of its deals as JSON: name, type by their values, and how many deals fill them."""
    records = unnest_pages(distinct_pages(raw_pages, ["deals"]))
    values = records.select("tenant_id", "extracted_at", F.explode(F.from_json("record", _DEAL)["properties"]).alias("name", "value"))
    found = values.groupBy("tenant_id", "name").agg(
        F.max("extracted_at").alias("extracted_at"), _kind(F.col("value")).alias("type"), F.count_if(F.col("value") != "").alias("filled"),
    )
    listed = F.sort_array(F.collect_list(F.struct("name", "type", "filled")))
    return found.groupBy("tenant_id").agg(F.max("extracted_at").alias("extracted_at"), F.to_json(F.struct(listed.alias("results"))).alias("body"))


def continued_links(deal_continuations: DataFrame, association_pages: DataFrame) -> DataFrame:
    """The further link pages of deals whose inline list goes on, followed from the cursor that the deal names."""
    starts = association_pages.where("page = 0").join(
        deal_continuations.select(*LINK_CHAIN, F.col("after").alias("cursor")).distinct(), [*LINK_CHAIN, "cursor"], "left_semi"
    ).select(*LINK_CHAIN).distinct()
    return followed(association_pages.join(starts, LINK_CHAIN, "left_semi").select(*association_pages.columns), LINK_CHAIN)
