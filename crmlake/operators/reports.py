"""The deal report and the reports built on current state.

The deal report is one row per current, non-archived deal and listed
company (one row with company_id '' when a deal lists none), with the deal's
name, amount, stage and pipeline, the pipeline's label and each company's
name and domain.  Lookups are left joins within the same tenant; a missing
match gives '' rather than null, and only ``amount`` may be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.functions import format_timestamp, json_string, object_fields, parse_amount
from crmlake.operators.current import active

REPORT_COLUMNS = [
    "tenant_id", "deal_id", "deal_name", "amount", "deal_stage", "pipeline_id",
    "pipeline_name", "company_id", "company_name", "company_domain",
]

REPORT_SCHEMA = ", ".join(f"{name} {'double' if name == 'amount' else 'string'}" for name in REPORT_COLUMNS)

# Properties requested from the provider for each resource, in request order.
REQUESTED_PROPERTIES = {
    "contacts": ["firstname", "lastname", "email", "phone", "company", "lastmodifieddate"],
    "companies": ["name", "domain", "industry", "hs_lastmodifieddate"],
    "deals": ["dealname", "amount", "dealstage", "pipeline", "hs_lastmodifieddate"],
    "tickets": [
        "subject", "content", "hs_pipeline", "hs_pipeline_stage", "hs_ticket_priority",
        "hs_lastmodifieddate",
    ],
    "line_items": ["name", "quantity", "price", "amount", "hs_product_id", "hs_lastmodifieddate"],
}

DEAL_FIELDS = ["dealname", "amount", "dealstage", "pipeline"]


def deal_attributes(current: DataFrame, keep_links: bool = False) -> DataFrame:
    """Name, amount, stage and pipeline id of current non-archived deals.

    The properties JSON is parsed once for all four fields.
    """
    deals = active(current, "deals")
    f = object_fields(F.col("properties"), DEAL_FIELDS)
    cols = [
        "tenant_id",
        F.col("id").alias("deal_id"),
        json_string(f.getField("dealname")).alias("deal_name"),
        parse_amount(json_string(f.getField("amount"))).alias("amount"),
        json_string(f.getField("dealstage")).alias("deal_stage"),
        json_string(f.getField("pipeline")).alias("pipeline_id"),
    ]
    if keep_links:
        cols.append("company_ids")
    return deals.select(*cols)


def explode_links(df: DataFrame) -> DataFrame:
    """One row per element of ``company_ids`` with its position ``pos``.

    A deal listing no company gives one row with ``pos`` 0 and company_id ''.
    Repeated ids repeat the row.
    """
    ids = F.col("company_ids")
    links = F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit("")))
    return df.select(*[c for c in df.columns if c != "company_ids"],
                     F.posexplode(links).alias("pos", "company_id"))


def explode_companies(current: DataFrame) -> DataFrame:
    """(tenant_id, deal_id, pos, company_id) for every current active deal."""
    deals = active(current, "deals").select("tenant_id", F.col("id").alias("deal_id"), "company_ids")
    return explode_links(deals)


def active_companies(current: DataFrame) -> DataFrame:
    """(tenant_id, company_id, company_name, company_domain) of active companies."""
    f = object_fields(F.col("properties"), ["name", "domain"])
    return active(current, "companies").select(
        "tenant_id",
        F.col("id").alias("company_id"),
        json_string(f.getField("name")).alias("company_name"),
        json_string(f.getField("domain")).alias("company_domain"),
    )


def active_pipelines(current: DataFrame) -> DataFrame:
    """(tenant_id, pipeline_id, pipeline_name) of active pipelines.

    A pipeline record has no property bag, so its properties copy is the
    whole record and the label is a top-level field.
    """
    f = object_fields(F.col("properties"), ["label"])
    return active(current, "pipelines").select(
        "tenant_id",
        F.col("id").alias("pipeline_id"),
        json_string(f.getField("label")).alias("pipeline_name"),
    )


def join_companies(links: DataFrame, companies: DataFrame) -> DataFrame:
    """Left-joins company name and domain; no match (or another tenant's) gives ''."""
    joined = links.join(companies, ["tenant_id", "company_id"], "left")
    return joined.withColumn("company_name", F.coalesce("company_name", F.lit(""))).withColumn(
        "company_domain", F.coalesce("company_domain", F.lit(""))
    )


def join_pipelines(deals: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Left-joins the pipeline label on the exact pipeline id; no match gives ''."""
    joined = deals.join(pipelines, ["tenant_id", "pipeline_id"], "left")
    return joined.withColumn("pipeline_name", F.coalesce("pipeline_name", F.lit("")))


def join_deal_companies(current: DataFrame) -> DataFrame:
    """Exploded deal links with the linked active company's name and domain."""
    return join_companies(explode_companies(current), active_companies(current)).select(
        "tenant_id", "deal_id", "pos", "company_id", "company_name", "company_domain"
    )


def join_deal_funnels(current: DataFrame) -> DataFrame:
    """Current active deals with their pipeline's label."""
    deals = deal_attributes(current).select("tenant_id", "deal_id", "pipeline_id")
    return join_pipelines(deals, active_pipelines(current)).select(
        "tenant_id", "deal_id", "pipeline_id", "pipeline_name"
    )


def deal_report(current: DataFrame) -> DataFrame:
    """The deal report over a current-state DataFrame.

    Joins run on (tenant_id, company_id) and (tenant_id, pipeline_id).  The
    pipeline side is a handful of rows per tenant and the company side one
    row per active company; adaptive execution broadcasts whichever side it
    measures as small and splits skewed partitions otherwise, so a company
    linked from many deals does not overload one task.
    """
    deals = explode_links(deal_attributes(current, keep_links=True))
    with_pipeline = join_pipelines(deals, active_pipelines(current))
    report = join_companies(with_pipeline, active_companies(current))
    return report.select(*REPORT_COLUMNS)


def filter_tenant(report: DataFrame, tenant_id: str) -> DataFrame:
    """Rows of one tenant, exact and case-sensitive."""
    return report.where(F.col("tenant_id") == F.lit(tenant_id))


DEAL_COLUMNS = ["tenant_id", "deal_id", "deal_name", "amount", "deal_stage", "pipeline_id", "pipeline_name"]


def one_row_per_deal(report: DataFrame) -> DataFrame:
    """Report rows reduced to one per (tenant_id, deal_id).

    Every row of a deal carries the same deal columns, so a hash distinct
    over them is exact; it combines map-side and is keyed by deal, which
    spreads a tenant's deals evenly.
    """
    return report.select(*DEAL_COLUMNS).distinct()


def deal_grain_totals(report: DataFrame) -> DataFrame:
    """Per tenant, pipeline and stage: deals, priced deals and their amount total.

    Amounts are counted once per deal even though the report repeats a deal
    for every linked company.
    """
    deals = one_row_per_deal(report)
    return deals.groupBy("tenant_id", "pipeline_id", "pipeline_name", "deal_stage").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count("amount").alias("priced_deals"),
        F.sum("amount").alias("amount_total"),
    )


def deal_totals(current: DataFrame) -> DataFrame:
    """:func:`deal_grain_totals` computed without building the report.

    Every active deal appears in the report at least once (with company ''
    when it lists none), and all its report rows carry the same deal
    columns, so the deals joined to their pipelines are exactly the report
    reduced to one row per deal; the company join and the explode are
    skipped.
    """
    deals = join_pipelines(deal_attributes(current), active_pipelines(current))
    return deal_grain_totals(deals.select(*DEAL_COLUMNS, F.lit("").alias("company_id")))


def company_deal_totals(report: DataFrame) -> DataFrame:
    """Per linked company: distinct active deals and their total amount.

    A deal linked twice to one company counts once.  The company's name
    depends only on the company, so it is a grouping column rather than an
    aggregate, and both steps are hash aggregates combined map-side.
    """
    links = report.where(F.col("company_id") != "")
    per_deal = links.select("tenant_id", "company_id", "company_name", "deal_id", "amount").distinct()
    return per_deal.groupBy("tenant_id", "company_id", "company_name").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("amount").alias("amount_total"),
    )


def orphan_company_links(current: DataFrame) -> DataFrame:
    """Links of active deals to ids with no active company in the same tenant."""
    links = explode_companies(current).where(F.col("company_id") != "")
    companies = active(current, "companies").select("tenant_id", F.col("id").alias("company_id"))
    orphans = links.join(companies, ["tenant_id", "company_id"], "left_anti")
    return orphans.groupBy("tenant_id", "deal_id", "company_id").agg(F.count(F.lit(1)).alias("links"))


def unknown_funnels(current: DataFrame) -> DataFrame:
    """Pipeline ids of active deals with no active pipeline of the same tenant."""
    funnels = join_deal_funnels(current).where(F.col("pipeline_name") == "")
    return funnels.groupBy("tenant_id", "pipeline_id").agg(F.count(F.lit(1)).alias("deals"))


def property_values(current: DataFrame) -> DataFrame:
    """Long table of each resource's requested properties from current records.

    One row per current record of a resource with requested properties and
    per requested name; ``value`` is null when the property is missing or
    JSON null.  All resources are read in one pass and each record's
    properties are parsed once.
    """
    names = F.create_map(*[x for resource, wanted in REQUESTED_PROPERTIES.items() for x in (F.lit(resource), F.array(*map(F.lit, wanted)))])
    rows = current.where(F.col("resource").isin(list(REQUESTED_PROPERTIES))).select(
        "tenant_id", "resource", "id", F.from_json("properties", "map<string, string>").alias("values"),
        F.explode(F.element_at(names, F.col("resource"))).alias("property"),
    )
    return rows.select("tenant_id", "resource", "id", "property", F.element_at("values", F.col("property")).alias("value"))


def deal_json_strings(current: DataFrame) -> DataFrame:
    """(tenant_id, id, key, value) for the four deal fields of current deals."""
    f = object_fields(F.col("properties"), DEAL_FIELDS)
    entries = F.array(*[
        F.struct(F.lit(k).alias("key"), json_string(f.getField(k)).alias("value")) for k in DEAL_FIELDS
    ])
    return current.where(F.col("resource") == "deals").select("tenant_id", "id", F.inline(entries))


def amounts(current: DataFrame) -> DataFrame:
    """Amount text and parsed amount of current deals and line items."""
    f = object_fields(F.col("properties"), ["amount"])
    text = json_string(f.getField("amount"))
    return current.where(F.col("resource").isin("deals", "line_items")).select(
        "tenant_id", "resource", "id", text.alias("amount_text"), parse_amount(text).alias("amount")
    )


def update_times(current: DataFrame) -> DataFrame:
    """Each current record's update time as fixed-width UTC text."""
    return current.select("tenant_id", "resource", "id", format_timestamp(F.col("updated_at")).alias("updated_text"))
