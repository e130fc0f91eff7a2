"""Landed pages: de-duplication, unnesting and page-level identities.

A page can be delivered more than once; copies share the key
``(tenant_id, scan_id, resource, page)`` and are identical, so one copy per
key is kept.  Each element of a page's ``results`` array is one record,
numbered by its zero-based position ``record_pos``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.functions import batch_identity, partition_keys

PAGE_KEY = ["tenant_id", "scan_id", "resource", "page"]
LINK_PAGE_KEY = ["tenant_id", "scan_id", "deal_id", "page"]

_RESULTS = "struct<results: array<string>>"


def distinct_pages(
    raw_pages: DataFrame,
    resources: Iterable[str] | None = None,
    columns: Iterable[str] = ("extracted_at", "body"),
) -> DataFrame:
    """One row per page key; redelivered copies collapse.

    Copies of a page share every column, so a hash ``distinct`` over the key
    and the needed ``columns`` is exact.  It plans as a hash aggregate with
    map-side combining, never a sort of the page bodies.  ``resources``
    restricts the pages read; the filter reaches the Parquet scan, so
    unneeded resources are never decoded.
    """
    pages = raw_pages
    if resources is not None:
        pages = pages.where(F.col("resource").isin(list(resources)))
    return pages.select(*PAGE_KEY, *columns).distinct()


def page_results(body: Column) -> Column:
    """The ``results`` array of a page body, each element kept as JSON text.

    Null when the body is not a JSON object holding a ``results`` array, and
    nothing else.  The parser stops at an object's end and would not notice
    text behind it, so the body is read as the only element of an array.
    """
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{_RESULTS}>")
    alone = F.filter(F.array(parsed), lambda x: F.size(x) == 1)
    return F.get(F.get(alone, F.lit(0)), F.lit(0)).getField("results")


def with_results(pages: DataFrame) -> DataFrame:
    """Adds ``results`` and the flag ``bad_body`` for pages that hold no records array.

    The body is parsed once: ``bad_body`` is computed in a later projection
    from the already extracted array.
    """
    keep = [c for c in pages.columns if c != "body"]
    parsed = pages.select(*keep, page_results(F.col("body")).alias("results"))
    return parsed.select(*keep, "results", F.col("results").isNull().alias("bad_body"))


def unnest_pages(pages: DataFrame, keep_pages: bool = False) -> DataFrame:
    """One row per record of every page, with its zero-based ``record_pos``.

    ``pages`` must already be distinct (see :func:`distinct_pages`).  Keeps
    the page's lineage columns and ``record`` (the element's JSON text).
    With ``keep_pages``, a page without records (an empty ``results`` or a
    body that holds no records array, flagged ``bad_body``) yields one row
    with null ``record_pos``, so one pass over the bodies serves loading,
    quarantine and the page log.

    The outer explode plus a filter on the generated position keeps the
    optimizer from re-parsing the body in a pushed-down filter.
    """
    keep = [c for c in pages.columns if c != "body"]
    exploded = with_results(pages).select(
        *keep, "bad_body", F.posexplode_outer("results").alias("record_pos", "record")
    )
    if keep_pages:
        return exploded
    return exploded.where(F.col("record_pos").isNotNull()).drop("bad_body")


def with_batch_identity(df: DataFrame) -> DataFrame:
    """Adds the page's stable 64-hex ``batch_id``."""
    return df.withColumn(
        "batch_id",
        batch_identity(F.col("tenant_id"), F.col("scan_id"), F.col("resource"), F.col("page")),
    )


def page_identities(raw_pages: DataFrame) -> DataFrame:
    """One row per distinct page key with its ``batch_id``."""
    keys = raw_pages.select(*PAGE_KEY).distinct()
    return with_batch_identity(keys)


def page_partitions(raw_pages: DataFrame) -> DataFrame:
    """One row per distinct page key with its storage partition (year, month, tenant)."""
    pages = distinct_pages(raw_pages, columns=["extracted_at"])
    keys = partition_keys(F.col("extracted_at"), F.col("tenant_id"))
    return pages.select(*PAGE_KEY, *[c.alias(n) for n, c in keys.items()])


def duplicate_pages(raw_pages: DataFrame) -> DataFrame:
    """Page keys landed more than once, with the number of copies."""
    return (
        raw_pages.groupBy(*PAGE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
