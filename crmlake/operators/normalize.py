"""Record normalisation: from a record's JSON text to the fixed envelope.

Every record is parsed once into a ``VARIANT``; identity, JSON copies,
company links, the archived flag and the version time are read from it with
built-in expressions, so the whole step stays inside whole-stage codegen.

Rules:

* identity is the ``id`` key when present, else ``engagement.id``; a present
  but null id, or no id at all, rejects the record;
* ``properties`` is the property bag as key-sorted JSON, or the whole record
  when the key is absent; ``payload`` is the whole record;
* the version time is the first of ``updatedAt``,
  ``properties.hs_lastmodifieddate``, ``properties.lastmodifieddate`` that is
  present and not null, "" or 0, else ``engagement.lastUpdated`` when not null.  Numbers
  and digit strings are epoch milliseconds; other text must be ISO-8601.  A
  chosen value that does not parse rejects the record;
* ``archived`` is JSON true or the text "true" in any case.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.functions import (
    as_text,
    epoch_millis_to_timestamp,
    field,
    json_flag,
    json_is_number,
    json_given,
    parse_iso_timestamp,
)

_DIGITS = r"^[0-9]+\z"

TIME_FIELDS = [
    "$.updatedAt",
    "$.properties.hs_lastmodifieddate",
    "$.properties.lastmodifieddate",
]
LAST_TIME_FIELD = "$.engagement.lastUpdated"


def record_variant(record: Column) -> Column:
    return F.try_parse_json(record)


def identity_candidates(v: Column) -> list[Column]:
    """The ``id`` and ``engagement.id`` values as (JSON text, scalar text)."""
    own, nested = field(v, "$.id"), field(v, "$.engagement.id")
    return [
        F.to_json(own).alias("_idj"), as_text(own).alias("_idt"),
        F.to_json(nested).alias("_eidj"), as_text(nested).alias("_eidt"),
    ]


def record_identity(own_json: Column, own_text: Column, nested_json: Column, nested_text: Column) -> Column:
    """Record id as text, null when it must be rejected.

    The ``id`` key wins whenever it is present, even when null; only an
    absent key falls back to ``engagement.id``.
    """
    chosen_json = F.when(own_json.isNotNull(), own_json).otherwise(nested_json)
    chosen_text = F.when(own_json.isNotNull(), own_text).otherwise(nested_text)
    return F.when(chosen_json != "null", chosen_text)


def listed_identity(v: Column) -> Column:
    """The id that a listing names a record by: the first of ``id`` and ``engagement.id`` that is not null."""
    ids = [field(v, "$.id"), field(v, "$.engagement.id")]
    return F.coalesce(*[F.when(F.to_json(x) != "null", as_text(x)) for x in ids])


def record_properties(v: Column) -> Column:
    """The property bag as key-sorted JSON text; the whole record when absent."""
    return F.to_json(F.coalesce(field(v, "$.properties"), v))


def record_payload(v: Column) -> Column:
    """The whole record as key-sorted JSON text."""
    return F.to_json(v)


def inline_company_links(v: Column) -> Column:
    """Company ids listed inline under ``associations.companies.results``.

    Text ids stay as they are and numbers become their digits; an element
    without an id gives a null entry.  Null when the record lists none.
    """
    links = F.try_variant_get(v, "$.associations.companies.results", "array<variant>")
    return F.transform(links, lambda link: as_text(field(link, "$.id")))


def time_candidates(v: Column) -> list[Column]:
    """Each time field as (JSON text, scalar text), JSON text null when absent."""
    cols = []
    for i, path in enumerate([*TIME_FIELDS, LAST_TIME_FIELD]):
        value = field(v, path)
        cols.append(F.to_json(value).alias(f"_tj{i}"))
        cols.append(as_text(value).alias(f"_tt{i}"))
    return cols


def chosen_time(prefix_json: str = "_tj", prefix_text: str = "_tt") -> tuple[Column, Column]:
    """The chosen time value as (JSON text, scalar text) from staged candidate columns.

    The first given value of the first three fields wins; the last field
    is taken whenever it is present and not null (even when 0).
    """
    n = len(TIME_FIELDS)
    chosen_json = chosen_text = None
    for i in range(n):
        j, t = F.col(f"{prefix_json}{i}"), F.col(f"{prefix_text}{i}")
        ok = json_given(j)
        chosen_json = F.when(ok, j) if chosen_json is None else chosen_json.when(ok, j)
        chosen_text = F.when(ok, t) if chosen_text is None else chosen_text.when(ok, t)
    j, t = F.col(f"{prefix_json}{n}"), F.col(f"{prefix_text}{n}")
    last_ok = j.isNotNull() & (j != "null")
    return chosen_json.when(last_ok, j), chosen_text.when(last_ok, t)


def parse_time_value(value_json: Column, value_text: Column) -> Column:
    """Epoch milliseconds (number or digits) or ISO-8601 text to a UTC instant."""
    from_number = epoch_millis_to_timestamp(F.floor(value_json.try_cast("double")))
    from_digits = epoch_millis_to_timestamp(value_text.try_cast("bigint"))
    return (
        F.when(json_is_number(value_json), from_number)
        .when(value_text.rlike(_DIGITS), from_digits)
        .otherwise(parse_iso_timestamp(value_text))
    )


def with_variant(records: DataFrame) -> DataFrame:
    """``records`` with ``record`` parsed into the variant ``v``.

    A record that repeats a key keeps the last value, as with other JSON
    readers; Spark gives null for it unless the session says so.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return records.select(*[c for c in records.columns if c != "record"], record_variant(F.col("record")).alias("v"))


def parse_records(records: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Adds the parsed fields of every record, or those named in ``fields`` only.

    Input: rows of :func:`crmlake.operators.pages.unnest_pages`.  Adds
    ``id``, ``properties``, ``payload``, ``inline_ids``, ``time_raw``,
    ``src_ts``, ``bad_time`` and ``archived``.  The work is staged in small
    projections so each generated method stays well inside codegen limits.
    """
    lineage = [c for c in records.columns if c != "record"]
    parsed = with_variant(records)
    v = F.col("v")
    found = parsed.select(
        *lineage,
        *identity_candidates(v),
        record_properties(v).alias("properties"),
        record_payload(v).alias("payload"),
        inline_company_links(v).alias("inline_ids"),
        json_flag(field(v, "$.archived")).alias("archived"),
        *time_candidates(v),
    )
    chosen_json, chosen_text = chosen_time()
    ident = record_identity(F.col("_idj"), F.col("_idt"), F.col("_eidj"), F.col("_eidt"))
    staged = found.select(
        *lineage, ident.alias("id"), "properties", "payload", "inline_ids", "archived",
        chosen_json.alias("_time_json"), chosen_text.alias("time_raw"),
    )
    timed = staged.select(
        *lineage, "id", "properties", "payload", "inline_ids", "archived", "time_raw",
        parse_time_value(F.col("_time_json"), F.col("time_raw")).alias("src_ts"),
        F.col("_time_json").isNotNull().alias("_has_time"),
    ).withColumn("bad_time", F.col("_has_time") & F.col("src_ts").isNull()).drop("_has_time")
    wanted = timed if fields is None else timed.select(*lineage, *fields)
    return fence(wanted, keep=lineage)


def fence(df: DataFrame, keep: list[str]) -> DataFrame:
    """Re-emits the derived columns of ``df`` through a one-row generator.

    Catalyst pushes a filter through projections by inlining the projected
    expressions, which would evaluate the record parse once more inside the
    filter.  A filter on a generator's output cannot move below the
    generator, so every derived column is computed exactly once per record.
    The ``keep`` columns pass through as plain child columns, so filters on
    them (tenant, resource, scan) still reach the scan.  ``inline_outer`` of
    a one-element array emits exactly one row per input row.
    """
    derived = [c for c in df.columns if c not in keep]
    row = F.array(F.struct(*[F.col(c) for c in derived]))
    return df.select(*keep, F.inline_outer(row))
