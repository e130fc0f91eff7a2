"""JSON field access and value rules as built-in column expressions.

Records travel as JSON text and are parsed once into Spark's ``VARIANT``
type, which keeps the difference between a JSON ``null`` and an absent key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number: optional sign, digits with an optional
# fraction (or a fraction alone such as .5) and an optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def field(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL null when the key is absent, a variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def as_text(v: Column) -> Column:
    """A scalar as text: strings unchanged, numbers as their digits, objects as JSON."""
    return F.try_variant_get(v, "$", "string")


# JSON texts of values that say as little as an absent key: null, "" and 0.
_EMPTY_JSON = ["null", '""']
_ZERO_JSON = r"^-?0+(\.0*)?([eE][+-]?[0-9]+)?$"


def json_given(j: Column) -> Column:
    """True when a value, as its JSON text, is present and not null, "" or 0; the string "0" counts."""
    return ~(j.isNull() | j.isin(*_EMPTY_JSON) | j.rlike(_ZERO_JSON))


def json_is_number(j: Column) -> Column:
    """True when a value's JSON text is a number."""
    return F.coalesce(j.rlike(r"^-?[0-9]"), F.lit(False))


def json_flag(v: Column) -> Column:
    """True when the value is JSON ``true`` or the text ``true`` in any case."""
    return F.coalesce(F.lower(as_text(v)) == "true", F.lit(False))


def json_string(text_field: Column) -> Column:
    """A top-level JSON string field read as text: '' when missing or JSON null.

    ``text_field`` is the field as extracted by ``from_json`` into a STRING,
    which gives strings unchanged and other values as their JSON text.
    """
    return F.coalesce(text_field, F.lit(""))


def parse_amount(text: Column) -> Column:
    """Text to DOUBLE when the whole text is a plain decimal or exponent form, else null."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def object_fields(json_text: Column, names: list[str]) -> Column:
    """Parse a JSON object's top-level fields ``names`` into a struct of STRING.

    One parse serves every field; string values come back unchanged, other
    values as their JSON text, and missing keys or JSON null as null.
    """
    ddl = ", ".join(f"`{n}`: STRING" for n in names)
    return F.from_json(json_text, f"struct<{ddl}>")
