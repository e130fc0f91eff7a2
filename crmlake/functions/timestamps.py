"""Time parsing and rendering as built-in column expressions.

Source systems send version times as epoch milliseconds (a JSON number or a
string of digits) or as ISO-8601 text with a ``Z`` or numeric offset.  Both
become a UTC instant cut (not rounded) to whole milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch millisecond value that still falls in year 9999.
MAX_EPOCH_MILLIS = 253402300799999

# A date, alone or with a time, which may have a fraction and a zone given as Z or an offset.
_ZONE = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?\s*" + _ZONE + r"?)?\z"
# Spark reads a zone only behind seconds.
_NO_SECONDS = r"^(.{10}[T ][0-9]{2}:[0-9]{2})(?![0-9:])"
_ZONED = r":[0-9.]+\s*" + _ZONE + r"\z"


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds (any integral type) to a timestamp; out of range gives null."""
    m = millis.cast("bigint")
    return F.when(m.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(m))


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text starting ``yyyy-MM-dd`` to a timestamp at millisecond precision.

    Text with a zone suffix is converted to UTC; text without one is taken
    as UTC wall time whatever the session time zone.  Anything else is null.
    """
    full = F.regexp_replace(text, _NO_SECONDS, "$1:00")
    instant = full.try_cast("timestamp")
    wall = full.try_cast("timestamp_ntz")
    utc_wall = F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall).cast("timestamp")
    parsed = F.when(text.rlike(_ZONED), instant).otherwise(utc_wall)
    return F.when(text.rlike(_ISO), F.date_trunc("millisecond", parsed))


def format_timestamp(ts: Column) -> Column:
    """Render an instant as fixed-width UTC text, e.g. ``2026-01-01T00:00:00.123+00:00``."""
    utc_wall = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("+00:00"))


def utc_year(ts: Column) -> Column:
    """Four-digit UTC year of an instant, as text."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy")


def utc_month(ts: Column) -> Column:
    """Two-digit UTC month of an instant, as text."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "MM")
