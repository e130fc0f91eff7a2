"""Explicit schemas for every table the jobs read or write.

Nothing is inferred: landing tables, the history lake and the ledgers are
always read with these ``StructType``s, so a folder named ``month=01`` stays
the text ``01`` and a missing column is a clear error.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, B, T = StringType(), IntegerType(), LongType(), BooleanType(), TimestampType()

RAW_PAGES = _schema(
    ("tenant_id", S), ("scan_id", S), ("resource", S), ("page", I),
    ("cursor", S), ("next_cursor", S), ("extracted_at", T), ("body", S),
)

ASSOCIATION_PAGES = _schema(
    ("tenant_id", S), ("scan_id", S), ("deal_id", S), ("page", I),
    ("cursor", S), ("next_cursor", S), ("extracted_at", T), ("body", S),
)

SCAN_LOG = _schema(
    ("scan_id", S), ("seq", I), ("tenant_id", S), ("status", S),
    ("resources", ArrayType(S)), ("page_limit", I), ("created_at", T),
    ("changed_at", T), ("error", S), ("removed", B),
)

WATERMARK_LOG = _schema(
    ("tenant_id", S), ("resource", S), ("watermark", T), ("committed_at", T), ("scan_id", S),
)

FETCH_LOG = _schema(
    ("request_id", L), ("tenant_id", S), ("scan_id", S), ("resource", S),
    ("page", I), ("attempt", I), ("requested_at", T), ("status_code", I),
    ("retry_after", S), ("interval_ms", S), ("error", S),
)

LANDING = {
    "raw_pages": RAW_PAGES,
    "association_pages": ASSOCIATION_PAGES,
    "scan_log": SCAN_LOG,
    "watermark_log": WATERMARK_LOG,
    "fetch_log": FETCH_LOG,
}

# The record envelope, in the column order history rows are returned.
ENVELOPE_COLUMNS = [
    "tenant_id", "resource", "id", "scan_id", "batch_id", "record_pos",
    "properties", "payload", "company_ids", "archived", "updated_at", "extracted_at",
]

ENVELOPE = _schema(
    ("tenant_id", S), ("resource", S), ("id", S), ("scan_id", S), ("batch_id", S),
    ("record_pos", I), ("properties", S), ("payload", S), ("company_ids", ArrayType(S)),
    ("archived", B), ("updated_at", T), ("extracted_at", T),
)

# Folder levels of the history lake, outermost first.
PARTITION_COLUMNS = ["resource", "year", "month", "tenant", "load_id"]

# History as stored: envelope data columns plus the partition columns.  The
# partition value ``resource`` is carried by the folder, so it is not repeated.
HISTORY = StructType(
    [f for f in ENVELOPE.fields if f.name != "resource"]
    + [StructField(c, S, True) for c in PARTITION_COLUMNS]
)

# Columns of the current-state view.
CURRENT_COLUMNS = [
    "tenant_id", "resource", "id", "properties", "payload", "company_ids",
    "archived", "scan_id", "updated_at",
]

PAGE_LOG = _schema(
    ("tenant_id", S), ("scan_id", S), ("resource", S), ("page", I), ("batch_id", S),
    ("load_id", S), ("next_cursor", S), ("records", L), ("newest", T),
)

QUARANTINE = _schema(
    ("tenant_id", S), ("scan_id", S), ("resource", S), ("page", I), ("record_pos", I),
    ("reason", S), ("load_id", S),
)
