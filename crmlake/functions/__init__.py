"""Column expressions shared by batch and streaming jobs."""

from crmlake.functions.identity import batch_identity, partition_keys, tenant_hash
from crmlake.functions.json_fields import (
    as_text,
    field,
    json_is_number,
    json_given,
    json_flag,
    json_string,
    object_fields,
    parse_amount,
)
from crmlake.functions.timestamps import (
    epoch_millis_to_timestamp,
    format_timestamp,
    parse_iso_timestamp,
    utc_month,
    utc_year,
)

__all__ = [
    "as_text", "batch_identity", "epoch_millis_to_timestamp", "field", "format_timestamp",
    "json_is_number", "json_given", "json_flag", "json_string", "object_fields", "parse_amount",
    "parse_iso_timestamp", "partition_keys", "tenant_hash",
    "utc_month", "utc_year",
]
