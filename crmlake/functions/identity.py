"""Stable identifiers derived from lineage columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmlake.functions.timestamps import utc_month, utc_year


def batch_identity(tenant_id: Column, scan_id: Column, resource: Column, page: Column) -> Column:
    """Lowercase hex SHA-256 of tenant, scan, resource and page joined by NUL.

    The id of a landed page is stable across replays, so rewriting a page
    replaces exactly its earlier rows.
    """
    joined = F.concat_ws("\u0000", tenant_id, scan_id, resource, page.cast("string"))
    return F.sha2(joined, 256)


def tenant_hash(tenant_id: Column) -> Column:
    """Lowercase hex SHA-256 of the tenant id, used as its storage folder name."""
    return F.sha2(tenant_id, 256)


def partition_keys(extracted_at: Column, tenant_id: Column) -> dict[str, Column]:
    """Storage partition of a page: UTC extraction year and month, and the tenant hash."""
    return {
        "year": utc_year(extracted_at),
        "month": utc_month(extracted_at),
        "tenant": tenant_hash(tenant_id),
    }
