"""Persons behind a tenant's contact records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.functions import object_fields
from crmlake.operators.current import active

BEST_FIELDS = ["firstname", "lastname", "phone", "company"]


def clean_email(text: Column) -> Column:
    """An address without white space around it and in lower case; null when nothing is left."""
    trimmed = F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""))
    return F.when(trimmed != "", trimmed)


def merge_contacts(current: DataFrame) -> DataFrame:
    """One row per person, from the current contacts that are not archived.

    Contacts of one tenant with the same address are one person; a contact
    without one stays alone.  Each field comes from the person's most
    recently updated contact that has it.
    """
    fields = object_fields(F.col("properties"), ["email", *BEST_FIELDS])
    contacts = active(current, "contacts").select("tenant_id", "id", "updated_at", clean_email(fields["email"]).alias("email"), *[fields[x].alias(x) for x in BEST_FIELDS])

    def newest(field: str) -> Column:
        filled = F.col(field).rlike(r"(?U)\S")
        return F.max(F.when(filled, F.struct("updated_at", "id", field)))[field].alias(field)

    alone = F.when(F.col("email").isNull(), F.col("id")).alias("alone")
    persons = contacts.groupBy("tenant_id", "email", alone).agg(
        F.max(F.struct("updated_at", "id"))["id"].alias("id"), *[newest(x) for x in BEST_FIELDS], F.array_sort(F.collect_list("id")).alias("contact_ids"),
    )
    return persons.select("tenant_id", "id", "email", *BEST_FIELDS, "contact_ids")
