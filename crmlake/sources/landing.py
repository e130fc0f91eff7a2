"""Landing tables: what an ingestion job receives.

A landing folder holds one Parquet table per name (``raw_pages``,
``association_pages``, ``scan_log``, ``watermark_log``, ``fetch_log``).  They
are always read with the explicit schemas in :mod:`crmlake.schemas`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crmlake import schemas


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    return spark.read.schema(schemas.LANDING[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Landing:
    """The landing tables of one folder, read lazily."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def raw_pages(self) -> DataFrame:
        return self.table("raw_pages")

    @property
    def association_pages(self) -> DataFrame:
        return self.table("association_pages")

    @property
    def scan_log(self) -> DataFrame:
        return self.table("scan_log")

    @property
    def watermark_log(self) -> DataFrame:
        return self.table("watermark_log")

    @property
    def fetch_log(self) -> DataFrame:
        return self.table("fetch_log")
