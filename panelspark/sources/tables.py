"""Readers for the raw tables and generic scans.

Every table lives in a folder as ``<name>.parquet``. Readers apply the
declared schema, so Catalyst prunes columns and pushes filters into the
Parquet scan without first inferring anything from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelspark.sources import schemas

FEED = "indicator_feed"
CATALOG = "indicator_catalog"
PAYMENTS = "payment_batches"
SETTLEMENTS = "withdrawal_settlements"

_SCHEMAS = {
    FEED: schemas.INDICATOR_FEED,
    CATALOG: schemas.INDICATOR_CATALOG,
    PAYMENTS: schemas.PAYMENT_BATCHES,
    SETTLEMENTS: schemas.WITHDRAWAL_SETTLEMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG)


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAYMENTS)


def read_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SETTLEMENTS)


def csv_scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read comma-separated UTF-8 files with a header line, or a folder of
    them. Quotes are doubled inside quoted fields, which may hold line breaks;
    a file is therefore read by one task."""
    return spark.read.schema(schema).csv(path, header=True, encoding="UTF-8", escape='"', multiLine=True)
