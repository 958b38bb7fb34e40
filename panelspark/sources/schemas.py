"""Declared schemas of the four raw tables.

Reading with a declared schema means a changed or malformed file fails at the
scan instead of silently changing column types downstream.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INDICATOR_FEED = StructType(
    [
        StructField("line_id", LongType()),
        StructField("entity_id", LongType()),
        StructField("entity_name", StringType()),
        StructField("state", StringType()),
        StructField("year", IntegerType()),
        StructField("category", StringType()),
        StructField("indicator", StringType()),
        StructField("value", StringType()),
        StructField("published_at", TimestampType()),
    ]
)

INDICATOR_CATALOG = StructType(
    [
        StructField("indicator_code", IntegerType()),
        StructField("category", StringType()),
        StructField("indicator", StringType()),
        StructField("panel_column", StringType()),
        StructField("unit", StringType()),
        StructField("first_year", IntegerType()),
    ]
)

PAYMENT_BATCHES = StructType(
    [
        StructField("payment_id", LongType()),
        StructField("entity_id", LongType()),
        StructField("ref_year", IntegerType()),
        StructField("ref_month", IntegerType()),
        StructField("batch_type", StringType()),
        StructField("paid_amount", DoubleType()),
        StructField("families_paid", LongType()),
        StructField("paid_at", TimestampType()),
    ]
)

WITHDRAWAL_SETTLEMENTS = StructType(
    [
        StructField("settlement_id", LongType()),
        StructField("entity_id", LongType()),
        StructField("outlet_code", StringType()),
        StructField("channel", StringType()),
        StructField("ref_year", IntegerType()),
        StructField("ref_month", IntegerType()),
        StructField("amount", DoubleType()),
        StructField("withdrawals", IntegerType()),
        StructField("settled_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("remark", StringType()),
    ]
)

__all__ = [
    "INDICATOR_FEED",
    "INDICATOR_CATALOG",
    "PAYMENT_BATCHES",
    "WITHDRAWAL_SETTLEMENTS",
]
