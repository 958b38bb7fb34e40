"""Feature preparation for the models: lags, completeness, hold-out split
and standardisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORECAST_LAGS = [
    ("lag_amount_1", "amount", 1),
    ("lag_amount_2", "amount", 2),
    ("lag_recipients_1", "recipients", 1),
    ("lag_benefit_1", "avg_benefit", 1),
    ("lag_growth_1", "amount_growth_pct", 1),
]
FORECAST_FEATURES = ["year"] + [name for name, _, _ in FORECAST_LAGS]

SEGMENT_FEATURES = [
    "amount",
    "recipients",
    "avg_benefit",
    "amount_growth_pct",
    "avg_withdrawal_pct",
    "avg_gap",
]

ANOMALY_FEATURES = ["paid", "withdrawn", "gap", "withdrawal_pct", "month_recipients"]


def lag_features(panel: DataFrame, entity_key: str = "entity_id") -> DataFrame:
    """Lagged values one and two rows back per entity (rows, not calendar
    years) and the target, all on one shared window."""
    w = Window.partitionBy(entity_key).orderBy("year")
    lags = [F.lag(src, n).over(w).alias(name) for name, src, n in FORECAST_LAGS]
    return panel.select("*", *lags, F.col("amount").alias("target"))


def next_year_features(panel: DataFrame) -> DataFrame:
    """One row per entity for the year after the panel's last one, with the
    lags that its latest rows give; entities that stopped earlier included."""
    w = Window.partitionBy("entity_id").orderBy("year")
    lags = [
        (F.lag(src, n - 1).over(w) if n > 1 else F.col(src)).cast("double").alias(name)
        for name, src, n in FORECAST_LAGS
    ]
    names = ["entity_name", *[name for name, _, _ in FORECAST_LAGS]]
    last = (
        panel.select("entity_id", "entity_name", "year", *lags)
        .groupBy("entity_id")
        .agg(F.max_by(F.struct(*names), "year").alias("_last"))
    )
    next_year = panel.agg((F.max("year") + 1).cast("int").alias("year"))
    return with_scalar(last, next_year).select("entity_id", "_last.entity_name", "year", *[f"_last.{n}" for n in names[1:]])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column, feature or not."""
    return df.na.drop("any")


def with_scalar(df: DataFrame, scalar_df: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    The one-row side is broadcast and joined on a constant key, so this stays
    a lazy broadcast hash join."""
    one = F.lit(1)
    return (
        df.withColumn("_one", one)
        .join(F.broadcast(scalar_df.withColumn("_one", one)), "_one")
        .drop("_one")
    )


def temporal_holdout(df: DataFrame) -> DataFrame:
    """``is_test`` marks rows of the latest remaining year; earlier rows train."""
    latest = df.agg(F.max("year").alias("_test_year"))
    return with_scalar(df, latest).withColumn(
        "is_test", F.col("year") == F.col("_test_year")
    ).drop("_test_year")


def forecast_features(panel: DataFrame) -> DataFrame:
    """Lags, target and split of the forecast backtest."""
    return temporal_holdout(drop_incomplete(lag_features(panel)))


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.na.fill(0.0, list(cols))


def standardize(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Z-scores with the population deviation (divide by n); a constant
    column gives 0. Means and deviations are one global aggregate, attached
    to every row by a broadcast of that single row."""
    stats = df.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols],
    )
    joined = with_scalar(df, stats)
    z = [
        F.when(
            F.col(f"_s_{c}").isNull() | (F.col(f"_s_{c}") == F.lit(0.0)), F.lit(0.0)
        ).otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).alias(f"{prefix}{c}")
        for c in cols
    ]
    return joined.select(*df.columns, *z)
