"""Report views of the forecast, the segmentation and the anomalies.

They read the stored outputs of the last complete run, so that a report fits
no model. Only when an output is missing is everything built anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import anomalies as anom
from panelspark.operators import reports
from panelspark.operators import segments as seg
from panelspark.plans.pipeline import RECORDS, TABLES, ensure_outputs

REGRESSION_SCHEMA = "model string, test_year int, r2 double, mae double, rows_tested bigint"
ANOMALY_SCHEMA = "algorithm string, rows_analyzed bigint, anomaly_rows bigint, anomaly_rate_pct double"
ANOMALY_VIEW_COLUMNS = [
    "entity_id", "entity_name", "year", "month", "paid", "withdrawn", "gap", "withdrawal_pct", "risk", "anomaly_score",
]
ROW_COUNTS = {
    "panel": "panel_rows", "monthly": "monthly_rows", "timeseries": "timeseries_rows",
    "predictions": "prediction_rows", "segments": "segment_rows", "anomalies": "anomaly_rows",
}


def stored_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the row count of every stored table and the number of
    stored records, after all were rebuilt if any was missing."""
    run = ensure_outputs(spark, data_dir)
    counts = [run.read_table(name).agg(F.count(F.lit(1)).alias(ROW_COUNTS[name])) for name in TABLES]
    row = counts[0]
    for count in counts[1:]:
        row = row.crossJoin(count)  # one row each
    return row.withColumn("records", F.lit(len(RECORDS)).cast("bigint"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality record of the forecast backtest."""
    return ensure_outputs(spark, data_dir).read_record("regression_metrics", REGRESSION_SCHEMA)


def top_forecast_errors(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k entities the backtest missed by most."""
    predictions = ensure_outputs(spark, data_dir).read_table("predictions")
    order = [F.col("absolute_error").desc_nulls_last(), F.col("entity_id").asc()]
    return reports.top_k(predictions, order, k, rank_col=None).select(
        "entity_id", "entity_name", "target", "predicted", "absolute_error"
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities per cluster of the segmentation."""
    segments = ensure_outputs(spark, data_dir).read_table("segments")
    return segments.groupBy("cluster").agg(F.count(F.lit(1)).alias("entities"))


def cluster_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean features of each cluster."""
    segments = ensure_outputs(spark, data_dir).read_table("segments")
    return seg.cluster_profile(segments, ["amount", "recipients", "avg_benefit", "avg_withdrawal_pct", "avg_gap"])


def anomaly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record of the anomaly run."""
    return ensure_outputs(spark, data_dir).read_record("anomaly_metrics", ANOMALY_SCHEMA)


def anomalies_of_year(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Flagged entity-months of a year (default: latest), most unusual first."""
    run = ensure_outputs(spark, data_dir)
    rows = reports.of_year(run.read_table("anomalies"), run.read_table("panel"), year)
    return rows.select(*ANOMALY_VIEW_COLUMNS).orderBy("anomaly_score", "entity_id", "month")


def anomaly_leaderboard(spark: SparkSession, data_dir: str, year: int | None = None, k: int = 20) -> DataFrame:
    """Entities with the most flagged months in a year."""
    run = ensure_outputs(spark, data_dir)
    return anom.leaderboard(reports.of_year(run.read_table("anomalies"), run.read_table("panel"), year), k)
