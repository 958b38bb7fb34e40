"""Anomaly flags from isolation-forest scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import r2
from panelspark.operators import isolation
from panelspark.operators.features import standardize
from panelspark.operators.quantiles import approx_quantile, exact_quantile

CONTAMINATION = 0.03


def scoring_input(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """All columns of ``df`` unchanged, plus ``features``: the listed
    columns with nulls as 0, standardised by mean and population deviation."""
    filled = df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f_{c}") for c in features])
    z = standardize(filled, [f"_f_{c}" for c in features], prefix="_z")
    return z.select(*df.columns, F.array(*[F.col(f"_z_f_{c}") for c in features]).alias("features"))


def isolation_scores(
    df: DataFrame,
    key_cols: Sequence[str],
    features: Sequence[str],
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Every row of ``df`` with its isolation-forest ``raw_score``."""
    inp = scoring_input(df, features)
    forest = isolation.fit_forest(inp, key_cols, trees=trees, sample_size=sample_size, seed=seed)
    return isolation.score(inp, forest)


def score_cut(scored: DataFrame, contamination: float = CONTAMINATION, exact: bool = True) -> float | None:
    """The contamination quantile of the raw scores: exact (linear
    interpolation) or approximate to a rank error of n / 10,000."""
    if exact:
        return exact_quantile(scored, "raw_score", contamination)
    return approx_quantile(scored, "raw_score", contamination, accuracy=10_000)


def flag_below(scored: DataFrame, cut: float | None) -> DataFrame:
    """Rows scoring below the cut, with anomaly_score = raw - cut and
    anomaly_flag = -1."""
    if cut is None:
        return scored.where(F.lit(False)).select(
            *[c for c in scored.columns if c != "raw_score"],
            F.lit(-1).alias("anomaly_flag"),
            F.lit(0.0).alias("anomaly_score"),
        )
    score = F.col("raw_score") - F.lit(float(cut))
    return scored.select(
        *[c for c in scored.columns if c != "raw_score"],
        F.lit(-1).cast("int").alias("anomaly_flag"),
        score.alias("anomaly_score"),
    ).where(F.col("anomaly_score") < F.lit(0.0))


def anomaly_record(rows_analyzed: int, anomaly_rows: int, spark, algorithm: str = "isolation_forest") -> DataFrame:
    """One row: algorithm, rows analysed, rows flagged and flagged percent."""
    df = spark.createDataFrame(
        [(algorithm, int(rows_analyzed), int(anomaly_rows))],
        "algorithm string, rows_analyzed bigint, anomaly_rows bigint",
    )
    rate = F.when(
        F.col("rows_analyzed") > 0, r2(F.col("anomaly_rows") / F.col("rows_analyzed") * F.lit(100.0))
    )
    return df.withColumn("anomaly_rate_pct", rate)


def leaderboard(flagged_of_year: DataFrame, k: int = 20) -> DataFrame:
    """Entities with the most flagged months: count, mean gap and mean
    withdrawal rate; by count, then mean gap (both descending), then id."""
    from panelspark.functions import exact_mean

    per = flagged_of_year.groupBy("entity_id", "entity_name").agg(
        F.count(F.lit(1)).alias("occurrences"),
        exact_mean("gap").alias("avg_gap"),
        exact_mean("withdrawal_pct").alias("avg_withdrawal_pct"),
    )
    order = [
        F.col("occurrences").desc(),
        F.col("avg_gap").desc_nulls_last(),
        F.col("entity_id").asc(),
        F.col("entity_name").asc(),
    ]
    return per.orderBy(*order).limit(int(k))


def yearly_leaderboard(flagged: DataFrame, k: int) -> DataFrame:
    """In each ``ref_year`` the ``k`` entities with the most flagged months;
    ties by the larger mean gap, then by the smaller ``entity_id``."""
    entities = flagged.groupBy("ref_year", "entity_id").agg(
        F.count("*").alias("occurrences"), F.avg("gap").alias("avg_gap"), F.avg("withdrawal_pct").alias("avg_withdrawal_pct")
    )
    order = Window.partitionBy("ref_year").orderBy(F.desc("occurrences"), F.desc("avg_gap"), "entity_id")
    return entities.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
