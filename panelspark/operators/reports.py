"""Report views over the panel, the monthly layer and the model outputs.

Top-k views sort with an explicit tie-breaker on the table key, so results
never depend on row order, and rank only the k rows that survive Spark's
``TakeOrderedAndProject`` (a per-partition top-k, then a merge of k rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import exact_mean, exact_sum, r2


def of_year(df: DataFrame, panel: DataFrame, year: int | None, column: str = "year") -> DataFrame:
    """Rows of ``df`` in the chosen year; by default the panel's largest year.

    The default is a one-row aggregate of the panel joined on equality, so
    the plan stays lazy; an empty panel gives no rows."""
    if year is not None:
        return df.where(F.col(column) == F.lit(int(year)))
    latest = panel.agg(F.max("year").alias("_year"))
    return df.join(F.broadcast(latest), F.col(column) == F.col("_year"), "left_semi")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first k rows by ``order``, with a 1-based rank.

    The window that numbers the rows only ever sees the k rows kept."""
    kept = df.orderBy(*order).limit(int(k))
    if rank_col is None:
        return kept
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def available_years(panel: DataFrame) -> DataFrame:
    """Distinct years a report can choose; the largest is the default."""
    years = panel.select("year").where(F.col("year").isNotNull()).distinct()
    w = Window.partitionBy(F.lit(1))
    return years.select("year", (F.col("year") == F.max("year").over(w)).alias("is_default"))


def yearly_totals(panel: DataFrame) -> DataFrame:
    """Total amount per year, exact to the cent; 0 when all amounts are null."""
    return panel.groupBy("year").agg(exact_sum("amount").alias("total_amount"))


def monthly_totals(monthly_of_year: DataFrame) -> DataFrame:
    """Paid and withdrawn per month, exact sums, 0 when all are null."""
    return monthly_of_year.groupBy("month").agg(
        exact_sum("paid").alias("paid"), exact_sum("withdrawn").alias("withdrawn")
    )


def risk_distribution(monthly_of_year: DataFrame) -> DataFrame:
    """Entity-months (not entities) per risk band present."""
    return monthly_of_year.groupBy("risk").agg(F.count(F.lit(1)).alias("entity_months"))


def top_entities(panel_of_year: DataFrame, k: int = 15) -> DataFrame:
    """Largest amounts of a year; null amounts last, ties to the lower id."""
    order = [F.col("amount").desc_nulls_last(), F.col("entity_id").asc()]
    return top_k(panel_of_year, order, k).select(
        F.col("rank").cast("int"),
        "entity_id",
        "entity_name",
        "amount",
        "avg_benefit",
        "amount_growth_pct",
    )


def top_gaps(monthly_of_year: DataFrame, k: int = 15) -> DataFrame:
    """Largest summed gap per entity of a year. Grouping by id and name
    keeps namesakes apart; ties go to the lower id."""
    totals = monthly_of_year.groupBy("entity_id", "entity_name").agg(
        exact_sum("gap").alias("total_gap")
    )
    order = [F.col("total_gap").desc(), F.col("entity_id").asc(), F.col("entity_name").asc()]
    return top_k(totals, order, k).select(
        F.col("rank").cast("int"), "entity_id", "entity_name", "total_gap"
    )


def withdrawal_profile(monthly: DataFrame) -> DataFrame:
    """Per entity over all monthly rows: plain means of withdrawal_pct and
    gap (unrounded, null when none) and the number of rows."""
    return monthly.groupBy("entity_id").agg(
        exact_mean("withdrawal_pct").alias("avg_withdrawal_pct"),
        exact_mean("gap").alias("avg_gap"),
        F.count(F.lit(1)).alias("months"),
    )


def panel_summary(panel: DataFrame, monthly: DataFrame) -> DataFrame:
    """Seven headline figures of the panel and the monthly layer, one row.

    The largest entity of the latest year is a ``max_by`` over a sortable
    key, so the whole summary is two global aggregates and no sort. An empty
    panel gives no row."""
    latest = panel.agg(F.max("year").alias("_latest"))
    # Larger key wins: non-null amount first, larger amount, then lower id.
    key = F.struct(
        F.col("amount").isNotNull(), F.col("amount"), -F.col("entity_id")
    )
    top = (
        panel.join(F.broadcast(latest), panel["year"] == latest["_latest"], "left_semi")
        .agg(F.max_by(F.struct("entity_name", "amount"), key).alias("_top"))
    )
    coverage = panel.agg(
        F.count_distinct("year").alias("anos_cobertos"),
        F.count_distinct("entity_id").alias("municipios_cobertos"),
        F.max("year").alias("ano_mais_recente"),
        F.count(F.lit(1)).alias("_rows"),
    )
    ops = monthly.agg(
        F.count(F.lit(1)).alias("linhas_operacionais"),
        r2(exact_mean("withdrawal_pct")).alias("taxa_media_saque_pct"),
    )
    one = F.lit(1)
    return (
        coverage.withColumn("_k", one)
        .join(top.withColumn("_k", one), "_k")
        .join(ops.withColumn("_k", one), "_k")
        .where(F.col("_rows") > 0)
        .select(
            "anos_cobertos",
            "municipios_cobertos",
            "ano_mais_recente",
            F.col("_top.entity_name").alias("maior_municipio_ano_recente"),
            F.col("_top.amount").alias("maior_repasse_ano_recente"),
            "linhas_operacionais",
            "taxa_media_saque_pct",
        )
    )
