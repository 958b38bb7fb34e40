"""Distinct outlets over any span of months, from one small summary a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2**16 registers: a standard error of about 0.4 percent, 64 KB a summary.
PRECISION = 16
MONTH = ["ref_year", "ref_month"]


def outlet_summaries(settlements: DataFrame) -> DataFrame:
    """``ref_year, ref_month, outlets``: a sketch of each month's distinct
    outlets. Partial sketches are built before the shuffle, so a month is no
    heavier than its tasks."""
    return settlements.groupBy(*MONTH).agg(F.hll_sketch_agg("outlet_code", F.lit(PRECISION)).alias("outlets"))


def outlets_in_spans(summaries: DataFrame) -> DataFrame:
    """Estimated distinct outlets of every span of months in ``summaries``.

    A month may have several summaries, one from each delivery, so later
    settlements are added by appending theirs; nothing else is read again. For
    each first month the summaries are joined one after another."""
    months = summaries.groupBy(*MONTH).agg(F.hll_union_agg("outlets").alias("outlets"))
    months = months.withColumn("month", F.col("ref_year") * 12 + F.col("ref_month"))
    first = months.select(F.col("ref_year").alias("first_year"), F.col("ref_month").alias("first_month"), F.col("month").alias("first"))
    last = months.withColumnsRenamed({"ref_year": "last_year", "ref_month": "last_month"})
    so_far = Window.partitionBy("first_year", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = F.broadcast(first).join(last, F.col("first") <= F.col("month"))
    joined = spans.withColumn("outlets", F.hll_union_agg("outlets").over(so_far))
    return joined.select("first_year", "first_month", "last_year", "last_month", F.hll_sketch_estimate("outlets").alias("outlets_approx"))
