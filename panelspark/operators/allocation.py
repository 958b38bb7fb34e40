"""Which payment batches each withdrawal used up, oldest batch first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.numeric import money
from panelspark.operators.common import dealt_by
from panelspark.operators.reconciliation import MONTH_KEY


def allocate_settlements(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """One row per batch and settlement of one entity-month that overlap, with
    the amount ``allocated``.

    Batches stand in a line by ``paid_at`` and id, settlements in another by
    ``settled_at`` and id, and each takes up its amount. What is negative
    (reversals, chargebacks) shortens the end of its own line. Every end of a
    batch or settlement cuts both lines, and between two cuts there is one of
    each at most. So two running windows over the cuts find all overlaps
    without comparing batches with settlements. What only one line covers has
    a null in place of the other's id. Null and zero amounts take no part;
    settlements delivered twice count once.

    Amounts are counted in cents. All steps share one shuffle by entity-month."""
    lines = payments.select(*MONTH_KEY, F.lit(True).alias("is_payment"), F.col("payment_id").alias("id"), F.col("paid_at").alias("at"), F.col("paid_amount").alias("amount"))
    lines = lines.unionByName(settlements.select(*MONTH_KEY, F.lit(False).alias("is_payment"), F.col("settlement_id").alias("id"), F.col("settled_at").alias("at"), "amount"))
    cents = (money("amount") * 100).cast("bigint")
    moves = lines.select(*MONTH_KEY, "is_payment", "id", "at", cents.alias("cents")).where("cents <> 0")
    moves = dealt_by(moves, MONTH_KEY, lines.count())
    copies = F.when(F.col("is_payment"), F.count(F.lit(1))).otherwise(1)
    moves = moves.groupBy(*MONTH_KEY, "is_payment", "id", "at", "cents").agg(copies.alias("copies")).withColumn("cents", F.col("cents") * F.col("copies"))

    line = Window.partitionBy(*MONTH_KEY, "is_payment")
    ends = F.sum(F.greatest("cents", F.lit(0))).over(line.orderBy("at", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = moves.select(*MONTH_KEY, "is_payment", "id", "cents", ends.alias("end"), F.sum("cents").over(line).alias("length"))
    cuts = placed.where("cents > 0 AND end - cents < length").withColumn("end", F.least("end", "length"))

    backwards = Window.partitionBy(*MONTH_KEY).orderBy(F.desc("end"))
    so_far = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = cuts.select(
        *MONTH_KEY,
        F.last(F.when(F.col("is_payment"), F.col("id")), ignorenulls=True).over(so_far).alias("payment_id"),
        F.last(F.when(~F.col("is_payment"), F.col("id")), ignorenulls=True).over(so_far).alias("settlement_id"),
        (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("cents"),
    )
    return pieces.where("cents > 0").select(*MONTH_KEY, "payment_id", "settlement_id", (F.col("cents") / F.lit(100.0)).alias("allocated"))
