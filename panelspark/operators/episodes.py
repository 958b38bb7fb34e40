"""When payment months were in the high-risk band, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.numeric import money, r2
from panelspark.operators.monthly import HIGH_RISK_BELOW
from panelspark.operators.reconciliation import MONTH_KEY

MOVEMENT_SCHEMA = "kind string, entity_id bigint, ref_year int, ref_month int, record_id bigint, amount double, at timestamp"
EPISODE_SCHEMA = "entity_id bigint, ref_year int, ref_month int, started_at timestamp, ended_at timestamp, lowest_pct double"


def movements(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Payments and settlements by the time they became known."""
    key = [F.col(c) for c in MONTH_KEY]
    paid = payments.select(F.lit("payment").alias("kind"), *key, F.col("payment_id").alias("record_id"), F.col("paid_amount").alias("amount"), F.col("paid_at").alias("at"))
    return paid.unionByName(settlements.select(F.lit("settlement").alias("kind"), *key, F.col("settlement_id").alias("record_id"), "amount", F.col("received_at").alias("at")))


def alert_episodes(moves: DataFrame) -> DataFrame:
    """Unbroken stretches in which less than ``HIGH_RISK_BELOW`` percent of a
    paid month had been withdrawn, from ``movements``.

    A month is watched from the start (UTC) of the second month after it, so a
    stretch may begin there without a new record. ``ended_at`` is null while it
    lasts. Settlements delivered twice count once, and records of one time take
    effect together. Months whose watch has not begun when the newest record
    arrives show a stretch that begins in the future; callers drop those.

    Running sums over an entity-month's own times need one shuffle."""
    side = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, money("amount"))), F.lit(0).cast("decimal(20,2)"))
    once = moves.repartition(*MONTH_KEY).distinct()
    times = once.groupBy(*MONTH_KEY, "at").agg(side("payment").alias("paid"), side("settlement").alias("withdrawn"))
    month = F.make_date("ref_year", "ref_month", F.lit(1))
    watch = F.timestamp_micros(F.datediff(F.add_months(month, 2), F.lit("1970-01-01").cast("date")).cast("bigint") * 86_400_000_000)
    starts = times.select(*MONTH_KEY).distinct().select(*MONTH_KEY, watch.alias("at"), *[F.lit(0).cast("decimal(30,2)").alias(c) for c in ("paid", "withdrawn")])
    times = times.unionByName(starts).groupBy(*MONTH_KEY, "at").agg(F.sum("paid").alias("paid"), F.sum("withdrawn").alias("withdrawn"))

    line = Window.partitionBy(*MONTH_KEY).orderBy("at")
    so_far = [F.sum(c).over(line).cast("double").alias(c) for c in ("paid", "withdrawn")]
    state = times.select(*MONTH_KEY, "at", *so_far).where(F.col("at") >= watch)
    pct = F.when(F.col("paid") > 0, r2(F.try_divide("withdrawn", "paid") * 100.0))
    state = state.withColumn("pct", pct).withColumn("alarm", F.coalesce(F.col("pct") < HIGH_RISK_BELOW, F.lit(False)))
    calm = F.sum(F.when(F.col("alarm"), 0).otherwise(1)).over(line)
    # The stretch ends at the first later time without an alarm.
    ends = F.first(F.when(~F.col("alarm"), F.col("at")), ignorenulls=True).over(line.rowsBetween(1, Window.unboundedFollowing))
    stretches = state.withColumns({"stretch": calm, "ended_at": ends}).where("alarm").groupBy(*MONTH_KEY, "stretch")
    return stretches.agg(F.min("at").alias("started_at"), F.first("ended_at").alias("ended_at"), F.min("pct").alias("lowest_pct")).drop("stretch")
