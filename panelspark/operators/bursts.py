"""Runs of withdrawals in quick succession at one outlet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.numeric import money
from panelspark.functions.timecols import micros_between, utc_date
from panelspark.operators.common import dealt_by

OUTLET = ["entity_id", "outlet_code"]
RUN_SCHEMA = "entity_id bigint, outlet_code string, day date, started_at timestamp, ended_at timestamp, settlements bigint, withdrawals bigint, withdrawn decimal(30,2)"


def _run_number(start: str, end: str, order: list[str], keys: list[str], pause_hours: float) -> Column:
    """Numbers the runs of a key: one begins where ``start`` comes at least the
    pause after the ``end`` of the row before."""
    line = Window.partitionBy(*keys).orderBy(*order)
    apart = micros_between(F.lag(end).over(line), start) >= int(pause_hours * 3_600_000_000)
    return F.when(apart, 1).otherwise(0)


def daily_runs(settlements: DataFrame, pause_hours: float = 6.0) -> DataFrame:
    """The runs of each outlet within single days (UTC), single settlements
    included. Settlements delivered twice count once.

    Days keep a busy outlet from being one task, and leave at most a few rows
    of each outlet and day for ``whole_runs`` to join."""
    keys = [*OUTLET, "day"]
    rows = settlements.select(*OUTLET, utc_date("settled_at").alias("day"), "settlement_id", "settled_at", "withdrawals", money("amount").alias("amount"))
    rows = dealt_by(rows, keys, settlements.count()).distinct()
    begins = rows.withColumn("begins", _run_number("settled_at", "settled_at", ["settled_at", "settlement_id"], keys, pause_hours))
    numbered = begins.withColumn("run", F.sum("begins").over(Window.partitionBy(*keys).orderBy("settled_at", "settlement_id")))
    return numbered.groupBy(*keys, "run").agg(
        F.min("settled_at").alias("started_at"),
        F.max("settled_at").alias("ended_at"),
        F.count(F.lit(1)).alias("settlements"),
        F.sum(F.col("withdrawals").cast("bigint")).alias("withdrawals"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(30,2)").alias("withdrawn"),
    ).drop("run")


def whole_runs(days: DataFrame, pause_hours: float = 6.0) -> DataFrame:
    """Join runs that go on from one day to the next, however long they last,
    and keep those of at least two settlements."""
    begins = days.withColumn("begins", _run_number("started_at", "ended_at", ["started_at"], OUTLET, pause_hours))
    numbered = begins.withColumn("run", F.sum("begins").over(Window.partitionBy(*OUTLET).orderBy("started_at")))
    runs = numbered.groupBy(*OUTLET, "run").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("settlements").alias("settlements"),
        F.sum("withdrawals").alias("withdrawals"),
        F.sum("withdrawn").cast("double").alias("withdrawn"),
    )
    return runs.where("settlements > 1").drop("run")
