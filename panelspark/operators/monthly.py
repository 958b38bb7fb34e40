"""Spread yearly panel amounts over months and reconcile paid against withdrawn.

Two things done to a panel: temporal disaggregation (each yearly amount is
spread over twelve months with seasonal weights) and reconciliation of two
amounts (a withdrawal rate applied to what was paid, giving withdrawn, the
rate actually achieved, the gap and a risk band). Every step rounds and feeds
the next, exactly as the published figures were produced. Nothing here
shuffles: the month expansion is an ``explode`` inside each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions import r0, r2, r4, safe_divide
from panelspark.operators.panel import PANEL_COLUMNS, filter_years

# Months with a seasonal weight other than 1.0: January-February pay 0.96 of
# an average month and November-December 1.05. The weights add up to 12.02
# and are deliberately not renormalised.
LOW_SEASON_MONTHS = (1, 2)
LOW_SEASON_WEIGHT = 0.96
HIGH_SEASON_MONTHS = (11, 12)
HIGH_SEASON_WEIGHT = 1.05

# Withdrawal rate: 0.91 + month/100 + (entity_id mod 7)/100, capped at 1.
BASE_RATE = 0.91
RATE_CAP = 1.0
ENTITY_RATE_MODULUS = 7

# Risk bands of the withdrawal percentage: below 92 is high, below 96 is
# moderate, anything else (null included) is low.
HIGH_RISK_BELOW = 92.0
MODERATE_RISK_BELOW = 96.0

MONTHLY_START_YEAR = 2021

MONTHLY_COLUMNS = PANEL_COLUMNS + [
    "month",
    "season_weight",
    "paid",
    "month_recipients",
    "withdrawal_factor",
    "withdrawn",
    "withdrawal_pct",
    "gap",
    "risk",
]

TIMESERIES_COLUMNS = [
    "entity_id",
    "entity_name",
    "year",
    "month",
    "paid",
    "withdrawn",
    "gap",
    "withdrawal_pct",
    "risk",
]


def expand_months(panel: DataFrame, months: int = 12) -> DataFrame:
    """Repeat every row once per month 1..months (no join, no shuffle)."""
    return panel.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(months))))


def season_weight(month: Column) -> Column:
    return (
        F.when(month.isin(*LOW_SEASON_MONTHS), F.lit(LOW_SEASON_WEIGHT))
        .when(month.isin(*HIGH_SEASON_MONTHS), F.lit(HIGH_SEASON_WEIGHT))
        .otherwise(F.lit(1.0))
    )


def allocate_amount(amount: Column, weight: Column, periods: int = 12) -> Column:
    """A yearly amount's share of one month: r2(amount / periods * weight)."""
    return r2(amount / F.lit(float(periods)) * weight)


def scale_recipients(recipients: Column, weight: Column) -> Column:
    """A level, not a flow: r0(recipients * weight), kept as a double."""
    return r0(recipients * weight)


def reference_rate(entity_id: Column, month: Column) -> Column:
    """0.91 + month/100 + m/100 with m = entity_id mod 7 in 0..6."""
    m = F.pmod(entity_id, F.lit(ENTITY_RATE_MODULUS))
    return F.lit(BASE_RATE) + month / F.lit(100.0) + m / F.lit(100.0)


def capped_factor(rate: Column, cap: float = RATE_CAP) -> Column:
    """r4(rate) capped at ``cap``; a null rate stays null (unlike ``least``)."""
    f = r4(rate)
    return F.when(f > F.lit(cap), F.lit(cap)).otherwise(f)


def withdrawal_rate(withdrawn: Column, paid: Column) -> Column:
    """r2(withdrawn / paid * 100); null when paid is null or 0."""
    return r2(safe_divide(withdrawn, paid) * F.lit(100.0))


def payment_gap(paid: Column, withdrawn: Column) -> Column:
    return r2(paid - withdrawn)


def risk_band(
    rate: Column, high_below: float = HIGH_RISK_BELOW, moderate_below: float = MODERATE_RISK_BELOW
) -> Column:
    """'high' below 92, 'moderate' below 96, else 'low' (a null rate is low)."""
    return (
        F.when(rate < F.lit(high_below), F.lit("high"))
        .when(rate < F.lit(moderate_below), F.lit("moderate"))
        .otherwise(F.lit("low"))
    )


def monthly_operations(panel: DataFrame, start_year: int = MONTHLY_START_YEAR) -> DataFrame:
    """The monthly layer: panel years from ``start_year``, twelve rows each.

    Growth must already be on the panel: filtering years first would change
    the rows growth compares."""
    months = expand_months(filter_years(panel, start=start_year))
    step1 = months.select("*", season_weight(F.col("month")).alias("season_weight"))
    step2 = step1.select(
        "*",
        allocate_amount(F.col("amount"), F.col("season_weight")).alias("paid"),
        scale_recipients(F.col("recipients"), F.col("season_weight")).alias("month_recipients"),
        capped_factor(reference_rate(F.col("entity_id"), F.col("month"))).alias(
            "withdrawal_factor"
        ),
    )
    step3 = step2.select("*", r2(F.col("paid") * F.col("withdrawal_factor")).alias("withdrawn"))
    step4 = step3.select(
        "*",
        withdrawal_rate(F.col("withdrawn"), F.col("paid")).alias("withdrawal_pct"),
        payment_gap(F.col("paid"), F.col("withdrawn")).alias("gap"),
    )
    return step4.select(
        *[c for c in MONTHLY_COLUMNS if c != "risk"], risk_band(F.col("withdrawal_pct")).alias("risk")
    )


def timeseries_projection(monthly: DataFrame, columns: Sequence[str] = TIMESERIES_COLUMNS) -> DataFrame:
    """The narrow paid-versus-withdrawn series of the monthly layer."""
    return monthly.select(*columns)
