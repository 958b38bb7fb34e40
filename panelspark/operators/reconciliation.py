"""Reconcile real payment batches against real withdrawal settlements.

Settlements are the largest table and are skewed: one entity (the capital)
holds about a tenth of all rows, most of them at a handful of outlets. Every
aggregate here is a hash aggregate with a map-side partial step, so a hot
entity-month collapses to one partial row per task before the shuffle; the
only full-width shuffle is the dedupe on settlement_id, which is near-unique
and spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import exact_mean, micros_between, money, r2, r4, safe_divide, utc_date
from panelspark.operators.monthly import risk_band, withdrawal_rate

MONTH_KEY = ["entity_id", "ref_year", "ref_month"]

_MICROS_PER_HOUR = 3_600_000_000


def _money_zero():
    return F.lit(0).cast("decimal(20,2)")


def dedupe_settlements(settlements: DataFrame, *columns: str) -> DataFrame:
    """One row per settlement_id with the named columns (default: all).

    Copies are identical, so distinct rows are distinct settlements. That is
    a hash aggregate, and only the columns that are needed are shuffled."""
    return settlements.select("settlement_id", *(columns or settlements.drop("settlement_id").columns)).distinct()


def payments_monthly(payments: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Net paid and families per entity and reference month, over regular,
    supplementary and reversal (negative) batches.

    With ``keep_exact`` the paid total stays a decimal (``paid_exact``) for
    further exact sums."""
    agg = payments.groupBy(*MONTH_KEY).agg(
        F.coalesce(F.sum(money("paid_amount")), _money_zero()).alias("paid_exact"),
        F.coalesce(F.sum("families_paid"), F.lit(0)).cast("bigint").alias("families_paid"),
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("batch_type") == F.lit("REVERSAL")).alias("reversals"),
    )
    cols = [*MONTH_KEY, F.col("paid_exact").cast("double").alias("paid"), "families_paid", "batches", "reversals"]
    if keep_exact:
        cols.append("paid_exact")
    return agg.select(*cols)


def settlements_monthly(distinct_settlements: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Withdrawn, withdrawals, settlements, outlets and the last settlement
    per entity and reference month (late settlements count in their
    reference month). Input must be deduplicated."""
    agg = distinct_settlements.groupBy(*MONTH_KEY).agg(
        F.coalesce(F.sum(money("amount")), _money_zero()).alias("withdrawn_exact"),
        F.sum("withdrawals").cast("bigint").alias("withdrawals"),
        F.count(F.lit(1)).alias("settlements"),
        F.count_distinct("outlet_code").alias("outlets"),
        F.max("settled_at").alias("last_settled_at"),
    )
    cols = [
        *MONTH_KEY,
        F.col("withdrawn_exact").cast("double").alias("withdrawn"),
        "withdrawals",
        "settlements",
        "outlets",
        "last_settled_at",
    ]
    if keep_exact:
        cols.append("withdrawn_exact")
    return agg.select(*cols)


def reconcile(
    paid_monthly: DataFrame, withdrawn_monthly: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Full outer join of the two monthly sides on entity-month.

    Both inputs come out of aggregations hash-partitioned on the same key, so
    the join reuses that partitioning and adds no exchange."""
    p = paid_monthly.select(
        *MONTH_KEY, F.col("paid").alias("_paid"), F.lit(True).alias("_hp"), *carry
    )
    s = withdrawn_monthly.select(
        *MONTH_KEY, F.col("withdrawn").alias("_withdrawn"), F.lit(True).alias("_hs")
    )
    joined = p.join(s, MONTH_KEY, "full_outer")
    paid = F.coalesce(F.col("_paid"), F.lit(0.0))
    withdrawn = F.coalesce(F.col("_withdrawn"), F.lit(0.0))
    base = joined.select(
        *MONTH_KEY,
        paid.alias("paid"),
        withdrawn.alias("withdrawn"),
        F.coalesce(F.col("_hp"), F.lit(False)).alias("has_payment"),
        F.coalesce(F.col("_hs"), F.lit(False)).alias("has_settlement"),
        *carry,
    )
    pct = F.when(F.col("paid") > F.lit(0.0), withdrawal_rate(F.col("withdrawn"), F.col("paid")))
    with_pct = base.select("*", pct.alias("withdrawal_pct"), r2(F.col("paid") - F.col("withdrawn")).alias("gap"))
    return with_pct.select(
        *MONTH_KEY,
        "paid",
        "withdrawn",
        "withdrawal_pct",
        "gap",
        risk_band(F.col("withdrawal_pct")).alias("risk"),
        "has_payment",
        "has_settlement",
        *carry,
    )


def risk_by_year(reconciled: DataFrame) -> DataFrame:
    return reconciled.groupBy("ref_year", "risk").agg(F.count(F.lit(1)).alias("entity_months"))


def unmatched_settlements(withdrawn_monthly: DataFrame, payments: DataFrame) -> DataFrame:
    """Entity-months with settlements but no payment batch of any type."""
    paid_keys = payments.select(*MONTH_KEY).distinct()
    return withdrawn_monthly.join(paid_keys, MONTH_KEY, "left_anti").select(
        *MONTH_KEY, "withdrawn", "settlements"
    )


def unclaimed_payments(paid_monthly: DataFrame, settlements: DataFrame) -> DataFrame:
    """Entity-months paid above 0 without any settlement row at all."""
    settled_keys = settlements.select(*MONTH_KEY).distinct()
    return (
        paid_monthly.where(F.col("paid") > F.lit(0.0))
        .join(settled_keys, MONTH_KEY, "left_anti")
        .select(*MONTH_KEY, "paid")
    )


def channel_mix(distinct_settlements: DataFrame) -> DataFrame:
    """Withdrawn per entity, year and channel, with its share of the
    entity-year's total. The share window runs over aggregated rows (a few
    channels per entity-year), not over settlements."""
    per_channel = distinct_settlements.groupBy("entity_id", "ref_year", "channel").agg(
        F.coalesce(F.sum(money("amount")), _money_zero()).alias("_w"), F.count(F.lit(1)).alias("settlements")
    )
    total = F.sum("_w").over(Window.partitionBy("entity_id", "ref_year"))
    share = r2(safe_divide(F.col("_w").cast("double"), total.cast("double")) * F.lit(100.0))
    return per_channel.select(
        "entity_id",
        "ref_year",
        "channel",
        F.col("_w").cast("double").alias("withdrawn"),
        share.alias("share_pct"),
        "settlements",
    )


def months_late(settled_at, ref_year, ref_month):
    d = utc_date(settled_at)
    return (F.year(d) * 12 + F.month(d)) - (ref_year * 12 + ref_month)


def late_settlements(distinct_settlements: DataFrame, min_months: int = 2) -> DataFrame:
    """Settlements made ``min_months`` or more calendar months (UTC) after
    the month they draw on."""
    late = months_late(F.col("settled_at"), F.col("ref_year"), F.col("ref_month")).cast("int")
    return (
        distinct_settlements.select(
            "settlement_id", "entity_id", "ref_year", "ref_month", "settled_at", "amount",
            late.alias("months_late"),
        )
        .where(F.col("months_late") >= F.lit(min_months))
    )


def top_outlets(distinct_settlements: DataFrame, k: int = 3) -> DataFrame:
    """The k outlets with the most withdrawn per entity and year; ties by
    outlet_code in binary order."""
    per_outlet = distinct_settlements.groupBy("entity_id", "ref_year", "outlet_code").agg(
        F.coalesce(F.sum(money("amount")), _money_zero()).alias("_w")
    )
    w = Window.partitionBy("entity_id", "ref_year").orderBy(F.col("_w").desc(), F.col("outlet_code").asc())
    return (
        per_outlet.select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= F.lit(k))
        .select(
            "entity_id",
            "ref_year",
            F.col("rank").cast("int"),
            "outlet_code",
            F.col("_w").cast("double").alias("withdrawn"),
        )
    )


def late_arrivals(distinct_settlements: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per UTC month of arrival: settlements, those received more than
    ``late_after_hours`` after they settled, and the largest delay in hours."""
    delay = micros_between("settled_at", "received_at")
    d = utc_date("received_at")
    return (
        distinct_settlements.select(F.year(d).alias("year"), F.month(d).alias("month"), delay.alias("_d"))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("settlements"),
            F.count_if(F.col("_d") > F.lit(int(late_after_hours * _MICROS_PER_HOUR))).alias("late"),
            (F.max("_d") / F.lit(float(_MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
    )


def payment_seasonality(paid_monthly_exact: DataFrame) -> DataFrame:
    """Observed monthly weight of the amounts paid: a month's total over the
    year's average month; null when the year's total is 0 or below."""
    per_month = paid_monthly_exact.groupBy("ref_year", "ref_month").agg(
        F.sum("paid_exact").alias("_t")
    )
    year_total = F.sum("_t").over(Window.partitionBy("ref_year")).cast("double")
    pt = F.col("_t").cast("double")
    weight = F.when(year_total > F.lit(0.0), r4(pt / (year_total / F.lit(12.0))))
    return per_month.select(
        "ref_year", "ref_month", pt.alias("paid_total"), weight.alias("month_weight")
    )


def entity_profile(reconciled: DataFrame) -> DataFrame:
    """Per entity over all reconciled months: rows, mean rate, mean gap and
    high-risk months."""
    return reconciled.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("months"),
        exact_mean("withdrawal_pct").alias("avg_withdrawal_pct"),
        exact_mean("gap").alias("avg_gap"),
        F.count_if(F.col("risk") == F.lit("high")).alias("high_months"),
    )


def reconciliation_summary(reconciled: DataFrame) -> DataFrame:
    """Headline figures of the reconciliation, one row (none when empty)."""
    return reconciled.agg(
        F.count(F.lit(1)).alias("entity_months"),
        F.count_distinct("entity_id").alias("entities"),
        F.coalesce(F.sum(money("paid")), _money_zero()).cast("double").alias("paid_total"),
        F.coalesce(F.sum(money("withdrawn")), _money_zero()).cast("double").alias("withdrawn_total"),
        r2(exact_mean("withdrawal_pct")).alias("mean_withdrawal_pct"),
        F.count_if(F.col("risk") == "high").alias("high"),
        F.count_if(F.col("risk") == "moderate").alias("moderate"),
        F.count_if(F.col("risk") == "low").alias("low"),
        F.count_if(~F.col("has_payment")).alias("no_payment"),
        F.count_if(~F.col("has_settlement")).alias("no_settlement"),
    ).where(F.col("entity_months") > 0)


def monthly_vs_annual(panel: DataFrame, paid_monthly_exact: DataFrame) -> DataFrame:
    """Published yearly amount against the sum of the year's monthly payments,
    for entity-years with at least one batch."""
    yearly = paid_monthly_exact.groupBy("entity_id", "ref_year").agg(
        F.sum("paid_exact").cast("double").alias("monthly_paid")
    )
    joined = panel.select("entity_id", "year", "amount").join(
        yearly.withColumnRenamed("ref_year", "year"), ["entity_id", "year"], "inner"
    )
    diff = F.when(F.col("amount").isNotNull(), r2(F.col("monthly_paid") - F.col("amount")))
    with_diff = joined.select("*", diff.alias("diff"))
    return with_diff.select(
        "entity_id",
        "year",
        "amount",
        "monthly_paid",
        "diff",
        r2(safe_divide(F.col("diff"), F.col("amount")) * F.lit(100.0)).alias("diff_pct"),
    )


def approx_quantiles(df: DataFrame, group: list[str], column: str, probs: list[float],
                     names: list[str], accuracy: int = 10_000, count_name: str = "rows") -> DataFrame:
    """Approximate quantiles per group (Greenwald-Khanna sketch), values that
    occur in the data, with rank error at most n / accuracy; plus the exact
    count. Memory per group is bounded by ``accuracy``."""
    q = F.percentile_approx(column, probs, accuracy)
    agg = df.where(F.col(column).isNotNull()).groupBy(*group).agg(
        q.alias("_q"), F.count(F.lit(1)).alias(count_name)
    )
    return agg.select(*group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], count_name)


def outlet_concentration(distinct_settlements: DataFrame) -> DataFrame:
    """How concentrated an entity-year's withdrawals are across outlets.

    Per (entity_id, ref_year): outlets used, total withdrawn, the share of
    the largest outlet in percent and the Herfindahl index of outlet shares
    (1 when one outlet takes everything). Shares are null when the total is
    0 or below. Outlet totals are exact decimals; only the shares are
    doubles."""
    per_outlet = distinct_settlements.groupBy("entity_id", "ref_year", "outlet_code").agg(
        F.coalesce(F.sum(money("amount")), _money_zero()).alias("_w")
    )
    per_year = per_outlet.groupBy("entity_id", "ref_year").agg(
        F.count(F.lit(1)).alias("outlets"),
        F.sum("_w").alias("_t"),
        F.max("_w").alias("_top"),
        F.sum(F.col("_w").cast("double") * F.col("_w").cast("double")).alias("_squares"),
    )
    total = F.col("_t").cast("double")
    positive = total > F.lit(0.0)
    hhi = F.col("_squares") / (total * total)
    return per_year.select(
        "entity_id",
        "ref_year",
        "outlets",
        total.alias("withdrawn"),
        F.when(positive, r2(F.col("_top").cast("double") / total * F.lit(100.0))).alias("top_outlet_share_pct"),
        F.when(positive, r4(hhi)).alias("hhi"),
    )


def rate_maturity(distinct_settlements: DataFrame, payments: DataFrame) -> DataFrame:
    """Per reference month and ``lag``, the months from it to the arrival of a
    settlement: the sum received at that lag and up to it, and the latter in
    percent of all that was paid for the month (null without a positive sum).
    Only sums per month and lag are put in order."""
    month = ["ref_year", "ref_month"]
    arrived = utc_date("received_at")
    lag = (F.year(arrived) * 12 + F.month(arrived) - F.col("ref_year") * 12 - F.col("ref_month")).cast("int")
    received = distinct_settlements.groupBy(*month, lag.alias("lag")).agg(F.coalesce(F.sum(money("amount")), _money_zero()).alias("_r"))
    paid = payments.groupBy(*month).agg(F.sum(money("paid_amount")).cast("double").alias("_paid"))
    to_date = F.sum("_r").over(Window.partitionBy(*month).orderBy("lag")).cast("double")
    rate = F.when(F.col("_paid") > 0, r2(F.col("received_to_date") / F.col("_paid") * F.lit(100.0)))
    return received.withColumn("received_to_date", to_date).join(paid, month, "left").select(
        *month, "lag", F.col("_r").cast("double").alias("received"), "received_to_date", rate.alias("rate_to_date_pct")
    )
