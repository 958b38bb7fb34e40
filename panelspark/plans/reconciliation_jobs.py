"""Jobs over the real payment batches and withdrawal settlements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import reconciliation as rec
from panelspark.plans import sqlparts as q
from panelspark.plans.panel_jobs import panel_of
from panelspark.sources.storage import Workspace
from panelspark.sources.tables import read_payments, read_settlements

SETTLEMENTS_TABLE = "settlements_distinct"
RECONCILIATION_TABLE = "reconciliation"
RECONCILIATION_SUMMARY_RECORD = "reconciliation_summary"


MONTHLY_INPUT = ("entity_id", "ref_year", "ref_month", "outlet_code", "amount", "withdrawals", "settled_at")


def distinct_settlements(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Settlements without repeated deliveries, with the named columns."""
    return rec.dedupe_settlements(read_settlements(spark, data_dir), *columns)


def reconciliation_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation as a lazy plan over the raw tables."""
    paid = rec.payments_monthly(read_payments(spark, data_dir))
    withdrawn = rec.settlements_monthly(distinct_settlements(spark, data_dir, *MONTHLY_INPUT))
    return rec.reconcile(paid, withdrawn)


def payments_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net paid and families per entity and reference month."""
    return rec.payments_monthly(read_payments(spark, data_dir))


PAYMENTS_MONTHLY_INNER_SQL = f"""
SELECT entity_id, ref_year, ref_month, {q.money_sum('paid_amount')} AS paid,
       coalesce(sum(families_paid), 0)::BIGINT AS families_paid, count(*) AS batches,
       count(*) FILTER (WHERE batch_type = 'REVERSAL') AS reversals
FROM payment_batches GROUP BY entity_id, ref_year, ref_month
"""

PAYMENTS_MONTHLY_SQL = PAYMENTS_MONTHLY_INNER_SQL


def settlements_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlements delivered twice kept once, written as a table."""
    return Workspace(spark, data_dir).write_table(distinct_settlements(spark, data_dir), SETTLEMENTS_TABLE)


SETTLEMENTS_DEDUPE_SQL = f"SELECT * FROM {q.DISTINCT_SETTLEMENTS_SQL}"


def settlements_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawn, withdrawals, settlements and outlets per entity-month."""
    return rec.settlements_monthly(distinct_settlements(spark, data_dir, *MONTHLY_INPUT))


SETTLEMENTS_MONTHLY_INNER_SQL = f"""
SELECT entity_id, ref_year, ref_month, {q.money_sum('amount')} AS withdrawn,
       sum(withdrawals)::BIGINT AS withdrawals, count(*) AS settlements,
       count(DISTINCT outlet_code) AS outlets, max(settled_at) AS last_settled_at
FROM {q.DISTINCT_SETTLEMENTS_SQL} GROUP BY entity_id, ref_year, ref_month
"""

SETTLEMENTS_MONTHLY_SQL = SETTLEMENTS_MONTHLY_INNER_SQL

_RATE = q.r("withdrawn / paid * 100.0::DOUBLE", 2)

RECONCILIATION_INNER_SQL = f"""
SELECT entity_id, ref_year, ref_month, paid, withdrawn, withdrawal_pct, gap,
       CASE WHEN withdrawal_pct < 92.0 THEN 'high' WHEN withdrawal_pct < 96.0 THEN 'moderate'
            ELSE 'low' END AS risk,
       has_payment, has_settlement
FROM (
  SELECT entity_id, ref_year, ref_month, paid, withdrawn,
         CASE WHEN paid > 0 THEN {_RATE} END AS withdrawal_pct,
         {q.r('paid - withdrawn', 2)} AS gap, has_payment, has_settlement
  FROM (
    SELECT entity_id, ref_year, ref_month,
           coalesce(p.paid, 0.0::DOUBLE) AS paid, coalesce(s.withdrawn, 0.0::DOUBLE) AS withdrawn,
           p.batches IS NOT NULL AS has_payment, s.settlements IS NOT NULL AS has_settlement
    FROM ({PAYMENTS_MONTHLY_INNER_SQL}) p
    FULL OUTER JOIN ({SETTLEMENTS_MONTHLY_INNER_SQL}) s USING (entity_id, ref_year, ref_month)
  )
)
"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid against withdrawn per entity-month, written partitioned by
    ref_year; the whole table is replaced on every run."""
    return Workspace(spark, data_dir).write_table(
        reconciliation_of(spark, data_dir), RECONCILIATION_TABLE, ["ref_year"]
    )


PAYMENT_RECONCILIATION_SQL = RECONCILIATION_INNER_SQL


HIGH_RISK_ALERTS_SQL = f"""
SELECT entity_id, ref_year, ref_month, paid, withdrawn, withdrawal_pct
FROM ({RECONCILIATION_INNER_SQL}) WHERE has_payment AND risk = 'high'
"""


def reconciliation_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.risk_by_year(reconciliation_of(spark, data_dir))


RECONCILIATION_RISK_DISTRIBUTION_SQL = f"""
SELECT ref_year, risk, count(*) AS entity_months FROM ({RECONCILIATION_INNER_SQL}) GROUP BY ref_year, risk
"""


def unmatched_settlement_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity-months with withdrawals but no payment batch."""
    return rec.unmatched_settlements(settlements_monthly(spark, data_dir), read_payments(spark, data_dir))


UNMATCHED_SETTLEMENT_MONTHS_SQL = f"""
SELECT entity_id, ref_year, ref_month, withdrawn, settlements
FROM ({SETTLEMENTS_MONTHLY_INNER_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM payment_batches p WHERE p.entity_id = s.entity_id
                  AND p.ref_year = s.ref_year AND p.ref_month = s.ref_month)
"""


def unclaimed_payment_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity-months paid but never withdrawn from."""
    return rec.unclaimed_payments(payments_monthly(spark, data_dir), read_settlements(spark, data_dir))


UNCLAIMED_PAYMENT_MONTHS_SQL = f"""
SELECT entity_id, ref_year, ref_month, paid
FROM ({PAYMENTS_MONTHLY_INNER_SQL}) p
WHERE paid > 0 AND NOT EXISTS (SELECT 1 FROM withdrawal_settlements s WHERE s.entity_id = p.entity_id
                               AND s.ref_year = p.ref_year AND s.ref_month = p.ref_month)
"""


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each entity's yearly withdrawals per channel."""
    return rec.channel_mix(distinct_settlements(spark, data_dir, "entity_id", "ref_year", "channel", "amount"))


CHANNEL_MIX_SQL = f"""
SELECT entity_id, ref_year, channel, w::DOUBLE AS withdrawn,
       {q.r('CASE WHEN t = 0 THEN NULL ELSE w::DOUBLE / t::DOUBLE END * 100.0::DOUBLE', 2)} AS share_pct,
       settlements
FROM (
  SELECT *, sum(w) OVER (PARTITION BY entity_id, ref_year) AS t
  FROM (SELECT entity_id, ref_year, channel, coalesce(sum(amount::DECIMAL(20,2)), 0) AS w, count(*) AS settlements
        FROM {q.DISTINCT_SETTLEMENTS_SQL} GROUP BY entity_id, ref_year, channel)
)
"""


def withdrawal_rate_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each payment month's withdrawal rate grows with the months that
    pass until settlements arrive."""
    settlements = distinct_settlements(spark, data_dir, "ref_year", "ref_month", "amount", "received_at")
    return rec.rate_maturity(settlements, read_payments(spark, data_dir))


WITHDRAWAL_RATE_MATURITY_SQL = f"""
SELECT ref_year, ref_month, lag, received::DOUBLE AS received, to_date::DOUBLE AS received_to_date,
       {q.r('CASE WHEN paid > 0 THEN to_date::DOUBLE / paid::DOUBLE END * 100.0::DOUBLE', 2)} AS rate_to_date_pct
FROM (
  SELECT *, sum(received) OVER (PARTITION BY ref_year, ref_month ORDER BY lag) AS to_date
  FROM (
    SELECT ref_year, ref_month,
           ((year(received_at AT TIME ZONE 'UTC') * 12 + month(received_at AT TIME ZONE 'UTC'))
             - (ref_year * 12 + ref_month))::INTEGER AS lag,
           coalesce(sum(amount::DECIMAL(20,2)), 0) AS received
    FROM {q.DISTINCT_SETTLEMENTS_SQL} GROUP BY ALL
  )
) LEFT JOIN (
  SELECT ref_year, ref_month, coalesce(sum(paid_amount::DECIMAL(20,2)), 0) AS paid FROM payment_batches GROUP BY ALL
) USING (ref_year, ref_month)
"""


def late_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlements two or more calendar months after their reference month."""
    return rec.late_settlements(distinct_settlements(spark, data_dir))


LATE_SETTLEMENTS_SQL = f"""
SELECT * FROM (
  SELECT settlement_id, entity_id, ref_year, ref_month, settled_at, amount,
         ((year(settled_at AT TIME ZONE 'UTC') * 12 + month(settled_at AT TIME ZONE 'UTC'))
           - (ref_year * 12 + ref_month))::INTEGER AS months_late
  FROM {q.DISTINCT_SETTLEMENTS_SQL}
) WHERE months_late >= 2
"""


def monthly_vs_annual_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published yearly amount against the sum of monthly payments."""
    paid = rec.payments_monthly(read_payments(spark, data_dir), keep_exact=True)
    return rec.monthly_vs_annual(panel_of(spark, data_dir), paid)


MONTHLY_VS_ANNUAL_CHECK_SQL = f"""
SELECT entity_id, year, amount, monthly_paid, diff,
       {q.r('CASE WHEN amount = 0 THEN NULL ELSE diff / amount END * 100.0::DOUBLE', 2)} AS diff_pct
FROM (
  SELECT p.entity_id, p.year, p.amount, y.monthly_paid,
         CASE WHEN p.amount IS NOT NULL THEN {q.r('y.monthly_paid - p.amount', 2)} END AS diff
  FROM {q.MAIN_PANEL_SQL} p
  JOIN (SELECT entity_id, ref_year, sum(paid_amount::DECIMAL(20,2))::DOUBLE AS monthly_paid
        FROM payment_batches GROUP BY entity_id, ref_year) y
    ON y.entity_id = p.entity_id AND y.ref_year = p.year
)
"""


def top_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three outlets with the most withdrawn per entity and year."""
    return rec.top_outlets(distinct_settlements(spark, data_dir, *MONTHLY_INPUT))


TOP_OUTLETS_SQL = f"""
SELECT entity_id, ref_year, rank, outlet_code, withdrawn FROM (
  SELECT entity_id, ref_year, outlet_code, w::DOUBLE AS withdrawn,
         (row_number() OVER (PARTITION BY entity_id, ref_year ORDER BY w DESC, outlet_code))::INTEGER AS rank
  FROM (SELECT entity_id, ref_year, outlet_code,
               coalesce(sum(amount::DECIMAL(20,2)), 0::DECIMAL(20,2)) AS w
        FROM {q.DISTINCT_SETTLEMENTS_SQL} GROUP BY entity_id, ref_year, outlet_code)
) WHERE rank <= 3
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late settlement records arrive, per UTC month of arrival."""
    return rec.late_arrivals(distinct_settlements(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
SELECT year(received_at AT TIME ZONE 'UTC')::INTEGER AS year,
       month(received_at AT TIME ZONE 'UTC')::INTEGER AS month,
       count(*) AS settlements,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(settled_at) > 86400000000) AS late,
       max(epoch_us(received_at) - epoch_us(settled_at)) / 3600000000.0::DOUBLE AS max_delay_hours
FROM {q.DISTINCT_SETTLEMENTS_SQL}
GROUP BY 1, 2
"""


def payment_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed monthly weights of the amounts paid."""
    return rec.payment_seasonality(rec.payments_monthly(read_payments(spark, data_dir), keep_exact=True))


PAYMENT_SEASONALITY_SQL = f"""
SELECT ref_year, ref_month, t::DOUBLE AS paid_total,
       CASE WHEN yt > 0 THEN {q.r('t::DOUBLE / (yt::DOUBLE / 12.0::DOUBLE)', 4)} END AS month_weight
FROM (
  SELECT ref_year, ref_month, t, sum(t) OVER (PARTITION BY ref_year) AS yt
  FROM (SELECT ref_year, ref_month,
               sum(coalesce(pm, 0::DECIMAL(20,2))) AS t
        FROM (SELECT entity_id, ref_year, ref_month, sum(paid_amount::DECIMAL(20,2)) AS pm
              FROM payment_batches GROUP BY entity_id, ref_year, ref_month)
        GROUP BY ref_year, ref_month)
)
"""


def reconciliation_entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.entity_profile(reconciliation_of(spark, data_dir))


RECONCILIATION_ENTITY_PROFILE_SQL = f"""
SELECT entity_id, count(*) AS months, {q.money_mean('withdrawal_pct')} AS avg_withdrawal_pct,
       {q.money_mean('gap')} AS avg_gap, count(*) FILTER (WHERE risk = 'high') AS high_months
FROM ({RECONCILIATION_INNER_SQL}) GROUP BY entity_id
"""


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the reconciliation, written as a JSON record."""
    summary = rec.reconciliation_summary(reconciliation_of(spark, data_dir))
    return Workspace(spark, data_dir).write_record(summary, RECONCILIATION_SUMMARY_RECORD)


RECONCILIATION_SUMMARY_SQL = f"""
SELECT count(*) AS entity_months, count(DISTINCT entity_id) AS entities,
       {q.money_sum('paid')} AS paid_total, {q.money_sum('withdrawn')} AS withdrawn_total,
       {q.r(q.money_mean('withdrawal_pct'), 2)} AS mean_withdrawal_pct,
       count(*) FILTER (WHERE risk = 'high') AS high,
       count(*) FILTER (WHERE risk = 'moderate') AS moderate,
       count(*) FILTER (WHERE risk = 'low') AS low,
       count(*) FILTER (WHERE NOT has_payment) AS no_payment,
       count(*) FILTER (WHERE NOT has_settlement) AS no_settlement
FROM ({RECONCILIATION_INNER_SQL})
HAVING count(*) > 0
"""


def outlet_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration of each entity-year's withdrawals across outlets."""
    return rec.outlet_concentration(distinct_settlements(spark, data_dir, "entity_id", "ref_year", "outlet_code", "amount"))


OUTLET_CONCENTRATION_SQL = f"""
SELECT entity_id, ref_year, outlets, t::DOUBLE AS withdrawn,
       CASE WHEN t > 0 THEN {q.r('top::DOUBLE / t::DOUBLE * 100.0::DOUBLE', 2)} END AS top_outlet_share_pct,
       CASE WHEN t > 0 THEN {q.r('hhi', 4)} END AS hhi
FROM (
  SELECT entity_id, ref_year, count(*) AS outlets, sum(w) AS t, max(w) AS top,
         sum((w::DOUBLE / tt::DOUBLE) * (w::DOUBLE / tt::DOUBLE)) AS hhi
  FROM (
    SELECT *, sum(w) OVER (PARTITION BY entity_id, ref_year) AS tt
    FROM (SELECT entity_id, ref_year, outlet_code,
                 coalesce(sum(amount::DECIMAL(20,2)), 0::DECIMAL(20,2)) AS w
          FROM {q.DISTINCT_SETTLEMENTS_SQL} GROUP BY entity_id, ref_year, outlet_code)
  )
  GROUP BY entity_id, ref_year
)
"""


def withdrawal_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1%, 3% and median withdrawal rate per year."""
    return rec.approx_quantiles(
        reconciliation_of(spark, data_dir), ["ref_year"], "withdrawal_pct",
        [0.01, 0.03, 0.5], ["q01", "q03", "q50"], accuracy=10_000, count_name="rows",
    )


def settlement_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90% and 99% settlement amounts per channel."""
    return rec.approx_quantiles(
        distinct_settlements(spark, data_dir), ["channel"], "amount",
        [0.5, 0.9, 0.99], ["q50", "q90", "q99"], accuracy=1_000, count_name="settlements",
    )
