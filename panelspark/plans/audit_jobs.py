"""Jobs that help auditors: whom to compare an entity with, where a payment
went and when withdrawals changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import exact_mean
from panelspark.operators import reconciliation as rec
from panelspark.operators.allocation import allocate_settlements
from panelspark.operators.features import fill_zero, standardize
from panelspark.operators.levels import rate_levels
from panelspark.operators.outlet_counts import outlet_summaries, outlets_in_spans
from panelspark.operators.panel import latest_year_rows
from panelspark.operators.peers import nearest_peers
from panelspark.operators.similar_names import names_by_state
from panelspark.operators.similar_names import similar_names as pairs_of_names
from panelspark.plans import sqlparts as q
from panelspark.plans.panel_jobs import panel_of
from panelspark.plans.reconciliation_jobs import RECONCILIATION_ENTITY_PROFILE_SQL, reconciliation_of
from panelspark.sources.storage import Workspace
from panelspark.sources.tables import read_feed, read_payments, read_settlements

PEER_MEASURES = ["amount", "recipients", "avg_benefit"]


def peer_comparison(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each entity of the latest year beside the ``k`` most like it in amount,
    families and benefit: growth and real withdrawal rate of both."""
    workspace = Workspace(spark, data_dir)
    latest = latest_year_rows(workspace.write_table(panel_of(spark, data_dir), "peer_panel"))
    z = [f"z_{c}" for c in PEER_MEASURES]
    points = standardize(fill_zero(latest, PEER_MEASURES), PEER_MEASURES).withColumnRenamed("entity_id", "id")
    peers = nearest_peers(points, z, workspace.write_table, k)
    rates = rec.entity_profile(reconciliation_of(spark, data_dir)).select("entity_id", "avg_withdrawal_pct")
    known = latest.select("entity_id", "entity_name", "amount_growth_pct").join(rates, "entity_id", "left")
    entities = workspace.write_table(known, "peer_entities")
    of_peers = entities.select(F.col("entity_id").alias("peer_id"), "amount_growth_pct", "avg_withdrawal_pct")
    averages = (
        peers.select("id", F.explode("peers").alias("peer_id"))
        .join(of_peers, "peer_id")
        .groupBy("id")
        .agg(exact_mean("amount_growth_pct").alias("peer_growth_pct"), F.avg("avg_withdrawal_pct").alias("peer_withdrawal_pct"))
    )
    found = peers.join(averages, "id", "left").withColumnRenamed("id", "entity_id")
    empty = F.array().cast("array<bigint>")
    return entities.join(found, "entity_id", "left").select(
        "entity_id", "entity_name", F.coalesce("peers", empty).alias("peers"), "amount_growth_pct", "peer_growth_pct", "avg_withdrawal_pct", "peer_withdrawal_pct"
    )


def _z(c: str) -> str:
    x = f"coalesce({c}, 0)"
    return f"coalesce(({x} - avg({x}) OVER ()) / nullif(stddev_pop({x}) OVER (), 0), 0)"


PEER_COMPARISON_SQL = f"""
WITH latest AS (
  SELECT * FROM {q.MAIN_PANEL_SQL} WHERE year = (SELECT max(year) FROM {q.MAIN_PANEL_SQL})
), points AS (
  SELECT l.*, r.avg_withdrawal_pct, {', '.join(f'{_z(c)} AS z_{c}' for c in PEER_MEASURES)}
  FROM latest l LEFT JOIN ({RECONCILIATION_ENTITY_PROFILE_SQL}) r USING (entity_id)
), pairs AS (
  SELECT a.entity_id, b.entity_id AS peer_id, b.amount_growth_pct, b.avg_withdrawal_pct,
         row_number() OVER (PARTITION BY a.entity_id ORDER BY
           round(sqrt({' + '.join(f'(a.z_{c} - b.z_{c}) * (a.z_{c} - b.z_{c})' for c in PEER_MEASURES)}), 9), b.entity_id) AS rank
  FROM points a JOIN points b ON a.entity_id <> b.entity_id
), found AS (
  SELECT entity_id, list(peer_id ORDER BY rank) AS peers, {q.money_mean('amount_growth_pct')} AS peer_growth_pct,
         avg(avg_withdrawal_pct) AS peer_withdrawal_pct
  FROM pairs WHERE rank <= 5 GROUP BY entity_id
)
SELECT entity_id, entity_name, coalesce(peers, []) AS peers, amount_growth_pct, peer_growth_pct, avg_withdrawal_pct, peer_withdrawal_pct
FROM points LEFT JOIN found USING (entity_id)
"""


def settlement_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every withdrawal with the payment batches that it used up."""
    return allocate_settlements(read_payments(spark, data_dir), read_settlements(spark, data_dir))


def _line_sql(table: str, key: str, at: str, amount: str) -> str:
    """The stretch that each row takes up in the line of its entity-month."""
    cents = f"({amount}::DECIMAL(20,2) * 100)::BIGINT"
    return f"""
    (SELECT entity_id, ref_year, ref_month, {key}, upto - cents AS low, least(upto, total) AS high
     FROM (
       SELECT *, sum(greatest(cents, 0)) OVER (PARTITION BY entity_id, ref_year, ref_month ORDER BY {at}, {key}) AS upto,
              sum(cents) OVER (PARTITION BY entity_id, ref_year, ref_month) AS total
       FROM (SELECT DISTINCT entity_id, ref_year, ref_month, {key}, {at}, {cents} AS cents FROM {table} WHERE {amount} <> 0)
     ) WHERE cents > 0 AND upto - cents < total)
    """


# Overlaps by comparing all stretches, and what they leave of either line.
SETTLEMENT_ALLOCATION_SQL = f"""
WITH b AS {_line_sql('payment_batches', 'payment_id', 'paid_at', 'paid_amount')},
s AS {_line_sql('withdrawal_settlements', 'settlement_id', 'settled_at', 'amount')},
common AS (
  SELECT entity_id, ref_year, ref_month, payment_id, settlement_id, least(b.high, s.high) - greatest(b.low, s.low) AS cents
  FROM b JOIN s USING (entity_id, ref_year, ref_month) WHERE b.low < s.high AND s.low < b.high
), pieces AS (
  SELECT * FROM common
  UNION ALL
  SELECT entity_id, ref_year, ref_month, payment_id, NULL, any_value(high - low) - coalesce(sum(cents), 0)
  FROM b LEFT JOIN common USING (entity_id, ref_year, ref_month, payment_id) GROUP BY ALL
  UNION ALL
  SELECT entity_id, ref_year, ref_month, NULL, settlement_id, any_value(high - low) - coalesce(sum(cents), 0)
  FROM s LEFT JOIN common USING (entity_id, ref_year, ref_month, settlement_id) GROUP BY ALL
)
SELECT entity_id, ref_year, ref_month, payment_id, settlement_id, cents::DOUBLE / 100.0::DOUBLE AS allocated
FROM pieces WHERE cents > 0
"""


def rate_change_points(spark: SparkSession, data_dir: str, penalty: float = 20.0) -> DataFrame:
    """The months in which an entity's real withdrawal rate moved to a new
    lasting level."""
    return rate_levels(reconciliation_of(spark, data_dir), penalty)


def similar_names(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Names of one state that differ by a typing error or two, and may be one
    entity under two spellings or codes."""
    names = Workspace(spark, data_dir).write_table(names_by_state(read_feed(spark, data_dir)), "names_by_state")
    return pairs_of_names(names, max_distance)


def distinct_outlets_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different outlets served withdrawals in any span of months,
    from the stored summaries of the months."""
    summaries = Workspace(spark, data_dir).write_table(outlet_summaries(read_settlements(spark, data_dir)), "outlet_summaries")
    return outlets_in_spans(summaries)
