"""Jobs that build and report on the entity-by-year panel and its monthly
layer, from the raw indicator feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import monthly as monthly_ops
from panelspark.operators import panel as panel_ops
from panelspark.operators import reports
from panelspark.operators.common import bounded_values
from panelspark.plans import sqlparts as q
from panelspark.sources.storage import Workspace
from panelspark.sources.tables import csv_scan, read_catalog, read_feed

PANEL_TABLE = "panel"
CATEGORY_PANEL_TABLE = "category_panel"
MONTHLY_TABLE = "monthly"
TIMESERIES_TABLE = "timeseries"
SUMMARY_RECORD = "summary"

# Default cut-off of the as-of panel: what was known at the start of 2021 (UTC).
DEFAULT_AS_OF = "2021-01-01T00:00:00Z"


def panel_of(spark: SparkSession, data_dir: str, keep_state: bool = False) -> DataFrame:
    """The main programme's panel, as a lazy plan over the raw feed."""
    return panel_ops.build_panel(read_feed(spark, data_dir), keep_state=keep_state)


def monthly_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly layer, as a lazy plan over the raw feed."""
    return monthly_ops.monthly_operations(panel_of(spark, data_dir))


def annual_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity-by-year panel of the main programme with growth rates,
    written as the panel table (replacing the previous one)."""
    return Workspace(spark, data_dir).write_table(panel_of(spark, data_dir), PANEL_TABLE)


ANNUAL_PANEL_SQL = f"SELECT * FROM {q.MAIN_PANEL_SQL}"


def panel_from_csv(workspace: Workspace, path: str) -> DataFrame:
    """The same panel from the published CSV file or files at ``path``,
    written as the panel table of ``workspace``."""
    schema = ", ".join(f"{name} string" for name in panel_ops.PUBLISHED_COLUMNS)
    lines = panel_ops.published_feed(csv_scan(workspace.spark, path, schema))
    return workspace.write_table(panel_ops.build_panel(lines), PANEL_TABLE)


def panel_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The panel as known at ``as_of``: lines published by then, latest
    correction of each cell."""
    return panel_ops.build_panel_as_of(read_feed(spark, data_dir), as_of)


PANEL_AS_OF_SQL = "SELECT * FROM " + q.panel_sql(
    extra_filter="published_at <= TIMESTAMPTZ '2021-01-01 00:00:00+00'", pick="latest"
)


def category_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel of every catalogue programme at once, written partitioned by
    category. The catalogue's categories are a short fixed list, read once
    and pushed into the feed scan as a literal filter."""
    categories = bounded_values(read_catalog(spark, data_dir), "category", max_values=10_000)
    panel = panel_ops.build_category_panel(read_feed(spark, data_dir), categories)
    return Workspace(spark, data_dir).write_table(panel, CATEGORY_PANEL_TABLE, ["category"])


CATEGORY_PANEL_SQL = "SELECT * FROM " + q.panel_sql(
    category_filter="category IN (SELECT category FROM indicator_catalog)", with_category=True
)


def entity_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of years of each entity and the published years missing in it."""
    panel = panel_of(spark, data_dir)
    years = bounded_values(panel, "year", max_values=10_000)
    return panel_ops.year_gaps(panel, years)


ENTITY_YEAR_GAPS_SQL = f"""
WITH p AS (SELECT entity_id, year FROM {q.MAIN_PANEL_SQL}),
     y AS (SELECT DISTINCT year FROM p),
     s AS (SELECT entity_id, min(year) AS first_year, max(year) AS last_year,
                  count(*) AS years_present FROM p GROUP BY entity_id)
SELECT s.entity_id, s.first_year, s.last_year, s.years_present,
       coalesce((SELECT list_sort(list(y.year)) FROM y
                 WHERE y.year BETWEEN s.first_year AND s.last_year
                   AND NOT EXISTS (SELECT 1 FROM p WHERE p.entity_id = s.entity_id
                                   AND p.year = y.year)), []::INTEGER[]) AS missing_years
FROM s
"""


def growth_rates_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year growth without carrying values over nulls."""
    return panel_ops.unfilled_growth(panel_of(spark, data_dir))


GROWTH_RATES_UNFILLED_SQL = f"""
SELECT entity_id, year,
       {q.growth_sql('amount', 'entity_id', filled=False)} AS amount_growth_pct,
       {q.growth_sql('recipients', 'entity_id', filled=False)} AS recipients_growth_pct
FROM {q.MAIN_PANEL_SQL}
"""


def state_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities, total amount and families per state and year."""
    return panel_ops.state_year_totals(panel_of(spark, data_dir, keep_state=True))


STATE_YEAR_TOTALS_SQL = f"""
SELECT state, year, count(*) AS entities,
       {q.money_sum('amount')} AS total_amount, {q.money_sum('recipients')} AS total_recipients
FROM {q.panel_sql(with_state=True)}
GROUP BY state, year
"""


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per year over the whole panel history."""
    return reports.yearly_totals(panel_of(spark, data_dir))


YEARLY_TOTALS_SQL = f"""
SELECT year, {q.money_sum('amount')} AS total_amount FROM {q.MAIN_PANEL_SQL} GROUP BY year
"""


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years a report can choose, the latest marked as the default."""
    return reports.available_years(panel_of(spark, data_dir))


AVAILABLE_YEARS_SQL = f"""
SELECT year, year = max(year) OVER () AS is_default
FROM (SELECT DISTINCT year FROM {q.MAIN_PANEL_SQL} WHERE year IS NOT NULL)
"""


def top_entities_year(
    spark: SparkSession, data_dir: str, year: int | None = None, k: int = 15
) -> DataFrame:
    """The k entities with the largest amount in a year (default: latest)."""
    panel = panel_of(spark, data_dir)
    return reports.top_entities(reports.of_year(panel, panel, year), k)


TOP_ENTITIES_YEAR_SQL = f"""
WITH p AS (SELECT * FROM {q.MAIN_PANEL_SQL})
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY amount DESC NULLS LAST, entity_id))::INTEGER AS rank,
         entity_id, entity_name, amount, avg_benefit, amount_growth_pct
  FROM p WHERE year = (SELECT max(year) FROM p)
) WHERE rank <= 15
"""


def monthly_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly layer, written as the monthly table."""
    return Workspace(spark, data_dir).write_table(monthly_of(spark, data_dir), MONTHLY_TABLE)


MONTHLY_OPERATIONS_SQL = f"SELECT {q.MONTHLY_COLUMNS_SQL} FROM {q.monthly_sql()}"


def municipal_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrow monthly paid-versus-withdrawn series, written as a table."""
    series = monthly_ops.timeseries_projection(monthly_of(spark, data_dir))
    return Workspace(spark, data_dir).write_table(series, TIMESERIES_TABLE)


MUNICIPAL_TIMESERIES_SQL = f"""
SELECT entity_id, entity_name, year, month, paid, withdrawn, gap, withdrawal_pct, risk
FROM {q.monthly_sql()}
"""


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the panel and the monthly layer, written as a
    JSON record."""
    panel = panel_of(spark, data_dir)
    summary = reports.panel_summary(panel, monthly_ops.monthly_operations(panel))
    return Workspace(spark, data_dir).write_record(summary, SUMMARY_RECORD)


PANEL_SUMMARY_SQL = f"""
WITH p AS (SELECT * FROM {q.MAIN_PANEL_SQL}),
     m AS (SELECT * FROM {q.monthly_sql(q.MAIN_PANEL_SQL)}),
     top AS (SELECT entity_name, amount FROM p WHERE year = (SELECT max(year) FROM p)
             ORDER BY amount DESC NULLS LAST, entity_id LIMIT 1)
SELECT (SELECT count(DISTINCT year) FROM p) AS anos_cobertos,
       (SELECT count(DISTINCT entity_id) FROM p) AS municipios_cobertos,
       (SELECT max(year) FROM p) AS ano_mais_recente,
       (SELECT entity_name FROM top) AS maior_municipio_ano_recente,
       (SELECT amount FROM top) AS maior_repasse_ano_recente,
       (SELECT count(*) FROM m) AS linhas_operacionais,
       (SELECT {q.r(q.money_mean('withdrawal_pct'), 2)} FROM m) AS taxa_media_saque_pct
WHERE (SELECT count(*) FROM p) > 0
"""


def monthly_totals(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Paid and withdrawn per month of a year (default: the latest)."""
    panel = panel_of(spark, data_dir)
    monthly = monthly_ops.monthly_operations(panel)
    return reports.monthly_totals(reports.of_year(monthly, panel, year))


_LATEST_MONTHLY = f"""
WITH p AS (SELECT * FROM {q.MAIN_PANEL_SQL}),
     m AS (SELECT * FROM {q.monthly_sql(q.MAIN_PANEL_SQL)}
           WHERE year = (SELECT max(year) FROM {q.MAIN_PANEL_SQL}))
"""

MONTHLY_TOTALS_SQL = _LATEST_MONTHLY + f"""
SELECT month, {q.money_sum('paid')} AS paid, {q.money_sum('withdrawn')} AS withdrawn
FROM m GROUP BY month
"""


def risk_distribution(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Entity-months per risk band in a year (default: the latest)."""
    panel = panel_of(spark, data_dir)
    monthly = monthly_ops.monthly_operations(panel)
    return reports.risk_distribution(reports.of_year(monthly, panel, year))


RISK_DISTRIBUTION_SQL = _LATEST_MONTHLY + """
SELECT risk, count(*) AS entity_months FROM m GROUP BY risk
"""


def top_gaps_year(
    spark: SparkSession, data_dir: str, year: int | None = None, k: int = 15
) -> DataFrame:
    """The k entities with the largest summed gap in a year."""
    panel = panel_of(spark, data_dir)
    monthly = monthly_ops.monthly_operations(panel)
    return reports.top_gaps(reports.of_year(monthly, panel, year), k)


TOP_GAPS_YEAR_SQL = _LATEST_MONTHLY + f"""
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY total_gap DESC, entity_id, entity_name))::INTEGER AS rank,
         entity_id, entity_name, total_gap
  FROM (SELECT entity_id, entity_name, {q.money_sum('gap')} AS total_gap
        FROM m GROUP BY entity_id, entity_name)
) WHERE rank <= 15
"""


def entity_withdrawal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's mean withdrawal rate and gap over all monthly rows."""
    return reports.withdrawal_profile(monthly_of(spark, data_dir))


ENTITY_WITHDRAWAL_PROFILE_SQL = f"""
SELECT entity_id, {q.money_mean('withdrawal_pct')} AS avg_withdrawal_pct,
       {q.money_mean('gap')} AS avg_gap, count(*) AS months
FROM {q.monthly_sql()} GROUP BY entity_id
"""
