"""Shared pieces of the reference SQL texts (DuckDB dialect).

Rounding is ``round_even(x * 10^d, 0) / 10^d`` (ties to even on the scaled
double), money sums go through DECIMAL, and decimal literals are cast to
DOUBLE, so the SQL and the Spark jobs compute bit-identical doubles.
"""

# A raw text value as a number: trimmed, plain decimal with '.', else NULL.
NUMBER_SQL = (
    "CASE WHEN regexp_full_match(trim(value), "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim(value) AS DOUBLE) END"
)

# Distinct lines of the feed (copies share line_id and are identical).
DISTINCT_FEED_SQL = "(SELECT DISTINCT * FROM indicator_feed)"

DISTINCT_SETTLEMENTS_SQL = "(SELECT DISTINCT * FROM withdrawal_settlements)"


def r(expr: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(({expr}) * {scale}.0::DOUBLE, 0) / {scale}.0::DOUBLE)"


def money_sum(expr: str, zero: bool = True) -> str:
    s = f"sum(({expr})::DECIMAL(20,2))"
    if zero:
        s = f"coalesce({s}, 0::DECIMAL(20,2))"
    return f"({s})::DOUBLE"


def money_mean(expr: str) -> str:
    return f"(sum(({expr})::DECIMAL(20,2))::DOUBLE / nullif(count({expr}), 0))"


def classified_lines_sql() -> str:
    """Distinct feed lines with their parsed number and rejection reason."""
    return f"""
    (SELECT f.*, {NUMBER_SQL} AS number,
        CASE WHEN f.entity_id IS NULL THEN 'missing_entity'
             WHEN f.year IS NULL THEN 'missing_year'
             WHEN ({NUMBER_SQL}) IS NULL THEN 'bad_value'
             WHEN NOT EXISTS (SELECT 1 FROM indicator_catalog c
                              WHERE c.category = f.category AND c.indicator = f.indicator)
                  THEN 'unknown_indicator'
        END AS reason
     FROM {DISTINCT_FEED_SQL} f)
    """


def good_lines_sql() -> str:
    return f"""
    (SELECT line_id, entity_id, entity_name, state, year, category, indicator,
            number AS value, published_at
     FROM {classified_lines_sql()} WHERE reason IS NULL)
    """


PANEL_INDICATOR_CASE = (
    "CASE indicator WHEN 'Valor total pago às famílias' THEN 'amount' "
    "WHEN 'Famílias atendidas' THEN 'recipients' "
    "WHEN 'Benefício médio por família' THEN 'avg_benefit' END"
)


def measure_lines_sql(category_filter: str, extra_filter: str = "TRUE") -> str:
    return f"""
    (SELECT * FROM (
        SELECT line_id, entity_id, entity_name, state, year, category, published_at,
               {PANEL_INDICATOR_CASE} AS measure, {NUMBER_SQL} AS number
        FROM indicator_feed
        WHERE entity_id IS NOT NULL AND year IS NOT NULL AND ({category_filter})
          AND ({extra_filter})
     ) WHERE measure IS NOT NULL AND number IS NOT NULL)
    """


def _first_line_measure(name: str) -> str:
    return f"arg_min(number, line_id) FILTER (WHERE measure = '{name}')"


def _latest_measure(name: str) -> str:
    return f"arg_max(number, (published_at, line_id)) FILTER (WHERE measure = '{name}')"


def pivot_sql(lines: str, keys: str, pick: str = "first_line") -> str:
    m = _first_line_measure if pick == "first_line" else _latest_measure
    return f"""
    (SELECT {keys},
            first(entity_name ORDER BY line_id) AS entity_name,
            first(state ORDER BY line_id) AS state,
            {m('amount')} AS amount, {m('recipients')} AS recipients,
            {m('avg_benefit')} AS avg_benefit
     FROM {lines} GROUP BY {keys})
    """


def growth_sql(measure: str, partition: str, filled: bool = True) -> str:
    if filled:
        prev = (
            f"last_value({measure} IGNORE NULLS) OVER (PARTITION BY {partition} ORDER BY year "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        cur = f"coalesce({measure}, {prev})"
    else:
        prev = f"lag({measure}) OVER (PARTITION BY {partition} ORDER BY year)"
        cur = measure
    ratio = f"(CASE WHEN {prev} = 0 THEN NULL ELSE {cur} / {prev} END)"
    return r(f"({ratio} - 1.0::DOUBLE) * 100.0::DOUBLE", 2)


def panel_sql(category_filter: str = "category = 'Family Income Grant'",
              extra_filter: str = "TRUE", pick: str = "first_line",
              with_category: bool = False, with_state: bool = False) -> str:
    keys = "category, entity_id, year" if with_category else "entity_id, year"
    part = "entity_id, category" if with_category else "entity_id"
    cells = pivot_sql(measure_lines_sql(category_filter, extra_filter), keys, pick)
    cat = "category, " if with_category else ""
    state = ", state" if with_state else ""
    return f"""
    (SELECT {cat}entity_id, entity_name, year, amount, recipients, avg_benefit,
            {growth_sql('amount', part)} AS amount_growth_pct,
            {growth_sql('recipients', part)} AS recipients_growth_pct{state}
     FROM {cells})
    """


MAIN_PANEL_SQL = panel_sql()


def monthly_sql(panel: str = MAIN_PANEL_SQL) -> str:
    weight = (
        "CASE WHEN month IN (1, 2) THEN 0.96::DOUBLE WHEN month IN (11, 12) "
        "THEN 1.05::DOUBLE ELSE 1.0::DOUBLE END"
    )
    factor = r(
        "0.91::DOUBLE + month::DOUBLE / 100.0::DOUBLE + "
        "(((entity_id % 7) + 7) % 7)::DOUBLE / 100.0::DOUBLE",
        4,
    )
    pct = r("CASE WHEN paid = 0 THEN NULL ELSE withdrawn / paid END * 100.0::DOUBLE", 2)
    return f"""
    (SELECT *, CASE WHEN withdrawal_pct < 92.0 THEN 'high'
                    WHEN withdrawal_pct < 96.0 THEN 'moderate' ELSE 'low' END AS risk
     FROM (
       SELECT *, {pct} AS withdrawal_pct, {r('paid - withdrawn', 2)} AS gap
       FROM (
         SELECT *, {r('paid * withdrawal_factor', 2)} AS withdrawn
         FROM (
           SELECT *, {r('amount / 12.0::DOUBLE * season_weight', 2)} AS paid,
                     {r('recipients * season_weight', 0)} AS month_recipients,
                     CASE WHEN f > 1.0 THEN 1.0::DOUBLE ELSE f END AS withdrawal_factor
           FROM (
             SELECT *, {weight} AS season_weight, {factor} AS f
             FROM (SELECT p.*, m.month::INTEGER AS month
                   FROM {panel} p, range(1, 13) m(month)
                   WHERE p.year >= 2021)
           )
         )
       )
     ))
    """


MONTHLY_COLUMNS_SQL = (
    "entity_id, entity_name, year, amount, recipients, avg_benefit, amount_growth_pct, "
    "recipients_growth_pct, month, season_weight, paid, month_recipients, withdrawal_factor, "
    "withdrawn, withdrawal_pct, gap, risk"
)
