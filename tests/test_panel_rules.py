"""Hand-checkable panel, monthly layer and the edge-case rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelspark.functions import parse_plain_decimal, r2
from panelspark.operators import monthly as monthly_ops
from panelspark.operators import panel as panel_ops
from panelspark.operators import reports
from panelspark.sources.schemas import INDICATOR_FEED

AMOUNT = "Valor total pago às famílias"
FAMILIES = "Famílias atendidas"
BENEFIT = "Benefício médio por família"
MAIN = "Family Income Grant"
TS = dt.datetime(2024, 1, 1)


def feed_rows(cells):
    """Feed lines from (entity, year, indicator, value[, line_id]) tuples."""
    rows = []
    for i, c in enumerate(cells):
        entity, year, indicator, value = c[:4]
        line_id = c[4] if len(c) > 4 else 1000 + i
        rows.append((line_id, entity, f"E{entity}", "XX", year, MAIN, indicator, value, TS))
    return rows


def hand_panel(spark):
    cells = []
    data = {7: [(2019, "1200", "10"), (2020, "1500", "12"), (2021, "1800", "15"), (2023, "3600", "30")],
            13: [(2019, "2400", "20"), (2020, "2400", "25"), (2021, "1200", "10"), (2023, "6000", "50")]}
    for e, years in data.items():
        for y, a, r in years:
            cells += [(e, y, AMOUNT, a), (e, y, FAMILIES, r)]
    return panel_ops.build_panel(spark.createDataFrame(feed_rows(cells), INDICATOR_FEED))


def test_growth_of_hand_panel(spark):
    got = {(r.entity_id, r.year): (r.amount_growth_pct, r.recipients_growth_pct)
           for r in hand_panel(spark).collect()}
    assert got[(7, 2019)] == (None, None)
    assert got[(7, 2020)] == (25.0, 20.0)
    assert got[(7, 2023)] == (100.0, 100.0)  # 2022 is missing: rows, not calendar years
    assert got[(13, 2021)] == (-50.0, -60.0)
    assert got[(13, 2023)] == (400.0, 400.0)


def test_monthly_layer_of_hand_panel(spark):
    monthly = monthly_ops.monthly_operations(hand_panel(spark))
    rows = {(r.entity_id, r.year, r.month): r for r in monthly.collect()}
    assert len(rows) == 48
    risks = [r.risk for r in rows.values()]
    assert risks.count("low") == 40 and risks.count("moderate") == 8
    r = rows[(7, 2023, 1)]
    assert (r.paid, r.month_recipients, r.withdrawal_factor, r.withdrawn, r.withdrawal_pct, r.gap, r.risk) == (
        288.0, 29.0, 0.92, 264.96, 92.0, 23.04, "moderate")
    r = rows[(7, 2023, 5)]
    assert (r.withdrawal_pct, r.risk) == (96.0, "low")
    r = rows[(7, 2023, 12)]
    assert (r.paid, r.month_recipients, r.withdrawal_factor) == (315.0, 32.0, 1.0)
    r = rows[(13, 2021, 12)]
    assert (r.paid, r.month_recipients, r.withdrawal_factor, r.gap) == (105.0, 10.0, 1.0, 0.0)
    assert sum(rows[(7, 2023, m)].paid for m in range(1, 13)) == pytest.approx(3606.0)
    profile = {r.entity_id: r.avg_withdrawal_pct for r in reports.withdrawal_profile(monthly).collect()}
    assert profile[7] == pytest.approx(97.0) and profile[13] == pytest.approx(99.75)


def test_round_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (1.015,), (2.675,)], "x double")
    assert [r[0] for r in df.select(r2("x")).collect()] == [0.12, 1.0, 1.01, 2.68]


def test_capped_factor_and_negative_ids(spark):
    df = spark.createDataFrame([(1.09,), (None,)], "rate double")
    got = [r[0] for r in df.select(monthly_ops.capped_factor(F.col("rate"))).collect()]
    assert got == [1.0, None]
    e = spark.createDataFrame([(-3, 1)], "entity_id long, month int")
    f = e.select(monthly_ops.capped_factor(monthly_ops.reference_rate(F.col("entity_id"), F.col("month"))))
    assert f.first()[0] == 0.96


def test_pivot_takes_the_lowest_line_or_the_latest(spark):
    # One cell with values null, 5, 3 in line order; a null entity; an
    # entity-year with only unparseable values.
    rows = feed_rows([(1, 2020, AMOUNT, None, 1), (1, 2020, AMOUNT, "5", 2), (1, 2020, AMOUNT, "3", 3),
                      (None, 2020, AMOUNT, "9", 4), (2, 2020, AMOUNT, "n/d", 5)])
    panel = panel_ops.build_panel(spark.createDataFrame(rows, INDICATOR_FEED)).collect()
    assert [(r.entity_id, r.amount) for r in panel] == [(1, 5.0)]


def test_growth_fills_forward_unless_asked_not_to(spark):
    df = spark.createDataFrame([(1, 2020, 100.0, 1.0), (1, 2021, None, 1.0), (1, 2022, 150.0, 1.0)],
                               "entity_id long, year int, amount double, recipients double")
    filled = [r.amount_growth_pct for r in panel_ops.add_growth(df).orderBy("year").collect()]
    assert filled == [None, 0.0, 50.0]
    strict = [r.amount_growth_pct for r in panel_ops.unfilled_growth(df).orderBy("year").collect()]
    assert strict == [None, None, None]


def test_zero_divisor_and_comma_decimal_give_null(spark):
    df = spark.createDataFrame([(1, 2020, 0.0, 1.0), (1, 2021, 10.0, 1.0)],
                               "entity_id long, year int, amount double, recipients double")
    assert [r.amount_growth_pct for r in panel_ops.add_growth(df).orderBy("year").collect()] == [None, None]
    vals = spark.createDataFrame([("1,5",), (" 2.5 ",), ("NaN",), ("",), ("-",), ("1e3",)], "v string")
    assert [r[0] for r in vals.select(parse_plain_decimal("v")).collect()] == [None, 2.5, None, None, None, 1000.0]


def test_zero_paid_is_low_risk_with_null_rate(spark):
    df = spark.createDataFrame([(0.0, 0.0), (100.0, 91.99)], "paid double, withdrawn double")
    rate = monthly_ops.withdrawal_rate(F.col("withdrawn"), F.col("paid"))
    got = df.select(rate.alias("r"), monthly_ops.risk_band(rate).alias("b")).collect()
    assert (got[0].r, got[0].b) == (None, "low")
    assert (got[1].r, got[1].b) == (91.99, "high")


def test_top_k_ties_go_to_the_lower_id_and_namesakes_stay_apart(spark):
    df = spark.createDataFrame(
        [(5, "A", 2023, 10.0, 1.0, 0.0), (3, "B", 2023, 10.0, 1.0, 0.0), (9, "C", 2023, None, 1.0, 0.0)],
        "entity_id long, entity_name string, year int, amount double, avg_benefit double, amount_growth_pct double",
    )
    top = reports.top_entities(df, k=2).collect()
    assert [(r.rank, r.entity_id) for r in top] == [(1, 3), (2, 5)]
    m = spark.createDataFrame([(1, "Same", 2023, 1, 5.0), (2, "Same", 2023, 1, 4.0)],
                              "entity_id long, entity_name string, year int, month int, gap double")
    assert reports.top_gaps(m).count() == 2


def test_all_null_year_totals_zero(spark):
    df = spark.createDataFrame([(2020, None), (2020, None)], "year int, amount double")
    assert reports.yearly_totals(df).first().total_amount == 0.0


def test_empty_panel_gives_no_summary(spark):
    empty = spark.createDataFrame([], panel_ops.build_panel(spark.createDataFrame([], INDICATOR_FEED)).schema)
    assert reports.panel_summary(empty, monthly_ops.monthly_operations(empty)).count() == 0


def test_normalize_schema_renames_and_try_casts(spark):
    df = spark.createDataFrame([("7", "2020", "1.5"), ("x", "2021", "bad")], "co string, ano string, valor string")
    out = panel_ops.normalize_schema(df, {"co": "entity_id", "ano": "year", "valor": "value"},
                                     {"entity_id": "bigint", "year": "int", "value": "double"})
    assert [tuple(r) for r in out.orderBy("year").collect()] == [(7, 2020, 1.5), (None, 2021, None)]


def test_entity_without_monthly_rows_keeps_zero_profile(spark):
    from panelspark.operators import segments as seg

    panel = spark.createDataFrame(
        [(1, "A", 2023, 10.0, 1.0, 1.0, 0.0, 0.0), (2, "B", 2023, 20.0, 2.0, 1.0, 0.0, 0.0)],
        "entity_id long, entity_name string, year int, amount double, recipients double, avg_benefit double, "
        "amount_growth_pct double, recipients_growth_pct double",
    )
    profile = spark.createDataFrame([(1, 97.0, 3.0)], "entity_id long, avg_withdrawal_pct double, avg_gap double")
    rows = {r.entity_id: r for r in seg.segment_inputs(panel, profile).collect()}
    assert (rows[2].avg_withdrawal_pct, rows[2].avg_gap) == (0.0, 0.0)
    assert rows[1].avg_withdrawal_pct == 97.0
