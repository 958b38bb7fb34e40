"""Rules worked out by hand: ties in quantiles, numbers with a line break,
channels without amounts, outlets, arrival lags and yearly leaders. All rows
are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelspark.functions.numeric import parse_plain_decimal
from panelspark.operators import anomalies, reconciliation
from panelspark.operators.quantiles import exact_quantile
from panelspark.sources.storage import Workspace


def test_quantile_between_two_heavily_tied_values(spark):
    df = spark.createDataFrame([(float(i % 2),) for i in range(100)], "v double")
    assert exact_quantile(df, "v", 0.5, max_collect=20) == 0.5
    assert exact_quantile(df, "v", 0.03, max_collect=20) == 0.0


def test_number_before_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12\n",), (" 12 ",), ("1e2",)], "v string")
    assert [r[0] for r in df.select(parse_plain_decimal("v")).collect()] == [None, 12.0, 100.0]


def test_channel_without_amounts_has_a_sum_of_zero(spark):
    rows = [(1, 7, 2023, "atm", None), (2, 7, 2023, "agency", 50.0), (3, 8, 2023, "atm", None)]
    df = spark.createDataFrame(rows, "settlement_id long, entity_id long, ref_year int, channel string, amount double")
    got = {(r.entity_id, r.channel): (r.withdrawn, r.share_pct) for r in reconciliation.channel_mix(df).collect()}
    assert got == {(7, "atm"): (0.0, 0.0), (7, "agency"): (50.0, 100.0), (8, "atm"): (0.0, None)}


def test_outlet_shares(spark):
    rows = [(1, 7, 2023, "a", 30.0), (2, 7, 2023, "b", 10.0)]
    df = spark.createDataFrame(rows, "settlement_id long, entity_id long, ref_year int, outlet_code string, amount double")
    row = reconciliation.outlet_concentration(df).first()
    assert (row.outlets, row.withdrawn, row.top_outlet_share_pct, row.hhi) == (2, 40.0, 75.0, 0.625)


def test_rate_grows_with_arrivals(spark):
    settled = spark.createDataFrame(
        [(1, 2023, 1, 30.0, dt.datetime(2023, 1, 9)), (2, 2023, 1, 50.0, dt.datetime(2023, 3, 9)), (3, 2023, 2, None, dt.datetime(2023, 2, 9))],
        "settlement_id long, ref_year int, ref_month int, amount double, received_at timestamp",
    )
    paid = spark.createDataFrame([(2023, 1, 160.0)], "ref_year int, ref_month int, paid_amount double")
    got = sorted(map(tuple, reconciliation.rate_maturity(settled, paid).collect()))
    assert got == [(2023, 1, 0, 30.0, 30.0, 18.75), (2023, 1, 2, 50.0, 80.0, 50.0), (2023, 2, 0, 0.0, 0.0, None)]


def test_yearly_leaders(spark):
    rows = [(2023, 1, 5.0, 90.0), (2023, 1, 7.0, None), (2023, 2, 9.0, 80.0), (2023, 3, 9.0, 70.0), (2022, 3, 1.0, 60.0)]
    df = spark.createDataFrame(rows, "ref_year int, entity_id long, gap double, withdrawal_pct double")
    got = {(r.ref_year, r["rank"]): (r.entity_id, r.occurrences, r.avg_gap, r.avg_withdrawal_pct) for r in anomalies.yearly_leaderboard(df, 2).collect()}
    assert got == {(2023, 1): (1, 2, 6.0, 90.0), (2023, 2): (2, 1, 9.0, 80.0), (2022, 1): (3, 1, 1.0, 60.0)}


def test_only_a_missing_run_counts_as_no_run(spark, tmp_path):
    workspace = Workspace(spark, "data", root=str(tmp_path))
    assert workspace.latest_run() is None
    marker = tmp_path / "runs" / "committed" / "run"
    marker.mkdir(parents=True)
    (marker / "part.json.gz").write_bytes(b"made up: not a compressed file")
    with pytest.raises(Exception):
        workspace.latest_run()


def test_settlement_copies_count_once(spark):
    df = spark.createDataFrame([(1, 5.0, "x"), (1, 5.0, "x"), (2, 5.0, "x")], "settlement_id long, amount double, remark string")
    assert reconciliation.dedupe_settlements(df, "amount").agg(F.sum("amount")).first()[0] == 10.0
