"""Values and order of the reports that read stored outputs, on rows worked
out by hand."""

from __future__ import annotations

import pytest

from panelspark.operators import forest, segments
from panelspark.operators.panel import latest_year_rows
from panelspark.plans import report_jobs


@pytest.fixture
def outputs(monkeypatch):
    """Stored outputs with the given tables."""
    tables = {}

    class Stored:
        read_table = staticmethod(lambda name, schema=None: tables[name])

    monkeypatch.setattr(report_jobs, "ensure_outputs", lambda spark, data_dir: Stored)
    return tables


def test_latest_year_leaves_out_entities_that_stopped_before(spark):
    panel = spark.createDataFrame([(1, 2021), (1, 2023), (2, 2021), (3, 2023)], "entity_id long, year int")
    assert sorted(map(tuple, latest_year_rows(panel).select("entity_id", "year").collect())) == [(1, 2023), (3, 2023)]


def test_absolute_error_is_rounded_and_has_no_sign(spark):
    rows = spark.createDataFrame([(10.0, 12.345), (12.5, 10.0), (3.0, None)], "target double, predicted double")
    assert [r[0] for r in rows.select(forest.absolute_error()).collect()] == [2.35, 2.5, None]


def test_cluster_profile_is_the_rounded_mean(spark):
    rows = spark.createDataFrame([(0, 1.0, 10.0), (0, 2.0, 20.01), (1, 5.555, 0.0)], "cluster int, amount double, gap double")
    got = {r.cluster: (r.amount, r.gap) for r in segments.cluster_profile(rows, ["amount", "gap"]).collect()}
    assert got == {0: (1.5, 15.0), 1: (5.56, 0.0)}  # ties to even


def test_forecast_errors_come_largest_first(spark, outputs):
    errors = {1: 5.0, 2: 9.0, 3: 9.0, 4: None, 5: 7.5}
    outputs["predictions"] = spark.createDataFrame([(i, f"n{i}", 1.0, 1.0, e) for i, e in errors.items()], "entity_id long, entity_name string, target double, predicted double, absolute_error double")
    assert [r.entity_id for r in report_jobs.top_forecast_errors(spark, "unused", k=4).collect()] == [2, 3, 5, 1]


def test_anomalies_and_leaders_of_the_latest_year_in_order(spark, outputs):
    flagged = [(1, 2023, 4, 10.0, 90.0, -0.2), (1, 2023, 2, 30.0, 80.0, -0.3), (2, 2023, 1, 50.0, 70.0, -0.3), (3, 2023, 7, 20.0, 60.0, -0.1), (3, 2023, 8, 20.0, 70.0, -0.1), (4, 2021, 1, 99.0, 1.0, -0.9)]
    rows = [(i, f"n{i}", year, month, 100.0, 100.0 - gap, gap, pct, "high", score) for i, year, month, gap, pct, score in flagged]
    outputs["anomalies"] = spark.createDataFrame(rows, "entity_id long, entity_name string, year int, month int, paid double, withdrawn double, gap double, withdrawal_pct double, risk string, anomaly_score double")
    outputs["panel"] = spark.createDataFrame([(1, 2023), (4, 2021)], "entity_id long, year int")
    assert [(r.entity_id, r.month) for r in report_jobs.anomalies_of_year(spark, "unused").collect()] == [(1, 2), (2, 1), (1, 4), (3, 7), (3, 8)]
    leaders = report_jobs.anomaly_leaderboard(spark, "unused", k=3).collect()
    assert [tuple(r) for r in leaders] == [(1, "n1", 2, 20.0, 85.0), (3, "n3", 2, 20.0, 65.0), (2, "n2", 1, 50.0, 70.0)]
    assert [r.entity_id for r in report_jobs.anomalies_of_year(spark, "unused", 2021).collect()] == [4]
