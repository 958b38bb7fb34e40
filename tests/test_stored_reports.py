"""The panel from a CSV file, and reports that read stored outputs."""

from __future__ import annotations

from panelspark.operators.panel import MAIN_CATEGORY, PANEL_INDICATORS, PUBLISHED_COLUMNS
from panelspark.plans import panel_jobs, pipeline, report_jobs
from panelspark.sources.storage import Workspace
from tests.conftest import data_dir

AMOUNT = next(name for name, column in PANEL_INDICATORS.items() if column == "amount")


def test_panel_from_csv(spark, tmp_path):
    # Made-up lines: a name with quotes, comma and line break, a later
    # correction that does not count, and a code that is no number.
    def line(code, name, year, value):
        return f'{code},{name},{year},"{MAIN_CATEGORY}","{AMOUNT}",{value}\n'

    name = '" São ""A"",\nB "'
    text = line(7, name, 2019, "n/d") + line(7, name, 2019, "100.0") + line(7, "Later", 2019, "5.0")
    text += line(7, '""', 2020, "150.0") + line("7.5", "Half", 2020, "1.0") + line(8, "", 2020, "")
    (tmp_path / "feed.csv").write_text(",".join(PUBLISHED_COLUMNS) + "\n" + text, encoding="utf-8", newline="")
    panel = panel_jobs.panel_from_csv(Workspace(spark, "csv", str(tmp_path / "out")), str(tmp_path / "feed.csv"))
    found = [(r.entity_id, r.entity_name, r.year, r.amount, r.amount_growth_pct) for r in panel.orderBy("year").collect()]
    assert found == [(7, ' São "A",\nB ', 2019, 100.0, None), (7, None, 2020, 150.0, 50.0)]


def test_reports_read_the_stored_run(spark, monkeypatch):
    folder = data_dir("sf0.001")
    first = report_jobs.stored_outputs(spark, folder).first()
    assert first.records == 4 and first.panel_rows > 0

    def no_run(*_):
        raise AssertionError("a model was fitted again")

    monkeypatch.setattr(pipeline, "run_pipeline", no_run)
    assert report_jobs.stored_outputs(spark, folder).first() == first
    assert report_jobs.anomaly_metrics(spark, folder).first().anomaly_rows == first.anomaly_rows
    assert report_jobs.regression_metrics(spark, folder).first().rows_tested == first.prediction_rows
    assert sum(r.entities for r in report_jobs.cluster_sizes(spark, folder).collect()) == first.segment_rows
    assert report_jobs.cluster_profile_report(spark, folder).count() >= 3
    assert report_jobs.top_forecast_errors(spark, folder).count() <= 15
    flagged = report_jobs.anomalies_of_year(spark, folder).count()
    assert sum(r.occurrences for r in report_jobs.anomaly_leaderboard(spark, folder, k=10**6).collect()) == flagged
