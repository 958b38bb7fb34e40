"""The full batch run and the report bundle that reads its outputs.

The full run reads the feed once, writes the panel and builds everything
else from the written panel: monthly layer, time series, summary, forecast
backtest, segmentation and anomalies. All six tables and four records of a
run go to a fresh run folder and become visible together when the run's
marker is written, so a run stopped half-way never mixes with the previous
one, and reports always read one complete run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import exact_sum
from panelspark.operators import anomalies as anom
from panelspark.operators import features as feat
from panelspark.operators import forest
from panelspark.operators import monthly as monthly_ops
from panelspark.operators import panel as panel_ops
from panelspark.operators import reports
from panelspark.operators import segments as seg
from panelspark.operators.features import with_scalar
from panelspark.plans.model_jobs import SEGMENT_COLUMNS, backtest_predictions
from panelspark.sources.storage import Run, Workspace, is_missing_path
from panelspark.sources.tables import read_feed

TABLES = ["panel", "monthly", "timeseries", "predictions", "segments", "anomalies"]
RECORDS = ["summary", "regression_metrics", "clustering_metrics", "anomaly_metrics"]


def run_pipeline(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> Run:
    """Build and write all outputs as one new run; return the committed run."""
    ws = workspace or Workspace(spark, data_dir)
    run = ws.new_run()
    panel = run.write_table(panel_ops.build_panel(read_feed(spark, data_dir)), "panel")
    monthly = run.write_table(monthly_ops.monthly_operations(panel), "monthly")
    run.write_table(monthly_ops.timeseries_projection(monthly), "timeseries")

    predictions = run.write_table(backtest_predictions(panel), "predictions")
    regression = run.write_record(forest.regression_metrics(predictions), "regression_metrics")

    s = seg.choose_k(seg.segment_inputs(panel, reports.withdrawal_profile(monthly)))
    segments = run.write_table(s.rows.select(*SEGMENT_COLUMNS), "segments")
    clustering = run.write_record(
        seg.clustering_record(seg.Segmentation(segments, s.k, s.silhouette)), "clustering_metrics"
    )

    scored = run.write_table(
        anom.isolation_scores(monthly, ["entity_id", "year", "month"], feat.ANOMALY_FEATURES), "monthly_scores"
    )
    cut = anom.score_cut(scored, exact=True)
    flagged = anom.flag_below(scored, cut).select(*monthly_ops.MONTHLY_COLUMNS, "anomaly_flag", "anomaly_score")
    anomalies = run.write_table(flagged.orderBy("anomaly_score", "entity_id", "year", "month"), "anomalies")
    anomaly_rec = run.write_record(anom.anomaly_record(scored.count(), anomalies.count(), spark), "anomaly_metrics")

    summary = reports.panel_summary(panel, monthly)
    full = with_scalar(
        with_scalar(
            with_scalar(summary, regression.select(F.col("r2").alias("regression_r2"))),
            clustering.select("clusters", "silhouette_score"),
        ),
        anomaly_rec.select("anomaly_rows"),
    )
    run.write_record(full, "summary")
    run.commit()
    return run


def ensure_outputs(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> Run:
    """The latest complete run; a new run is built when there is none or
    when any of its outputs is missing."""
    ws = workspace or Workspace(spark, data_dir)
    run = ws.latest_run()
    if run is not None:
        try:
            for name in TABLES:
                run.read_table(name).columns
            for name in RECORDS:
                spark.read.json(run.path(name)).columns
            return run
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
    return run_pipeline(spark, data_dir, ws)


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run everything once and return the summary record with the model
    figures (R², clusters, silhouette, anomaly rows) of the same run."""
    run = run_pipeline(spark, data_dir)
    return run.read_record("summary").select(
        F.col("anos_cobertos").cast("bigint"),
        F.col("municipios_cobertos").cast("bigint"),
        F.col("ano_mais_recente").cast("int"),
        "maior_municipio_ano_recente",
        F.col("maior_repasse_ano_recente").cast("double"),
        F.col("linhas_operacionais").cast("bigint"),
        F.col("taxa_media_saque_pct").cast("double"),
        F.col("regression_r2").cast("double"),
        F.col("clusters").cast("int"),
        F.col("silhouette_score").cast("double"),
        F.col("anomaly_rows").cast("bigint"),
    )


BUNDLE_COLUMNS = [
    "view", "rank", "month", "entity_id", "entity_name", "risk", "paid", "withdrawn", "total_gap",
    "entity_months", "anomaly_score", "occurrences", "avg_gap", "avg_withdrawal_pct",
]


def _shape(df: DataFrame, view: str) -> DataFrame:
    types = {
        "rank": "int", "month": "int", "entity_id": "bigint", "entity_name": "string", "risk": "string",
        "paid": "double", "withdrawn": "double", "total_gap": "double", "entity_months": "bigint",
        "anomaly_score": "double", "occurrences": "bigint", "avg_gap": "double", "avg_withdrawal_pct": "double",
    }
    cols = [F.lit(view).alias("view")]
    for c in BUNDLE_COLUMNS[1:]:
        cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c))
    return df.select(*cols)


def year_report_bundle(
    spark: SparkSession, data_dir: str, year: int | None = None, k_gaps: int = 15, k_leaders: int = 20
) -> DataFrame:
    """All report views of one year in one long table (``view`` names the
    view): monthly totals, top gaps, risk bands, flagged entity-months and
    the anomaly leaderboard. Outputs are rebuilt first if any
    is missing."""
    run = ensure_outputs(spark, data_dir)
    panel = run.read_table("panel")
    monthly = reports.of_year(run.read_table("monthly"), panel, year)
    flagged = reports.of_year(run.read_table("anomalies"), panel, year)
    gaps = monthly.groupBy("entity_id", "entity_name").agg(exact_sum("gap").alias("total_gap"))
    gap_order = [F.col("total_gap").desc(), F.col("entity_id").asc(), F.col("entity_name").asc()]
    views = [
        _shape(reports.monthly_totals(monthly), "monthly_totals"),
        _shape(reports.top_k(gaps, gap_order, k_gaps), "top_gaps"),
        _shape(reports.risk_distribution(monthly), "risk_distribution"),
        _shape(flagged.select("month", "entity_id", "entity_name", "risk", "paid", "withdrawn",
                              "anomaly_score", "gap", "withdrawal_pct"), "anomalies"),
        _shape(anom.leaderboard(flagged, k_leaders), "anomaly_leaderboard"),
    ]
    out = views[0]
    for v in views[1:]:
        out = out.unionByName(v)
    return out
