"""Jobs that fit and use the forecast, segmentation and anomaly models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import exact_sum
from panelspark.operators import anomalies as anom
from panelspark.operators import features as feat
from panelspark.operators import forest
from panelspark.operators import hierarchy
from panelspark.operators import kmeans
from panelspark.operators import reconciliation as rec
from panelspark.operators import reports
from panelspark.operators import segments as seg
from panelspark.operators import silhouette as sil
from panelspark.operators.monthly import MONTHLY_COLUMNS, monthly_operations
from panelspark.operators.panel import PANEL_COLUMNS
from panelspark.plans import sqlparts as q
from panelspark.plans.panel_jobs import monthly_of, panel_of
from panelspark.plans.reconciliation_jobs import MONTHLY_INPUT, distinct_settlements
from panelspark.sources.storage import Workspace
from panelspark.sources.tables import read_payments

PREDICTIONS_TABLE = "predictions"
FORECAST_PANEL_TABLE = "forecast_panel"
FORECAST_TABLE = "forecast_next_year"
BACKTEST_PANEL_TABLE = "backtest_panel"
COHERENT_PANEL_TABLE = "coherent_panel"
COHERENT_TABLE = "coherent_forecast"
COHERENT_ERRORS_TABLE = "coherent_forecast_errors"
REGRESSION_RECORD = "regression_metrics"
SEGMENT_FEATURES_TABLE = "segment_features"
SEGMENT_INPUTS_TABLE = "segment_inputs"
SEGMENTS_TABLE = "segments"
CLUSTERING_RECORD = "clustering_metrics"
MONTHLY_INPUTS_TABLE = "monthly_score_inputs"
MONTHLY_SCORES_TABLE = "monthly_scores"
ANOMALIES_TABLE = "anomalies"
ANOMALY_RECORD = "anomaly_metrics"
SETTLEMENT_INPUTS_TABLE = "settlement_score_inputs"
SETTLEMENT_SCORES_TABLE = "settlement_scores"
SETTLEMENT_ANOMALIES_TABLE = "settlement_anomalies"
SETTLEMENT_ANOMALY_RECORD = "settlement_anomaly_metrics"
SEGMENT_INPUTS_RECONCILED_TABLE = "segment_inputs_reconciled"
SEGMENTS_RECONCILED_TABLE = "segments_reconciled"
CLUSTERING_RECONCILED_RECORD = "clustering_metrics_reconciled"

FORECAST_COLUMNS = PANEL_COLUMNS + [name for name, _, _ in feat.FORECAST_LAGS] + ["target"]
MONTH_KEYS = ["entity_id", "year", "month"]
RECON_KEYS = ["entity_id", "ref_year", "ref_month"]


# Forecast ---------------------------------------------------------------


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged features, target and train/test split of the backtest."""
    return feat.forecast_features(panel_of(spark, data_dir)).select(*FORECAST_COLUMNS, "is_test")


FORECAST_FEATURES_SQL = f"""
WITH l AS (
  SELECT *,
         lag(amount, 1) OVER w AS lag_amount_1, lag(amount, 2) OVER w AS lag_amount_2,
         lag(recipients, 1) OVER w AS lag_recipients_1, lag(avg_benefit, 1) OVER w AS lag_benefit_1,
         lag(amount_growth_pct, 1) OVER w AS lag_growth_1, amount AS target
  FROM {q.MAIN_PANEL_SQL}
  WINDOW w AS (PARTITION BY entity_id ORDER BY year)
), c AS (
  SELECT * FROM l WHERE COLUMNS(*) IS NOT NULL
)
SELECT *, year = (SELECT max(year) FROM c) AS is_test FROM c
"""


def backtest_predictions(panel: DataFrame, trees: int = 250) -> DataFrame:
    """Predictions of the held-out latest year (lazy after the fit)."""
    rows = feat.forecast_features(panel).select(*FORECAST_COLUMNS, "is_test")
    train = rows.where(~F.col("is_test")).drop("is_test")
    test = rows.where(F.col("is_test")).drop("is_test")
    predicted = forest.forest_forecast(train, test, feat.FORECAST_FEATURES, trees=trees)
    return predicted.select(*FORECAST_COLUMNS, "predicted", forest.absolute_error().alias("absolute_error"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest backtest of the latest year; writes the predictions
    table and the regression metrics record."""
    ws = Workspace(spark, data_dir)
    panel = ws.write_table(panel_of(spark, data_dir), BACKTEST_PANEL_TABLE)
    predictions = ws.write_table(backtest_predictions(panel), PREDICTIONS_TABLE)
    ws.write_record(forest.regression_metrics(predictions), REGRESSION_RECORD)
    return predictions


def next_year_predictions(panel: DataFrame, trees: int = 250) -> DataFrame:
    """Predicted amount of every entity for the year after the panel's last
    one, learnt from all years; null where an entity lacks a lagged value."""
    rows = feat.next_year_features(panel)
    train = feat.drop_incomplete(feat.lag_features(panel))
    complete = F.lit(True)
    for name, _, _ in feat.FORECAST_LAGS:
        complete = complete & F.col(name).isNotNull()
    predicted = forest.forest_forecast(train, rows.where(complete), feat.FORECAST_FEATURES, trees=trees)
    return predicted.unionByName(rows.where(~complete).withColumn("predicted", F.lit(None).cast("double")))


def forecast_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the coming year with the forest that the backtest
    validates; writes the forecast table. The panel is written first, so the
    raw feed is read once."""
    ws = Workspace(spark, data_dir)
    panel = ws.write_table(panel_of(spark, data_dir), FORECAST_PANEL_TABLE)
    return ws.write_table(next_year_predictions(panel), FORECAST_TABLE)


def _coherent(panel: DataFrame, entities: DataFrame, year: int) -> DataFrame:
    """Entity forecasts of ``year`` (``entity_id, base``) made to agree with
    forecasts of the states and the country, which carry on the earlier yearly
    totals of the same entities. A state is that of an entity's last row."""
    last = panel.groupBy("entity_id").agg(F.max_by(F.struct("state"), "year").alias("last")).select("entity_id", "last.state")
    entities = entities.join(last, "entity_id")
    amounts = panel.where(F.col("year") < year).join(entities.select("entity_id", F.struct("state").alias("key")), "entity_id")
    totals = lambda *by: amounts.groupBy(*by, "year").agg(exact_sum("amount").alias("total"))
    states = hierarchy.carried_on(totals("key"), "key", F.lit(year)).select("key.state", "base")
    country = hierarchy.carried_on(totals().withColumn("key", F.lit("all")), "key", F.lit(year)).select("base")
    return hierarchy.coherent_forecasts(entities, states, country)


def coherent_forecast(spark: SparkSession, data_dir: str, trees: int = 250) -> DataFrame:
    """Next year's amount of entities, states and the country, which add up.

    Writes the forecast table, and for the panel's last year a table with each
    level's mean absolute error before and after the levels were made to agree."""
    ws = Workspace(spark, data_dir)
    panel = ws.write_table(panel_of(spark, data_dir, keep_state=True), COHERENT_PANEL_TABLE)
    last_year = panel.agg(F.max("year")).first()[0]
    if last_year is None:
        raise ValueError("no panel rows to forecast from")
    tested = ws.write_table(backtest_predictions(panel.drop("state"), trees), "coherent_backtest")
    known = _coherent(panel, tested.select("entity_id", F.col("predicted").alias("base")), last_year)
    actual = tested.select("entity_id", F.col("target").alias("base")).join(known.where("level = 'entity'").select("entity_id", "state"), "entity_id")
    actual = actual.groupingSets([["entity_id", "state"], ["state"], []], "entity_id", "state").agg(F.sum("base").alias("actual"), F.grouping_id().alias("above"))
    level = F.when(F.col("above") == 0, "entity").when(F.col("above") == 2, "state").otherwise("country")
    actual = actual.select(level.alias("level"), F.struct("state", "entity_id").alias("key"), "actual")
    errors = known.select("level", F.struct("state", "entity_id").alias("key"), "base", "coherent").join(actual, ["level", "key"])
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual")))
    ws.write_table(errors.groupBy("level").agg(F.count("*").alias("forecasts"), error("base").alias("error_before"), error("coherent").alias("error_after")), COHERENT_ERRORS_TABLE)

    ahead = ws.write_table(next_year_predictions(panel.drop("state"), trees).where(F.col("predicted").isNotNull()), "coherent_entities")
    found = _coherent(panel, ahead.select("entity_id", F.col("predicted").alias("base")), last_year + 1)
    year = F.lit(last_year + 1).alias("year")
    return ws.write_table(found.select("level", "state", "entity_id", year, "base", "coherent"), COHERENT_TABLE)


# Segmentation -------------------------------------------------------------


def segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = panel_of(spark, data_dir)
    profile = reports.withdrawal_profile(monthly_operations(panel))
    return seg.segment_inputs(panel, profile)


def segment_features_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised segmentation features of the latest-year entities."""
    return seg.standardized_points(segment_rows(spark, data_dir))


def _stored_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The standardised features as a written table, so that a model's many
    passes do not go back to the raw feed, and the names of the features."""
    z = Workspace(spark, data_dir).write_table(segment_features_standardized(spark, data_dir), SEGMENT_FEATURES_TABLE)
    return z, [c for c in z.columns if c.startswith("z_")]


def kmeans_fit_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """k-means with 20 restarts on the standardised features: cluster and
    distance to the cluster mean of every entity."""
    z, features = _stored_features(spark, data_dir)
    points = kmeans.feature_points(z, "entity_id", features)
    model = kmeans.fit_kmeans(points, [k])[k]
    return kmeans.distances_to_mean(model.transform(points), "entity_id", len(features))


def _mod3_points(spark: SparkSession, data_dir: str) -> DataFrame:
    z, features = _stored_features(spark, data_dir)
    label = F.pmod("entity_id", F.lit(3)).cast("int")
    return kmeans.feature_points(z, "entity_id", features).select(F.col("entity_id").alias("id"), label.alias("cluster"), "features")


def silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the standardised features under the
    labels entity_id mod 3."""
    return sil.silhouette_exact(_mod3_points(spark, data_dir))


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled estimate of the same silhouette, linear in the table size."""
    return sil.silhouette_estimate(_mod3_points(spark, data_dir))


SEGMENT_COLUMNS = PANEL_COLUMNS + ["avg_withdrawal_pct", "avg_gap", "cluster"]


def _segmentation(spark: SparkSession, data_dir: str) -> seg.Segmentation:
    inputs = Workspace(spark, data_dir).write_table(segment_rows(spark, data_dir), SEGMENT_INPUTS_TABLE)
    return seg.choose_k(inputs)


def segment_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-year entities clustered with k chosen by silhouette; writes
    the segments table and the clustering metrics record."""
    ws = Workspace(spark, data_dir)
    s = _segmentation(spark, data_dir)
    segments = ws.write_table(s.rows.select(*SEGMENT_COLUMNS), SEGMENTS_TABLE)
    ws.write_record(seg.clustering_record(seg.Segmentation(segments, s.k, s.silhouette)), CLUSTERING_RECORD)
    return segments


def clustering_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record of the chosen segmentation, with the nested cluster profile."""
    ws = Workspace(spark, data_dir)
    s = _segmentation(spark, data_dir)
    segments = ws.write_table(s.rows.select(*SEGMENT_COLUMNS), SEGMENTS_TABLE)
    return ws.write_record(seg.clustering_record(seg.Segmentation(segments, s.k, s.silhouette)), CLUSTERING_RECORD)


def segment_entities_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation with withdrawal profiles from the real payments and
    settlements; writes the segments table and its clustering record."""
    from panelspark.plans.reconciliation_jobs import reconciliation_of

    ws = Workspace(spark, data_dir)
    panel = panel_of(spark, data_dir)
    profile = rec.entity_profile(reconciliation_of(spark, data_dir))
    s = seg.choose_k(ws.write_table(seg.segment_inputs(panel, profile), SEGMENT_INPUTS_RECONCILED_TABLE))
    cols = [c for c in SEGMENT_COLUMNS if c != "recipients_growth_pct"]
    segments = ws.write_table(s.rows.select(*cols), SEGMENTS_RECONCILED_TABLE)
    ws.write_record(seg.clustering_record(seg.Segmentation(segments, s.k, s.silhouette)), CLUSTERING_RECONCILED_RECORD)
    return segments


# Anomalies ----------------------------------------------------------------


def monthly_scores(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Every monthly row with its raw isolation-forest score, written once so
    the cut and the flags read the scores instead of rescoring. The monthly
    rows are written before, so that scaling, fitting and scoring read them
    instead of the feed."""
    ws = ws or Workspace(spark, data_dir)
    monthly = ws.write_table(monthly_of(spark, data_dir), MONTHLY_INPUTS_TABLE)
    scored = anom.isolation_scores(monthly, MONTH_KEYS, feat.ANOMALY_FEATURES)
    return ws.write_table(scored, MONTHLY_SCORES_TABLE)


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw isolation-forest score of every entity-month."""
    return monthly_scores(spark, data_dir).select(*MONTH_KEYS, "raw_score")


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity-months below the exact 3% score quantile, lowest first;
    writes the anomalies table and the anomaly metrics record."""
    ws = Workspace(spark, data_dir)
    scored = monthly_scores(spark, data_dir, ws)
    cut = anom.score_cut(scored, exact=True)
    flagged = anom.flag_below(scored, cut).select(*MONTHLY_COLUMNS, "anomaly_flag", "anomaly_score")
    written = ws.write_table(flagged, ANOMALIES_TABLE)
    ws.write_record(anom.anomaly_record(scored.count(), written.count(), spark), ANOMALY_RECORD)
    return written.orderBy("anomaly_score", "entity_id", "year", "month")


def anomaly_cut_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags with an approximate 3% cut (rank error at most n / 10,000)."""
    scored = monthly_scores(spark, data_dir)
    cut = anom.score_cut(scored, exact=False)
    return anom.flag_below(scored, cut).select(*MONTH_KEYS, "anomaly_flag", "anomaly_score")


def reconciliation_anomaly_leaderboard(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Entities with the most flagged real entity-months in each year."""
    latest = panel_of(spark, data_dir).groupBy("entity_id").agg(F.max_by("entity_name", "year").alias("entity_name"))
    flagged = settlement_anomalies(spark, data_dir)
    return anom.yearly_leaderboard(flagged, k).join(latest, "entity_id", "left").select(
        "ref_year", "rank", "entity_id", "entity_name", "occurrences", "avg_gap", "avg_withdrawal_pct"
    )


def settlement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual real entity-months of the reconciliation at 3% contamination;
    writes the flagged rows and an anomaly metrics record."""
    ws = Workspace(spark, data_dir)
    paid = rec.payments_monthly(read_payments(spark, data_dir))
    withdrawn = rec.settlements_monthly(distinct_settlements(spark, data_dir, *MONTHLY_INPUT))
    reconciled = rec.reconcile(paid, withdrawn, carry=("families_paid",)).withColumn(
        "families_paid", F.coalesce(F.col("families_paid"), F.lit(0)).cast("bigint")
    )
    features = ["paid", "withdrawn", "gap", "withdrawal_pct", "families_paid"]
    reconciled = ws.write_table(reconciled, SETTLEMENT_INPUTS_TABLE)
    scored = ws.write_table(anom.isolation_scores(reconciled, RECON_KEYS, features), SETTLEMENT_SCORES_TABLE)
    cut = anom.score_cut(scored, exact=True)
    flagged = anom.flag_below(scored, cut).select(
        *RECON_KEYS, "paid", "withdrawn", "withdrawal_pct", "gap", "anomaly_flag", "anomaly_score"
    )
    written = ws.write_table(flagged, SETTLEMENT_ANOMALIES_TABLE)
    ws.write_record(anom.anomaly_record(scored.count(), written.count(), spark), SETTLEMENT_ANOMALY_RECORD)
    return written.orderBy("anomaly_score", *RECON_KEYS)
