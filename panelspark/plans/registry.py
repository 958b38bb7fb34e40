"""Catalogue of the jobs by name, and of the reference SQL of the
deterministic ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans import audit_jobs, feed_jobs, model_jobs, panel_jobs, pipeline, reconciliation_jobs, report_jobs
from panelspark.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    return {
        "feed_dedupe": feed_jobs.feed_dedupe,
        "feed_ingest": feed_jobs.feed_ingest,
        "feed_quarantine": feed_jobs.feed_quarantine,
        "feed_latest_values": feed_jobs.feed_latest_values,
        "feed_revisions": feed_jobs.feed_revisions,
        "shared_entity_names": feed_jobs.shared_entity_names,
        "catalog_conformance": feed_jobs.catalog_conformance,
        "late_publications": feed_jobs.late_publications,
        "distinct_entities_approx": feed_jobs.distinct_entities_approx,
        "annual_panel": panel_jobs.annual_panel,
        "panel_as_of": panel_jobs.panel_as_of,
        "category_panel": panel_jobs.category_panel,
        "entity_year_gaps": panel_jobs.entity_year_gaps,
        "growth_rates_unfilled": panel_jobs.growth_rates_unfilled,
        "state_year_totals": panel_jobs.state_year_totals,
        "yearly_totals": panel_jobs.yearly_totals,
        "available_years": panel_jobs.available_years,
        "top_entities_year": panel_jobs.top_entities_year,
        "monthly_operations": panel_jobs.monthly_operations,
        "municipal_timeseries": panel_jobs.municipal_timeseries,
        "panel_summary": panel_jobs.panel_summary,
        "monthly_totals": panel_jobs.monthly_totals,
        "risk_distribution": panel_jobs.risk_distribution,
        "top_gaps_year": panel_jobs.top_gaps_year,
        "entity_withdrawal_profile": panel_jobs.entity_withdrawal_profile,
        "payments_monthly": reconciliation_jobs.payments_monthly,
        "settlements_dedupe": reconciliation_jobs.settlements_dedupe,
        "settlements_monthly": reconciliation_jobs.settlements_monthly,
        "payment_reconciliation": reconciliation_jobs.payment_reconciliation,
        "reconciliation_risk_distribution": reconciliation_jobs.reconciliation_risk_distribution,
        "unmatched_settlement_months": reconciliation_jobs.unmatched_settlement_months,
        "unclaimed_payment_months": reconciliation_jobs.unclaimed_payment_months,
        "channel_mix": reconciliation_jobs.channel_mix,
        "late_settlements": reconciliation_jobs.late_settlements,
        "withdrawal_rate_maturity": reconciliation_jobs.withdrawal_rate_maturity,
        "monthly_vs_annual_check": reconciliation_jobs.monthly_vs_annual_check,
        "top_outlets": reconciliation_jobs.top_outlets,
        "late_arrivals": reconciliation_jobs.late_arrivals,
        "payment_seasonality": reconciliation_jobs.payment_seasonality,
        "reconciliation_entity_profile": reconciliation_jobs.reconciliation_entity_profile,
        "reconciliation_summary": reconciliation_jobs.reconciliation_summary,
        "outlet_concentration": reconciliation_jobs.outlet_concentration,
        "withdrawal_rate_quantiles": reconciliation_jobs.withdrawal_rate_quantiles,
        "settlement_amount_quantiles": reconciliation_jobs.settlement_amount_quantiles,
        "forecast_features": model_jobs.forecast_features,
        "forecast_backtest": model_jobs.forecast_backtest,
        "forecast_next_year": model_jobs.forecast_next_year,
        "coherent_forecast": model_jobs.coherent_forecast,
        "regression_metrics": report_jobs.regression_metrics,
        "top_forecast_errors": report_jobs.top_forecast_errors,
        "segment_features_standardized": model_jobs.segment_features_standardized,
        "kmeans_fit_k": model_jobs.kmeans_fit_k,
        "silhouette_exact": model_jobs.silhouette_exact,
        "silhouette_estimate": model_jobs.silhouette_estimate,
        "segment_entities": model_jobs.segment_entities,
        "clustering_metrics": model_jobs.clustering_metrics,
        "cluster_sizes": report_jobs.cluster_sizes,
        "cluster_profile_report": report_jobs.cluster_profile_report,
        "segment_entities_reconciled": model_jobs.segment_entities_reconciled,
        "isolation_scores": model_jobs.isolation_scores,
        "detect_anomalies": model_jobs.detect_anomalies,
        "anomaly_metrics": report_jobs.anomaly_metrics,
        "anomaly_cut_approx": model_jobs.anomaly_cut_approx,
        "anomalies_of_year": report_jobs.anomalies_of_year,
        "anomaly_leaderboard": report_jobs.anomaly_leaderboard,
        "settlement_anomalies": model_jobs.settlement_anomalies,
        "reconciliation_anomaly_leaderboard": model_jobs.reconciliation_anomaly_leaderboard,
        "feed_stream_latest": stream_jobs.feed_stream_latest,
        "panel_incremental_merge": stream_jobs.panel_incremental_merge,
        "settlements_stream_monthly": stream_jobs.settlements_stream_monthly,
        "reconciliation_stream": stream_jobs.reconciliation_stream,
        "high_risk_alerts": stream_jobs.high_risk_alerts,
        "outlet_bursts": stream_jobs.outlet_bursts,
        "alert_episodes": stream_jobs.alert_episodes,
        "peer_comparison": audit_jobs.peer_comparison,
        "settlement_allocation": audit_jobs.settlement_allocation,
        "rate_change_points": audit_jobs.rate_change_points,
        "similar_names": audit_jobs.similar_names,
        "distinct_outlets_any_period": audit_jobs.distinct_outlets_any_period,
        "full_run": pipeline.full_run,
        "year_report_bundle": pipeline.year_report_bundle,
        "stored_outputs": report_jobs.stored_outputs,
    }


def reference_sql() -> dict[str, str]:
    return {
        "feed_dedupe": feed_jobs.FEED_DEDUPE_SQL,
        "feed_ingest": feed_jobs.FEED_INGEST_SQL,
        "feed_quarantine": feed_jobs.FEED_QUARANTINE_SQL,
        "feed_latest_values": feed_jobs.FEED_LATEST_VALUES_SQL,
        "feed_revisions": feed_jobs.FEED_REVISIONS_SQL,
        "shared_entity_names": feed_jobs.SHARED_ENTITY_NAMES_SQL,
        "catalog_conformance": feed_jobs.CATALOG_CONFORMANCE_SQL,
        "late_publications": feed_jobs.LATE_PUBLICATIONS_SQL,
        "annual_panel": panel_jobs.ANNUAL_PANEL_SQL,
        "panel_as_of": panel_jobs.PANEL_AS_OF_SQL,
        "category_panel": panel_jobs.CATEGORY_PANEL_SQL,
        "entity_year_gaps": panel_jobs.ENTITY_YEAR_GAPS_SQL,
        "growth_rates_unfilled": panel_jobs.GROWTH_RATES_UNFILLED_SQL,
        "state_year_totals": panel_jobs.STATE_YEAR_TOTALS_SQL,
        "yearly_totals": panel_jobs.YEARLY_TOTALS_SQL,
        "available_years": panel_jobs.AVAILABLE_YEARS_SQL,
        "top_entities_year": panel_jobs.TOP_ENTITIES_YEAR_SQL,
        "monthly_operations": panel_jobs.MONTHLY_OPERATIONS_SQL,
        "municipal_timeseries": panel_jobs.MUNICIPAL_TIMESERIES_SQL,
        "panel_summary": panel_jobs.PANEL_SUMMARY_SQL,
        "monthly_totals": panel_jobs.MONTHLY_TOTALS_SQL,
        "risk_distribution": panel_jobs.RISK_DISTRIBUTION_SQL,
        "top_gaps_year": panel_jobs.TOP_GAPS_YEAR_SQL,
        "entity_withdrawal_profile": panel_jobs.ENTITY_WITHDRAWAL_PROFILE_SQL,
        "payments_monthly": reconciliation_jobs.PAYMENTS_MONTHLY_SQL,
        "settlements_dedupe": reconciliation_jobs.SETTLEMENTS_DEDUPE_SQL,
        "settlements_monthly": reconciliation_jobs.SETTLEMENTS_MONTHLY_SQL,
        "payment_reconciliation": reconciliation_jobs.PAYMENT_RECONCILIATION_SQL,
        "reconciliation_risk_distribution": reconciliation_jobs.RECONCILIATION_RISK_DISTRIBUTION_SQL,
        "unmatched_settlement_months": reconciliation_jobs.UNMATCHED_SETTLEMENT_MONTHS_SQL,
        "unclaimed_payment_months": reconciliation_jobs.UNCLAIMED_PAYMENT_MONTHS_SQL,
        "channel_mix": reconciliation_jobs.CHANNEL_MIX_SQL,
        "late_settlements": reconciliation_jobs.LATE_SETTLEMENTS_SQL,
        "withdrawal_rate_maturity": reconciliation_jobs.WITHDRAWAL_RATE_MATURITY_SQL,
        "monthly_vs_annual_check": reconciliation_jobs.MONTHLY_VS_ANNUAL_CHECK_SQL,
        "top_outlets": reconciliation_jobs.TOP_OUTLETS_SQL,
        "late_arrivals": reconciliation_jobs.LATE_ARRIVALS_SQL,
        "payment_seasonality": reconciliation_jobs.PAYMENT_SEASONALITY_SQL,
        "reconciliation_entity_profile": reconciliation_jobs.RECONCILIATION_ENTITY_PROFILE_SQL,
        "reconciliation_summary": reconciliation_jobs.RECONCILIATION_SUMMARY_SQL,
        "forecast_features": model_jobs.FORECAST_FEATURES_SQL,
        "outlet_concentration": reconciliation_jobs.OUTLET_CONCENTRATION_SQL,
        "feed_stream_latest": feed_jobs.FEED_LATEST_VALUES_SQL,
        "panel_incremental_merge": panel_jobs.ANNUAL_PANEL_SQL,
        "settlements_stream_monthly": reconciliation_jobs.SETTLEMENTS_MONTHLY_SQL,
        "reconciliation_stream": reconciliation_jobs.PAYMENT_RECONCILIATION_SQL,
        "high_risk_alerts": reconciliation_jobs.HIGH_RISK_ALERTS_SQL,
        "outlet_bursts": stream_jobs.OUTLET_BURSTS_SQL,
        "peer_comparison": audit_jobs.PEER_COMPARISON_SQL,
        "settlement_allocation": audit_jobs.SETTLEMENT_ALLOCATION_SQL,
    }
