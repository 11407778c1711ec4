"""Read-only report jobs: each reads the stores under ``root`` and returns one report.

Every function takes ``(spark, root)`` where ``root`` is the folder holding
the stored tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallradar.functions import scopes
from recallradar.operators import backtest, defects, marts, quality, risk
from recallradar.sources.tables import read_table


def complaints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cmpl_store")


def recalls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rcl_store")


def vehicle_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    return risk.vehicle_risk_summary(complaints(spark, root), recalls(spark, root))


def vehicle_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_scores(vehicle_risk_summary(spark, root))


def vehicle_risk_scores_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_scores_bootstrap(vehicle_risk_summary(spark, root))


def risk_scores_casestudy_tiers(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_scores_casestudy_tiers(vehicle_risk_scores(spark, root))


def zero_recall_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return risk.zero_recall_vehicles(vehicle_risk_scores_bootstrap(spark, root))


def zero_recall_high_risk(spark: SparkSession, root: str) -> DataFrame:
    return risk.zero_recall_high_risk(vehicle_risk_scores(spark, root))


def scores_for_makes(spark: SparkSession, root: str) -> DataFrame:
    return risk.scores_for_makes(vehicle_risk_scores(spark, root))


def distinct_makes(spark: SparkSession, root: str) -> DataFrame:
    return risk.distinct_makes(vehicle_risk_scores(spark, root))


def overview_metrics(spark: SparkSession, root: str) -> DataFrame:
    return risk.overview_metrics(complaints(spark, root), recalls(spark, root), vehicle_risk_scores(spark, root))


def ratio_ranking(spark: SparkSession, root: str) -> DataFrame:
    return risk.ratio_ranking(vehicle_risk_scores(spark, root))


def complaint_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return risk.complaint_watchlist(vehicle_risk_scores(spark, root))


def recall_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return risk.recall_watchlist(complaints(spark, root))


def alert_zero_recall(spark: SparkSession, root: str) -> DataFrame:
    return risk.alert_zero_recall(vehicle_risk_scores(spark, root))


def alert_ratio(spark: SparkSession, root: str) -> DataFrame:
    return risk.alert_ratio(vehicle_risk_scores(spark, root))


def component_analysis(spark: SparkSession, root: str) -> DataFrame:
    return marts.component_analysis(complaints(spark, root))


def component_analysis_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    return marts.component_analysis(complaints(spark, root), scopes.COMPONENTS_BOOTSTRAP)


def yearly_trends(spark: SparkSession, root: str) -> DataFrame:
    return marts.yearly_trends(complaints(spark, root))


def complaint_trends(spark: SparkSession, root: str) -> DataFrame:
    return marts.complaint_trends(complaints(spark, root))


def top_recalled_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_recalled_vehicles(recalls(spark, root))


def component_cost_impact(spark: SparkSession, root: str) -> DataFrame:
    return marts.component_cost_impact(complaints(spark, root))


def component_cost_report(spark: SparkSession, root: str) -> DataFrame:
    return marts.component_cost_report(complaints(spark, root))


def yearly_rankings(spark: SparkSession, root: str) -> DataFrame:
    return marts.yearly_rankings(complaints(spark, root))


def repeat_offenders(spark: SparkSession, root: str) -> DataFrame:
    return marts.repeat_offenders(yearly_rankings(spark, root))


def component_pareto(spark: SparkSession, root: str) -> DataFrame:
    return marts.component_pareto(component_analysis(spark, root))


def dashboard_cost_leaders(spark: SparkSession, root: str) -> DataFrame:
    return marts.dashboard_cost_leaders(component_cost_impact(spark, root))


def dashboard_top_recalled(spark: SparkSession, root: str) -> DataFrame:
    return marts.dashboard_top_recalled(top_recalled_vehicles(spark, root))


def cross_source_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.cross_source_duplicates(complaints(spark, root))


def complaint_filing_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.complaint_filing_dates(complaints(spark, root))


def complaint_store_merge(spark: SparkSession, root: str) -> DataFrame:
    return quality.merged_complaints(complaints(spark, root))


def risk_score_backtest(spark: SparkSession, root: str) -> DataFrame:
    return backtest.risk_score_backtest(complaints(spark, root), recalls(spark, root))


def component_defect_signals(spark: SparkSession, root: str) -> DataFrame:
    """The systems that a scored vehicle's owners complain about out of proportion, and its recalls for them."""
    return defects.component_defect_signals(complaint_store_merge(spark, root), recalls(spark, root), vehicle_risk_scores(spark, root))


def recall_effect(spark: SparkSession, root: str) -> DataFrame:
    """Complaints about the recalled system in the year before and after each campaign."""
    return defects.recall_effect(complaint_store_merge(spark, root), recalls(spark, root))
