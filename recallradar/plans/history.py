"""Jobs over all weekly runs: how the marts developed, the recall polling, and the dashboard between refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallradar.functions.ranking import asc, with_position
from recallradar.operators import history, ingest, marts, recall_polling, risk
from recallradar.plans import loads, publishing
from recallradar.session import run_folder
from recallradar.sources.tables import read_table


def _complaints_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Complaints per run, vehicle and component, with what each run's responses add to the store."""
    stored = read_table(spark, root, "cmpl_store")
    added = ingest.new_api_complaints(read_table(spark, root, "cmpl_api_responses"), stored)
    return history.counts_by_run(stored, added, *history.KEY, "compdesc").checkpoint()


def mart_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every weekly run's marts and risk tiers, to watch the marts drift."""
    recalls = read_table(spark, root, "rcl_store")
    responses = read_table(spark, root, "rcl_api_responses")
    by_run = history.counts_by_run(recalls, ingest.new_recalls(responses, recalls), *history.KEY).checkpoint()
    runs = read_table(spark, root, "cmpl_api_responses").select("run_id").unionByName(responses.select("run_id")).distinct()
    return history.mart_run_history(_complaints_by_run(spark, root), by_run, runs)


def recall_watch_replay(spark: SparkSession, root: str, campaign_field: str = "RecallCampaignNumber") -> DataFrame:
    """Replay the recall polling of every run over the recorded tries, and store the new campaigns.

    ``campaign_field`` is the field of a returned record that holds the campaign number.
    """
    tries = read_table(spark, root, "rcl_lookup_tries")
    watchlists = recall_polling.recall_watchlists(_complaints_by_run(spark, root), tries.select("run_id").distinct())
    asked = recall_polling.lookups(watchlists.checkpoint(), tries).checkpoint()
    store = loads.recall_store(spark, root, run_folder(spark, "recall_watch_replay") + "/rcl_store")
    appended = loads.ingest_recall_responses(asked, store, None, "replay", dt.datetime.now(), campaign_field)
    return recall_polling.polling_report(asked, appended, campaign_field)


def dashboard_lines(complaints: DataFrame, recalls: DataFrame, spark: SparkSession, warehouse: str) -> DataFrame:
    """Every line that the dashboard shows: view, pos (from 1), label and value.

    Only the two store totals come from the stores; all else is read from the newest published marts, so a
    page view never scans the complaints.
    """
    mart = {name: publishing.read_mart(spark, warehouse, name) for name in publishing.WEEKLY_MARTS}
    scores = mart["vehicle_risk_scores"]
    overview = risk.overview_metrics(complaints, recalls, scores)
    offenders = [F.desc("years_in_top10"), F.desc("total_complaints"), *asc("maketxt", "modeltxt")]
    vehicle, component = F.concat_ws(" ", "make", "model", "year"), F.col("component")
    views = [
        _lines("zero_recall", risk.zero_recall_high_risk(scores), vehicle, "total_complaints"),
        _lines("ratio", risk.ratio_ranking(scores), vehicle, "risk_ratio"),
        _lines("repeat_offenders", with_position(mart["repeat_offenders"], offenders),
               F.concat_ws(" ", "maketxt", "modeltxt"), "total_complaints"),
        _lines("cost", marts.dashboard_cost_leaders(mart["component_cost_impact"], k=50), component, "estimated_cost"),
        _lines("top_recalled", marts.dashboard_top_recalled(mart["top_recalled_vehicles"]), vehicle, "recall_count"),
        _lines("components", marts.component_pareto(mart["component_analysis"]), component, "cumulative_pct"),
        _lines("trends", with_position(mart["yearly_trends"], asc("year")), F.col("year"), "total_complaints"),
    ]
    figures = F.array(*(F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in overview.columns))
    out = (overview.select(F.posexplode(figures).alias("rank", "line"))
           .select(F.lit("overview").alias("view"), (F.col("rank") + 1).alias("pos"), "line.label", "line.value"))
    for view in views:
        out = out.unionByName(view)
    return out


def _lines(view: str, rows: DataFrame, label: Column, value: str) -> DataFrame:
    return rows.select(F.lit(view).alias("view"), F.col("rank").alias("pos"), label.alias("label"),
                       F.col(value).cast("double").alias("value"))


def dashboard_pages(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard after a bulk load that no refresh has followed yet."""
    work = run_folder(spark, "dashboard_pages")
    store, recalls = loads.complaint_store(spark, root, f"{work}/cmpl_store"), read_table(spark, root, "rcl_store")
    publishing.refresh_marts(spark, root, work, complaints=store.read(), recalls=recalls)
    loads.load_bulk_lines(read_table(spark, root, "cmpl_bulk_rows"), store, "load-0001")
    return dashboard_lines(store.read(), recalls, spark, work)
