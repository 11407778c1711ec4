"""Plan properties and recovery of the weekly run."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from recallradar.plans import loads, publishing, reports
from recallradar.plans import weekly
from recallradar.operators.state import state_latest
from recallradar.session import run_folder
from recallradar.sources import lookup
from recallradar.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.vehicle_risk_summary(spark, sf001))
    assert "ReadSchema: struct<cmplid:string,maketxt:string,modeltxt:string,yeartxt:string>" in plan
    assert "cdescr" not in plan


def _marts(spark, warehouse):
    return {name: sorted(publishing.read_mart(spark, warehouse, name).collect(), key=str)
            for name in publishing.WEEKLY_MARTS}


@pytest.mark.parametrize("done", [1, 3])
def test_weekly_run_stopped_after_a_step_recovers(spark, sf001, done):
    cr, rr = read_table(spark, sf001, "cmpl_api_responses"), read_table(spark, sf001, "rcl_api_responses")
    when = dt.datetime(2025, 1, 6, 3, 30)
    straight = run_folder(spark, "test-recovery-a")
    expected = sorted(weekly.run_week(spark, sf001, straight, 60, cr, rr, when).collect())

    stopped = run_folder(spark, "test-recovery-b")
    steps = [lambda: weekly.complaint_step(spark, sf001, stopped, 60, cr),
             lambda: weekly.recall_step(spark, sf001, stopped, 60, rr, when),
             lambda: weekly.publish_step(spark, sf001, stopped, 60)]
    for step in steps[:done]:
        step().collect()
    resumed = sorted(weekly.run_week(spark, sf001, stopped, 60, cr, rr, when).collect())
    assert resumed == expected
    assert _marts(spark, stopped) == _marts(spark, straight)


def test_scope_filters_reach_the_scan(spark, sf001):
    plan = _plan(reports.component_analysis(spark, sf001))
    assert "PushedFilters: [IsNotNull(yeartxt), GreaterThanOrEqual(yeartxt,2020), LessThanOrEqual(yeartxt,2024)" in plan


def test_top_ten_per_year_limits_before_the_shuffle(spark, sf001):
    physical = _plan(reports.yearly_rankings(spark, sf001))
    assert "WindowGroupLimit" in physical and "Partial" in physical


def test_unlimited_ranking_scans_once(spark, sf001):
    physical = _plan(reports.ratio_ranking(spark, sf001))
    assert "cmpl_store" not in physical and "Window [row_number()" not in physical  # the ranked rows are read from where they were written


class AskedVehicles:
    """A made-up service: counts whom it is asked about and returns one new record each."""

    def __init__(self, spark, body):
        self.spark, self.body, self.asked = spark, body, []

    def __call__(self, keys):
        rows = keys.collect()
        self.asked += [tuple(r)[1:] for r in rows]
        replies = [(r.watch_rank, r.maketxt, r.modeltxt, r.yeartxt, 200, 1, self.body(r), dt.datetime(2026, 1, 5)) for r in rows]
        return self.spark.createDataFrame(replies, lookup.FETCH_RESULT)


def test_a_week_asks_the_services_once_and_stores_their_answers(spark, sf001):
    warehouse, when = run_folder(spark, "test-services"), dt.datetime(2026, 1, 5, 3, 30)
    complaints = AskedVehicles(spark, lambda r: json.dumps({"results": [{"odiNumber": 9_000_000 + r.watch_rank}]}))
    recalls = AskedVehicles(spark, lambda r: json.dumps({"results": [{"CampaignNumber": f"26V{r.watch_rank:06d}", "Make": "M"}]}))
    first = {r.step: r.rows for r in weekly.run_week(spark, sf001, warehouse, 200, complaints, recalls, when).collect()}
    asked = (len(complaints.asked), len(recalls.asked))
    assert 0 < asked[0] <= 50 and 0 < asked[1] <= 20
    assert (first["complaints_appended"], first["recalls_appended"]) == asked
    again = {r.step: r.rows for r in weekly.run_week(spark, sf001, warehouse, 200, complaints, recalls, when).collect()}
    assert again == first and (len(complaints.asked), len(recalls.asked)) == asked
    log = weekly.reply_log(spark, warehouse, "complaint").read()
    assert log.where("run_id = 200 and http_status = 200").select("request_id").distinct().count() == asked[0]
    state = {r.state_key: r.state_value for r in state_latest(weekly._stores(spark, sf001, warehouse)[2].read()).collect()}
    assert state["last_recall_fetch"] == "2026-01-05T03:30:00"
