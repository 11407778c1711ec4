"""Jobs over all weekly runs, compared with the same work done one run at a time."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from recallradar.operators import ingest
from recallradar.plans import history, loads, publishing, reports
from recallradar.session import run_folder
from recallradar.sources.tables import read_table


def test_run_history_equals_marts_rebuilt_for_a_run(spark, sf001):
    rows = {r.run_id: r.asDict() for r in history.mart_run_history(spark, sf001).collect()}
    stores = {name: read_table(spark, sf001, name) for name in ("cmpl_store", "rcl_store")}
    new = {"cmpl_store": ingest.new_api_complaints(read_table(spark, sf001, "cmpl_api_responses"), stores["cmpl_store"]),
           "rcl_store": ingest.new_recalls(read_table(spark, sf001, "rcl_api_responses"), stores["rcl_store"])}
    for run in (min(rows), max(rows)):
        then = [stores[n].unionByName(new[n].where(F.col("run_id") <= run).drop("run_id"), allowMissingColumns=True) for n in stores]
        built = publishing.weekly_marts(*then)
        assert {n: rows[run][n] for n in built} == {n: df.count() for n, df in built.items()}
        tiers = {r.risk_category.lower(): r["count"] for r in built["vehicle_risk_scores"].groupBy("risk_category").count().collect()}
        assert {t: rows[run][t] for t in ("critical", "high", "medium", "low") if rows[run][t]} == tiers


def test_dashboard_shows_published_marts_and_current_totals(spark, sf001):
    lines = history.dashboard_pages(spark, sf001).orderBy("view", "pos").collect()
    shown = {}
    for line in lines:
        shown.setdefault(line.view, []).append((line.label, line.value))
        assert line.pos == len(shown[line.view])
    before = reports.overview_metrics(spark, sf001).first().asDict()
    now = dict(shown["overview"])
    assert now.pop("total_complaints") > before.pop("total_complaints") and now == before
    ratios = reports.ratio_ranking(spark, sf001).orderBy("rank").collect()
    assert shown["ratio"] == [(f"{r.make} {r.model} {r.year}", r.risk_ratio) for r in ratios]
    costs = reports.component_cost_impact(spark, sf001).collect()
    assert shown["cost"] == [(r.compdesc, r.estimated_cost) for r in costs]
    trends = reports.yearly_trends(spark, sf001).collect()
    assert shown["trends"] == [(r.year, r.total_complaints) for r in trends]


def test_marts_after_a_load_read_only_what_is_new(spark, sf001):
    """Marts from kept and new counts equal a full rebuild after each load, and old rows are counted once."""
    work = run_folder(spark, "test-cubes")
    store, recalls = loads.complaint_store(spark, sf001, f"{work}/cmpl_store"), read_table(spark, sf001, "rcl_store")
    counted = loads.AppendOnlyTable(spark, publishing.COMPLAINT_CUBE, [], f"{work}/complaint_cubes")
    for load in (None, "cmpl_bulk_rows", "cmpl_api_responses", None):
        if load:
            store_new = loads.load_bulk_lines if load == "cmpl_bulk_rows" else loads.ingest_complaint_responses
            store_new(read_table(spark, sf001, load), store, load)
        cube = publishing.merged_cube(store, work)
        newest = counted.read_segment(counted.commits()[-1].name).groupBy().sum("rows").first()[0]
        assert newest == (store.segment_rows(load) if load else newest)
        merged, rebuilt = publishing.marts_from_cube(cube, recalls), publishing.weekly_marts(store.read(), recalls)
        for name in publishing.WEEKLY_MARTS:
            assert merged[name].exceptAll(rebuilt[name]).isEmpty() and rebuilt[name].exceptAll(merged[name]).isEmpty(), name
    assert len(counted.commits()) == 3
