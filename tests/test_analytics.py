"""Jobs without a fixed SQL answer, checked against brute force, exact counts or round trips."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from recallradar.functions import scopes
from recallradar.operators import aliases, approx, feedback, ingest, marts
from recallradar.plans import publishing
from recallradar.session import run_folder
from recallradar.sources import exports, lookup
from recallradar.sources.tables import read_table
from tests.oracle import duck


def test_feedback_replay_matches_run_by_run_loop(spark, sf001):
    """Recompute the watch list from the grown store before every run, one run at a time."""
    responses = read_table(spark, sf001, "cmpl_api_responses")
    complaints = read_table(spark, sf001, "cmpl_store")
    recalls = read_table(spark, sf001, "rcl_store")
    got = {(r["run_id"], r["maketxt"], r["modeltxt"], r["yeartxt"]): (r["watch_rank"], r["total_complaints"],
                                                                      r["polled"], r["appended"])
           for r in feedback.watchlist_feedback_replay(responses, complaints, recalls).collect()}

    recs = ingest.normalize_api_complaints(responses).collect()
    reqs = {r["request_id"]: r for r in responses.collect()}
    stored = {r["cmplid"] for r in complaints.select("cmplid").collect()}
    inscope = scopes.SCORING.apply(complaints).select("cmplid", "maketxt", "modeltxt", "yeartxt").collect()
    counts: dict[tuple, set] = {}
    for r in inscope:
        counts.setdefault((r["maketxt"], r["modeltxt"], r["yeartxt"]), set()).add(r["cmplid"])
    expected = {}
    for run in sorted({r["run_id"] for r in reqs.values()}):
        scored = [(len(ids), k) for k, ids in counts.items()
                  if "2020" <= k[2] <= "2024" and len(ids) > 50]
        listed = [k for _, k in sorted(scored, key=lambda t: (-t[0], t[1]))[:50]]
        run_recs = sorted((r for r in recs if r["run_id"] == run and
                           (r["maketxt"], r["modeltxt"], r["yeartxt"]) in listed),
                          key=lambda r: (r["watch_rank"], r["request_id"], r["pos"]))
        added: dict[tuple, int] = {}
        for r in run_recs:
            if r["cmplid"] not in stored:
                stored.add(r["cmplid"])
                k = (r["maketxt"], r["modeltxt"], r["yeartxt"])
                added[k] = added.get(k, 0) + 1
        for pos, k in enumerate(listed, 1):
            polled = any(q["run_id"] == run and q["http_status"] == 200 and
                         (q["maketxt"], q["modeltxt"], q["yeartxt"]) == k for q in reqs.values())
            expected[(run, *k)] = (pos, len(counts[k]), polled, added.get(k, 0))
        for k, n in added.items():
            counts[k] |= {f"new-{run}-{k}-{i}" for i in range(n)}
    assert got == expected


def test_heavy_hitters_within_bound(spark, sf001):
    c = read_table(spark, sf001, "cmpl_store")
    rows = scopes.COMPONENTS.apply(c)
    n = rows.count()
    exact = {x[0]: x[1] for x in rows.groupBy("compdesc").count().collect()}
    got = {x[0]: x[1] for x in approx.component_heavy_hitters_approx(c).collect()}
    assert len(got) <= 50
    for comp, cnt in exact.items():
        if cnt > n / 100:
            assert comp in got
        if cnt < n / 200:
            assert comp not in got
    for comp, est in got.items():
        assert abs(est - exact[comp]) <= n / 1000


def test_alias_matching_joins_spellings(spark):
    # Made-up spellings of made-up models for the test.
    rows = [("FORD", "TR-150", "2021"), ("Ford", "TR150", "2021"), ("FORD", "TR 150 ", "2021"),
            ("FORD", "TR-250", "2021"), ("FORD", "TR-150", "2021")]
    c = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)],
                              "cmplid string, maketxt string, modeltxt string, yeartxt string")
    r = spark.createDataFrame([], "campno string, maketxt string, modeltxt string, yeartxt string")
    got = {(x["maketxt"], x["modeltxt"]): (x["canonical_model"], x["vehicle_complaints"])
           for x in aliases.vehicle_alias_matching(c, r).collect()}
    assert got[("Ford", "TR150")] == ("TR-150", 4) and got[("FORD", "TR 150 ")] == ("TR-150", 4)
    assert got[("FORD", "TR-250")] == ("TR-250", 1)


def test_fetch_retries_then_succeeds():
    calls = []

    def flaky(row):
        calls.append(row)
        if len(calls) < 3:
            raise OSError("connection reset")
        return 200, '{"results": []}'
    assert lookup.fetch_one("key", flaky, attempts=3, pause=0, sleep=lambda s: None) == (200, 3, '{"results": []}')
    assert lookup.fetch_one("key", lambda row: (503, None), attempts=3, pause=0, sleep=lambda s: None) == (503, 3, None)
    assert lookup.fetch_one("key", lambda row: (429, None), attempts=3, pause=0, sleep=lambda s: None) == (429, 3, None)
    assert lookup.fetch_one("key", lambda row: (200, '{"cut'), attempts=2, pause=0, sleep=lambda s: None) == (200, 2, '{"cut')


def test_fetch_runs_on_executors(spark):
    keys = spark.createDataFrame([(1, "ACME", "X", "2021", 200, "{}"), (2, "ACME", "Y", "2021", None, None)],
                                 "watch_rank int, maketxt string, modeltxt string, yeartxt string, "
                                 "recorded_status int, recorded_body string")
    got = {r["watch_rank"]: (r["http_status"], r["attempts"]) for r in
           lookup.fetch_lookups(keys, lambda: lookup.recorded_transport, attempts=2, pause=0).collect()}
    assert got == {1: (200, 1), 2: (None, 2)}


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up component names with commas, quotes, edge spaces and accents.
    rows = [("AIR BAGS ", 1), ("AIR BAGS", 2), (" LEAD, SPACE", 3), ('SAY "HI"', 4), ("", 5), (None, 6),
            ("CAFÉ: 1/2", 7)]
    df = spark.createDataFrame(rows, "compdesc string, n bigint")
    path = run_folder(spark, "test-csv") + "/out"
    exports.export_csv(df, path)
    back = exports.read_csv_export(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r["n"]) == sorted(df.collect(), key=lambda r: r["n"])


def test_publish_is_atomic(spark, sf001):
    warehouse = run_folder(spark, "test-publish")
    c, r = read_table(spark, sf001, "cmpl_store"), read_table(spark, sf001, "rcl_store")
    publishing.publish_marts(publishing.weekly_marts(c, r), warehouse, "20250101T000000-a")
    before = publishing.read_mart(spark, warehouse, "component_analysis").count()
    # A refresh that stops after writing its tables but before publishing its run.
    partial = f"{warehouse}/marts/20250108T000000-b/attempt-stopped"
    marts.component_analysis(c).limit(3).write.parquet(f"{partial}/component_analysis")
    assert publishing.run_path(spark, warehouse).endswith(publishing.run_path(spark, warehouse, "20250101T000000-a"))
    assert publishing.read_mart(spark, warehouse, "component_analysis").count() == before
    counts = {x["mart"]: x["row_count"] for x in
              publishing.publish_marts(publishing.weekly_marts(c, r), warehouse, "20250108T000000-b").collect()}
    assert counts["component_analysis"] == before and set(counts) == set(publishing.WEEKLY_MARTS)
    assert "attempt-stopped" not in publishing.run_path(spark, warehouse)


def test_score_changes_have_reasons(spark, sf001):
    rows = feedback.score_change_alerts(read_table(spark, sf001, "cmpl_store"), read_table(spark, sf001, "rcl_store"),
                                        read_table(spark, sf001, "cmpl_api_responses")).collect()
    for r in rows:
        assert r["reasons"] and r["complaints_after"] >= r["complaints_before"]


def test_weekly_run_rerun_is_idempotent(spark, sf001):
    from recallradar.plans import weekly
    warehouse = run_folder(spark, "test-weekly")
    cr, rr = read_table(spark, sf001, "cmpl_api_responses"), read_table(spark, sf001, "rcl_api_responses")
    when = dt.datetime(2025, 1, 6, 3, 30)
    first = {r["step"]: r["rows"] for r in weekly.run_week(spark, sf001, warehouse, 60, cr, rr, when).collect()}
    again = {r["step"]: r["rows"] for r in weekly.run_week(spark, sf001, warehouse, 60, cr, rr, when).collect()}
    assert first == again


def test_single_scan_marts_equal_direct_queries(spark, odd):
    from recallradar.plans import reports
    c, r = read_table(spark, odd, "cmpl_store"), read_table(spark, odd, "rcl_store")
    built = publishing.weekly_marts(c, r)
    direct = {"vehicle_risk_scores": reports.vehicle_risk_scores, "component_analysis": reports.component_analysis,
              "yearly_trends": reports.yearly_trends, "top_recalled_vehicles": reports.top_recalled_vehicles,
              "repeat_offenders": reports.repeat_offenders, "component_cost_impact": reports.component_cost_impact}
    for name, job in direct.items():
        want = job(spark, odd)
        assert built[name].columns == want.columns, name
        assert [(f.name, f.dataType) for f in built[name].schema] == [(f.name, f.dataType) for f in want.schema], name
        key = lambda row: tuple((v is None, v if v is not None else 0) for v in row)
        assert sorted(built[name].collect(), key=key) == sorted(want.collect(), key=key), name


def test_distinct_sketch_on_a_large_group(spark):
    ids = spark.range(0, 300000).select(F.lit("g").alias("k"), F.col("id").cast("string").alias("x"))
    est = approx.sketch_distinct(ids, ["k"], "x").first()["est"]
    assert abs(est - 300000) <= 0.05 * 300000
