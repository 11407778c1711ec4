"""Boundary cases on small hand-built rows, and the laws the loads and the gate must keep."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from recallradar.functions.text import whole_number_or_zero
from recallradar.operators import alerts, ingest, marts, state
from recallradar.operators.insights import component_terms
from recallradar.plans import alerting, loads, publishing, state_jobs
from recallradar.schemas import (
    ALERT_MARKS,
    ALERT_PAYLOADS,
    BULK_FIELDS,
    COMPLAINT_STORE,
    LOOKUP_RESPONSES,
    RECALL_STORE,
    STATE_LOG,
)
from recallradar.session import run_folder, staged
from recallradar.sources import bulk, fs
from recallradar.sources.responses import is_json_object
from recallradar.sources.tables import read_table
from recallradar.streaming.ingest_streams import stream_complaint_ingest


def summary_rows(spark, rows):
    return spark.createDataFrame(
        [("ACME", f"M{i}", "2021", c, r) for i, (c, r) in enumerate(rows)],
        "maketxt string, modeltxt string, yeartxt string, total_complaints bigint, total_recalls bigint")


# complaints, recalls, weekly tier, initial-build tier, passes the ratio alert
TIERS = [
    (50, 0, None, None, False), (51, 0, "MEDIUM", "LOW", False), (99, 0, "MEDIUM", "LOW", False),
    (100, 0, "MEDIUM", "HIGH", False), (200, 0, "MEDIUM", "HIGH", False), (201, 0, "HIGH", "HIGH", False),
    (299, 0, "HIGH", "HIGH", False), (300, 0, "HIGH", "CRITICAL", False), (500, 0, "HIGH", "CRITICAL", False),
    (501, 0, "CRITICAL", "CRITICAL", False), (60, 6, "LOW", "LOW", False), (61, 6, "MEDIUM", "LOW", False),
    (99, 2, "MEDIUM", "LOW", False), (100, 2, "MEDIUM", "MEDIUM", False), (200, 2, "MEDIUM", "HIGH", True),
    (2499, 25, "MEDIUM", "MEDIUM", False), (445, 0, "HIGH", "CRITICAL", False), (245, 0, "HIGH", "HIGH", False),
    (343, 2, "MEDIUM", "HIGH", True),
]


def _payload_rows(spark, runs):
    """Made-up weekly payloads for the test: one zero-recall line per model listed."""
    rows = []
    for run_id, vehicles in runs:
        for pos, model in enumerate(vehicles, 1):
            rows.append((run_id, None, "ZERO_RECALL", pos, "ACME", model, "2021", "400", "ZERO_RECALL"))
    return spark.createDataFrame(rows, ALERT_PAYLOADS).withColumn("run_ts", F.current_timestamp().cast("timestamp_ntz"))


def test_gate_sequence_a_a_empty_a_b_a(spark):
    # Run 3 has an empty payload, so it has no rows at all.
    runs = [(1, ["A"]), (2, ["A"]), (4, ["A"]), (5, ["B"]), (6, ["A"])]
    payloads = _payload_rows(spark, runs).repartition(3)
    marks = spark.createDataFrame([], ALERT_MARKS)
    fired = {r["run_id"]: r["fires"] for r in alerts.alert_gate_history(payloads, marks).collect()}
    assert fired == {1: True, 2: False, 4: False, 5: True, 6: True}


def test_fingerprint_ignores_partitioning(spark, sf001):
    p = read_table(spark, sf001, "alert_payloads")
    a = {r["run_id"]: r["payload_hash"] for r in alerts.fingerprints(p, ["run_id"]).collect()}
    b = {r["run_id"]: r["payload_hash"] for r in alerts.fingerprints(p.repartition(7).sortWithinPartitions(
        F.rand(3)), ["run_id"]).collect()}
    assert a == b


def test_alert_evaluation_fires_once(spark, sf001):
    outbox = alerting.outbox_table(spark, run_folder(spark, "test-alert") + "/outbox")
    marks = spark.createDataFrame([], ALERT_MARKS)
    payload = alerting.alert_payload(spark, sf001).cache()
    import datetime as dt
    now = dt.datetime(2025, 1, 6, 3, 30)
    first = alerting.evaluate_alert(payload, marks, outbox, "run-0001", now).first()
    again = alerting.evaluate_alert(payload, marks, outbox, "run-0001", now).first()
    later = alerting.evaluate_alert(payload, marks, outbox, "run-0002", now).first()
    assert first["fires"] and again["fires"] and not later["fires"]
    assert outbox.read().count() == 1
    empty = alerting.evaluate_alert(payload.limit(0), marks, outbox, "run-0003", now).first()
    assert not empty["fires"] and empty["lines"] == 0 and outbox.read().count() == 1


def test_ingest_replay_appends_nothing(spark, sf001):
    store = loads.complaint_store(spark, sf001, run_folder(spark, "test-ingest") + "/store")
    responses = read_table(spark, sf001, "cmpl_api_responses")
    first = loads.ingest_complaint_responses(responses, store, "load-0001")
    n = first.count()
    assert n > 0 and first.select("cmplid").distinct().count() == n
    assert loads.ingest_complaint_responses(responses, store, "load-0002").count() == 0
    assert loads.ingest_complaint_responses(responses, store, "load-0001").count() == n


def test_bulk_load_accounts_for_every_line(spark, sf001):
    lines = read_table(spark, sf001, "cmpl_bulk_rows")
    store = read_table(spark, sf001, "cmpl_store")
    appended = ingest.new_file_complaints(lines, store)
    rejects = ingest.bulk_load_rejects(lines, store)
    assert appended.count() + rejects.count() == lines.count()
    assert appended.join(store, "cmplid", "left_semi").count() == 0
    assert appended.select("cmplid").distinct().count() == appended.count()


def test_bulk_first_line_wins_and_conversions(spark):
    # Made-up bulk file lines for the test, with empty, NULL and repeated ids.
    lines = spark.createDataFrame(
        [("f1", 2, "7", "ACME", "X", "2021", "Y", "", "1.0", "N/A", "ENGINE", "20230331"),
         ("f1", 3, "7", "ACME", "Z", "2021", "N", "N", "2", "0", "", ""),
         ("f0", 9, "8", "ACME", "X ", "", "", "", "", "", "AIR BAGS ", None),
         ("f0", 2, "", "ACME", "X", "2021", "N", "N", "0", "0", "", ""),
         ("f0", 3, None, "ACME", "X", "2021", "N", "N", "0", "0", "", "")],
        "file_name string, line_no bigint, cmplid string, maketxt string, modeltxt string, yeartxt string, "
        "crash string, fire string, injured string, deaths string, compdesc string, ldate string")
    store = spark.createDataFrame([("8",)], "cmplid string")
    got = {r["cmplid"]: r for r in ingest.new_file_complaints(lines, store).collect()}
    assert set(got) == {"7"}
    assert got["7"]["modeltxt"] == "X" and got["7"]["injured"] == 1 and got["7"]["deaths"] == 0
    assert got["7"]["fire"] is None
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in ingest.bulk_load_rejects(lines, store).collect()}
    assert reasons == {("f1", 3): "duplicate_line", ("f0", 9): "already_stored", ("f0", 2): "missing_id",
                       ("f0", 3): "missing_id"}


def test_state_seed_twice_equals_once(spark, sf001):
    log = loads.state_log(spark, sf001, run_folder(spark, "test-seed") + "/log")
    once = sorted(state_jobs.seed_state(log, "seed-0001").collect())
    twice = sorted(state_jobs.seed_state(log, "seed-0002").collect())
    assert [(r[0], r[1]) for r in once] == [(r[0], r[1]) for r in twice]
    assert not any(r["seeded"] for r in twice)


def test_state_seed_on_empty_log(spark):
    empty = spark.createDataFrame([], STATE_LOG)
    seeded = {r["state_key"]: (r["state_value"], r["seeded"]) for r in
              state.state_seed(state.state_latest(empty)).collect()}
    assert seeded == {k: (v, True) for k, v in state.DEFAULT_STATE}


def test_recall_ingest_stores_campaign_for_first_vehicle(spark):
    body = ('{"Count": 1, "results": [{"CampaignNumber": "24V001", "Make": "ACME", "Model": "X", '
            '"ModelYear": "2021", "PotentialUnitsAffected": 5}]}')
    responses = spark.createDataFrame(
        [(1, 1, None, 2, "ACME", "X", "2021", 200, 1, body), (2, 1, None, 1, "ACME", "Y", "2021", 200, 1,
                                                               body.replace('"X"', '"Y"'))],
        "request_id bigint, run_id bigint, requested_at timestamp_ntz, watch_rank int, maketxt string, "
        "modeltxt string, yeartxt string, http_status int, attempts int, body string")
    got = ingest.new_recalls(responses, spark.createDataFrame([], RECALL_STORE)).collect()
    assert [(r["campno"], r["modeltxt"]) for r in got] == [("24V001", "Y")]


def test_complaint_trends_dates(spark):
    rows = [(str(i), "FORD", "F", "2020", d) for i, d in
            enumerate(["20230331", "20230401", "03/31/2023", "20230230", "20230331\n", None])]
    df = spark.createDataFrame(rows, "cmplid string, maketxt string, modeltxt string, yeartxt string, ldate string")
    got = sorted((r["complaint_year"], r["complaint_quarter"], r["complaint_count"])
                 for r in marts.complaint_trends(df).collect())
    assert got == [(2023, 1, 1), (2023, 2, 1)]


def test_cost_example_and_null_injuries(spark):
    rows = [("ENGINE", "Y" if i < 1019 else "N", 1 if i < 878 else 0) for i in range(67468)]
    rows += [("NOINJ", "N", None), ("NOINJ", "N", None)]
    df = spark.createDataFrame([(c, "FORD", "F", "2021", cr, inj) for c, cr, inj in rows],
                               "compdesc string, maketxt string, modeltxt string, yeartxt string, crash string, "
                               "injured bigint")
    got = marts.component_cost_report(df).collect()
    assert got[0]["compdesc"] == "NOINJ" and got[0]["total_cost"] is None
    assert (got[1]["total_cost"], got[1]["savings_if_reduced_10pct"]) == ("$476,090,000", "$47,609,000")


def test_pareto_ends_at_100(spark, sf001):
    rows = marts.component_pareto(marts.component_analysis(read_table(spark, sf001, "cmpl_store"))).collect()
    assert len(rows) == 20 and abs(rows[-1]["cumulative_pct"] - 100.0) < 1e-9


@pytest.mark.parametrize("table", ["cmpl_store", "rcl_store"])
def test_explicit_schema_reads(spark, sf001, table):
    schema = COMPLAINT_STORE if table == "cmpl_store" else RECALL_STORE
    assert read_table(spark, sf001, table).schema == schema


def test_state_upsert_last_write_wins(spark):
    folder = run_folder(spark, "test-upsert")
    log = loads.AppendOnlyTable(spark, STATE_LOG, [], folder)
    state_jobs.state_upsert(log, spark.createDataFrame([("a", "1"), ("b", "x")], "state_key string, state_value string"),
                            "w-0001")
    state_jobs.state_upsert(log, spark.createDataFrame([("a", "2")], "state_key string, state_value string"), "w-0002")
    latest = state.state_latest(log.read())
    assert {r[0]: r[1] for r in latest.collect()} == {"a": "2", "b": "x"}
    got = spark.range(1).select(state_jobs.state_get(latest, "a").alias("v"),
                                state_jobs.state_get(latest, "missing").alias("m")).first()
    assert (got["v"], got["m"]) == ("2", None)


def test_recipient_list_trims(spark):
    # Made-up addresses for the test.
    row = spark.range(1).select(alerts.recipient_list(F.lit(" a@example.com, b@example.com ,,")).alias("r")).first()
    assert row["r"] == ["a@example.com", "b@example.com"]


def _request(request_id: int, odi: int) -> tuple:
    """A made-up lookup reply with one complaint record."""
    body = json.dumps({"results": [{"odiNumber": odi, "crash": False}]})
    return (request_id, 1, dt.datetime(2024, 1, 1), 1, "MAKE", "MODEL", "2020", 200, 1, body)


def test_jobs_with_any_segment_names_share_a_store(spark):
    store = loads.AppendOnlyTable(spark, COMPLAINT_STORE, [], run_folder(spark, "test-shared"))
    for name, ids in (("run-00000060", [1]), ("load-1", [1, 2]), ("batch-x", [2, 3])):
        replies = spark.createDataFrame([_request(i, i) for i in ids], LOOKUP_RESPONSES)
        loads.ingest_complaint_responses(replies, store, name)
    assert sorted(r.cmplid for r in store.read().collect()) == ["1", "2", "3"]
    assert [r.cmplid for r in store.read(before="load-1").collect()] == ["1"]
    assert [commit.name for commit in store.commits()] == ["run-00000060", "load-1", "batch-x"]


def test_streams_with_own_checkpoints_share_a_store(spark):
    work = run_folder(spark, "test-streams")
    store = loads.AppendOnlyTable(spark, COMPLAINT_STORE, [], f"{work}/store")
    for i in (1, 2):
        spark.createDataFrame([_request(i, i)], LOOKUP_RESPONSES).write.parquet(f"{work}/landing{i}")
        for _ in range(2):  # a restart appends nothing
            stream_complaint_ingest(spark, f"{work}/landing{i}", store, f"{work}/checkpoint{i}")
    assert sorted(r.cmplid for r in store.read().collect()) == ["1", "2"]


def test_the_later_write_wins_whatever_its_segment_is_called(spark):
    log = loads.AppendOnlyTable(spark, STATE_LOG, [], run_folder(spark, "test-later"))
    for name, value in (("seed-0001", "earlier"), ("run-00000060", "later")):
        state_jobs.state_upsert(log, spark.createDataFrame([("k", value)], "state_key string, state_value string"), name)
    assert [r.state_value for r in state.state_latest(log.read()).collect()] == ["later"]


def test_the_newest_published_marts_are_read(spark):
    warehouse = run_folder(spark, "test-newest")
    for run, rows in (("run-00000060", 1), ("20240101T000000-x", 2)):
        publishing.publish_marts({"m": spark.range(rows)}, warehouse, run)
    assert publishing.read_mart(spark, warehouse, "m").count() == 2


def test_which_bodies_are_json_objects(spark):
    bodies = {'\n{"a": 1}': True, '{"a": 1, "a": 2}': True, '{"a": 1} text': False, '{"a": [1': False, "[1]": False,
              '{"a":1}{"b":2}': False, '{"a":1} x}': False, '{"a":1},{"b":2}': False, '{"a":1},"1"] {}': False,
              "<html>": False, None: False, "{}\n": True}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.ok for r in df.select("body", is_json_object(F.col("body")).alias("ok")).collect()} == bodies


def test_numbers_have_no_type_suffix(spark):
    fields = {"1.0": 1, " 7 ": 7, "1d": 0, "1F": 0, "N/A": 0, "": 0, None: 0, "-2": -2, "2.5": 0, "9007199254740993": 9007199254740993,
              "9223372036854775807": 9223372036854775807, "9223372036854775808": 0, "1e3": 1000, "1e-30": 0}
    df = spark.createDataFrame([(f,) for f in fields], "f string")
    assert {r.f: r.n for r in df.select("f", whole_number_or_zero(F.col("f")).alias("n")).collect()} == fields


def test_a_comma_before_a_space_belongs_to_the_component(spark):
    rows = [("1", "M", "X", "2021", "ENGINE, HYDRAULIC,brakes "), ("2", "M", "X", "2021", "BRAKES")]
    df = spark.createDataFrame(rows, "cmplid string, maketxt string, modeltxt string, yeartxt string, compdesc string")
    df = df.selectExpr("*", "'N' crash", "'N' fire", "0L injured", "0L deaths")
    assert [(r.component_term, r.complaints) for r in component_terms(df).collect()] == [("BRAKES", 2), ("ENGINE, HYDRAULIC", 1)]


def test_a_committed_segment_without_its_rows_is_an_error(spark):
    folder = run_folder(spark, "test-lost")
    fs.create_text(spark, f"{folder}/_commits/000000000001", "a attempt-gone 1")
    with pytest.raises(FileNotFoundError):
        loads.AppendOnlyTable(spark, STATE_LOG, [], folder).read()


def test_the_recall_model_learns_only_from_complaints_before_the_cutoff(spark):
    from recallradar.operators import likelihood
    c = spark.createDataFrame([("1", "M", "X", "2021", "20220101"), ("2", "M", "X", "2021", "20230601"), ("3", "M", "Y", "2021", "20220301")],
                              "cmplid string, maketxt string, modeltxt string, yeartxt string, ldate string")
    c = c.selectExpr("*", "'N' crash", "'N' fire", "0L injured", "0L deaths", "'ENGINE' compdesc")
    r = spark.createDataFrame([("A", "M", "X", "2021", "01/02/2023"), ("B", "M", "Y", "2021", "01/02/2022")],
                              "campno string, maketxt string, modeltxt string, yeartxt string, rcdate string")
    past = likelihood.past_examples(likelihood.dated_complaints(c), r, dt.date(2023, 1, 1))
    assert sorted((p.modeltxt, p.complaints, p.label) for p in past.collect()) == [("X", 1, 1.0), ("Y", 1, 0.0)]


def test_the_campaign_number_may_stand_in_another_field(spark):
    row = (1, 1, None, 1, "M", "X", "2021", 200, 1, '{"results": [{"OtherNumber": "21V001", "Make": "M"}]}')
    df = spark.createDataFrame([row], LOOKUP_RESPONSES)
    assert [r.campno for r in ingest.normalize_recalls(df, "OtherNumber").collect()] == ["21V001"]
    assert ingest.normalize_recalls(df).count() == 0


def test_text_after_an_id_list_makes_it_invalid(spark):
    state_rows = [("seen_campaign_numbers", '["a"] x'), ("seen_odi_numbers", ' ["1", "2"]')]
    latest = spark.createDataFrame(state_rows, "state_key string, state_value string")
    stored = spark.createDataFrame([], "cmplid string, campno string")
    assert sorted(r.id for r in state.seen_id_merge(latest, stored, stored).collect()) == ["1", "2"]


def test_lines_keep_their_order_in_files_of_any_size(spark):
    """Rows as three tasks would read them from splits of one made-up file, the last beyond 2**35 bytes."""
    blocks = [0, 1 << 27, 1 << 35]
    raw = spark.createDataFrame([("f", b, f"{b}|{i}") for b in blocks for i in range(3)],
                                "file_name string, _block long, line string").coalesce(1)
    lines = sorted(bulk.with_line_positions(raw).collect(), key=lambda r: r.line_no)
    assert [r.line for r in lines] == [f"{b}|{i}" for b in blocks for i in range(3)]
    assert [r.line for r in bulk.header_lines(bulk.with_line_positions(raw)).collect()] == ["0|0"]


def test_only_the_first_line_is_the_header(spark):
    header = "|".join(c.upper() for c in BULK_FIELDS)
    lines = spark.createDataFrame([("f", n, header) for n in (1, 2)], "file_name string, line_no long, line string")
    fields = bulk.named_fields(lines, lines.where("line_no = 1"))
    assert [(r.line_no, r.cmplid) for r in fields.collect()] == [(2, "CMPLID")]


def test_jobs_that_commit_at_once(spark):
    """Of concurrent appends one set of rows stays for each segment, and every commit has its own place."""
    table = loads.AppendOnlyTable(spark, STATE_LOG, [], run_folder(spark, "test-at-once"), sequence="seq")
    writes = [("same", i) for i in range(3)] + [(f"other-{i}", i) for i in range(5)]

    def write(job):
        rows = spark.createDataFrame([(f"key {job[0]}", str(job[1]))], "state_key string, state_value string")
        state_jobs.state_upsert(table, rows, job[0])

    with ThreadPoolExecutor(len(writes)) as pool:
        list(pool.map(write, writes))
    rows = table.read().collect()
    assert sorted(r.state_key for r in rows) == sorted({f"key {name}" for name, _ in writes})
    assert len({r.seq for r in rows}) == len(rows) == table.count() == 6


def test_a_small_batch_meets_the_store_without_shuffling_it(spark, sf001):
    store = spark.read.parquet(f"{sf001}/cmpl_store.parquet")
    batch = spark.createDataFrame([("1",), ("none such",), (store.first().cmplid,)], "cmplid string")
    new = ingest.unseen_rows(batch, store, "cmplid")
    known = {r.cmplid for r in store.select("cmplid").collect()}
    assert sorted(r.cmplid for r in new.collect()) == sorted({"1", "none such"} - known)
    reduced = store.select("cmplid").join(staged(batch), "cmplid", "left_semi")
    plan = reduced._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan


def test_complaints_from_files_are_not_stored_again(spark, sf001):
    """After a fallback, neither a second one nor a later answer of the service (made up here) adds its complaints."""
    store = loads.complaint_store(spark, sf001, run_folder(spark, "test-fallback"))
    failed = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), 1, "MAKE", "MODEL", "2020", 500, 3, None)], LOOKUP_RESPONSES)
    header = "|".join(c.upper() for c in COMPLAINT_STORE.fieldNames())
    values = {"cmplid": "f1", "odino": "990001", "maketxt": "MAKE", "modeltxt": "MODEL", "yeartxt": "2020"}
    line = "|".join(values.get(c, "") for c in COMPLAINT_STORE.fieldNames())
    lines = spark.createDataFrame([("f", 1, header), ("f", 2, line), ("f", 3, line.replace("f1|", "f2|"))],
                                  "file_name string, line_no long, line string")
    got = loads.fill_failed_lookups(failed, lines, store, "first").collect()
    assert [(r.cmplid, r.file_cmplid, r.maketxt) for r in got] == [("990001", "f1", "MAKE")]
    assert loads.fill_failed_lookups(failed, lines, store, "second").count() == 0
    answer = spark.createDataFrame([_request(2, 990001)], LOOKUP_RESPONSES)
    assert loads.ingest_complaint_responses(answer, store, "later").count() == 0
