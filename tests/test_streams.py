"""Stream forms: equal to the batch result, and unchanged by stops and replayed epochs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from recallradar.operators import alerts, ingest
from recallradar.plans import loads
from recallradar.schemas import ALERT_MARKS, ALERT_PAYLOADS
from recallradar.session import run_folder
from recallradar.sources.tables import read_table
from recallradar.streaming import ingest_streams as streams


def _land(df, folder, groups, first=0):
    """Write ``df`` as one folder per group of runs, in run order."""
    for i, (lo, hi) in enumerate(groups, first):
        df.where(F.col("run_id").between(lo, hi)).coalesce(1).write.parquet(f"{folder}/g{i:04d}")


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_complaint_stream_survives_stop_and_replay(spark, sf001):
    work = run_folder(spark, "test-stream")
    responses = read_table(spark, sf001, "cmpl_api_responses")
    store = loads.complaint_store(spark, sf001, f"{work}/store")
    expected = sorted(ingest.new_api_complaints(responses, read_table(spark, sf001, "cmpl_store")).collect())

    _land(responses, f"{work}/landing", [(0, 40), (41, 80)])
    partial = streams.stream_complaint_ingest(spark, f"{work}/landing/*", store, f"{work}/ckpt").count()
    _land(responses, f"{work}/landing", [(81, 120), (121, 10_000)], first=2)
    # Forget that the last epoch finished, as if the query stopped after its write.
    commits = os.path.join(_local(f"{work}/ckpt"), "commits")
    last = sorted((n for n in os.listdir(commits) if n.isdigit()), key=int)[-1]
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    got = streams.stream_complaint_ingest(spark, f"{work}/landing/*", store, f"{work}/ckpt")
    rows = sorted(got.select(*expected[0].__fields__).collect()) if expected else []
    assert partial <= len(expected)
    assert rows == expected
    assert got.select("cmplid").distinct().count() == got.count()


def test_alert_stream_gates_across_batches(spark):
    work = run_folder(spark, "test-gate-stream")
    rows = []
    for run_id, model in [(1, "A"), (2, "A"), (4, "A"), (5, "B"), (6, "A")]:
        rows.append((run_id, None, "ZERO_RECALL", 1, "ACME", model, "2021", "400", "ZERO_RECALL"))
    payloads = spark.createDataFrame(rows, ALERT_PAYLOADS).withColumn(
        "run_ts", F.to_timestamp(F.lit("2024-01-01 03:30:00")).cast("timestamp_ntz"))
    _land(payloads, f"{work}/landing", [(1, 1), (2, 4), (5, 6)])
    marks = spark.createDataFrame([], ALERT_MARKS)
    log = streams.gate_log_table(spark, f"{work}/log")
    got = {r["run_id"]: r["fires"] for r in
           streams.stream_alert_gate(spark, f"{work}/landing/*", marks, log, f"{work}/ckpt").collect()}
    assert got == {1: True, 2: False, 4: False, 5: True, 6: True}
    batch = {r["run_id"]: r["payload_hash"] for r in alerts.alert_gate_history(payloads, marks).collect()}
    assert streams.stored_fingerprint(log, marks) == batch[6]


def test_bulk_file_read_keeps_line_order(spark):
    """A landed file split across many tasks still ranks lines in file order."""
    from recallradar.schemas import BULK_FIELDS
    from recallradar.sources import bulk
    folder = run_folder(spark, "test-bulk-read")
    local = _local(folder)
    os.makedirs(local, exist_ok=True)
    fields = [f.upper() for f in BULK_FIELDS]
    with open(os.path.join(local, "flat_a.txt"), "w", encoding="latin-1") as out:
        out.write("|".join(fields) + "\n")
        for i in range(20000):
            # Made-up lines; ids repeat every 7 lines, and some narratives start with a quote.
            row = [str(i % 7), "", "ACME", "X ", "2021", "N", "N", "1.0", "", "ENGINE", "", "", "20230101", "",
                   ('"café smoke' if i % 5 == 0 else "text") + f" {i}"]
            out.write("|".join(row) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = bulk.read_complaint_file(spark, folder)
        assert bulk.complaint_file_lines(spark, folder).rdd.getNumPartitions() > 4
        ordered = [r["cdescr"] for r in lines.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(ordered) == 20000
    assert [int(t.rsplit(" ", 1)[1]) for t in ordered] == list(range(20000))
    assert ordered[0] == '"café smoke 0'


def test_the_vehicle_count_stream_goes_on_where_it_stopped(spark):
    work = run_folder(spark, "test-count-restart")
    counted = streams.counted_ids_table(spark, f"{work}/counted")

    def land_and_count(*ids):
        rows = [(i, "ACME", "X", "2021") for i in ids]
        df = spark.createDataFrame(rows, "cmplid string, maketxt string, modeltxt string, yeartxt string")
        df.coalesce(1).write.mode("append").parquet(f"{work}/landing")
        return [r.total_complaints for r in streams.stream_vehicle_counts(spark, f"{work}/landing", counted, f"{work}/ckpt").collect()]

    assert land_and_count("1", "2") == [2]
    assert land_and_count("2", "3") == [3]


def test_waiting_files_are_counted_in_one_batch(spark):
    """Each id once, for the vehicle of the oldest file that holds it, whether files come together or one by one."""
    work = run_folder(spark, "test-count-backlog")
    for age, (ids, model) in enumerate([("123", "Z"), ("34", "Y"), ("1456", "X")]):
        df = spark.createDataFrame([(i, "ACME", model, "2021") for i in ids],
                                   "cmplid string, maketxt string, modeltxt string, yeartxt string")
        df.coalesce(1).write.mode("append").parquet(f"{work}/landing")
        for name in os.listdir(_local(f"{work}/landing")):
            path = os.path.join(_local(f"{work}/landing"), name)
            if os.path.getmtime(path) > 1_000_000:
                os.utime(path, (1000 + age, 1000 + age))
    for files, batches in ((None, 1), (1, 3)):
        counted = streams.counted_ids_table(spark, f"{work}/counted-{files}")
        got = streams.stream_vehicle_counts(spark, f"{work}/landing", counted, f"{work}/ckpt-{files}", files_per_batch=files)
        assert {r.modeltxt: r.total_complaints for r in got.collect()} == {"Z": 3, "Y": 1, "X": 2}
        assert len(counted.commits()) == batches


def test_bulk_columns_go_by_their_names_and_a_restart_appends_nothing_twice(spark):
    from recallradar.plans import loads
    from recallradar.sources.store import AppendOnlyTable
    names = ["CMPLID", "MAKETXT", "MODELTXT", "YEARTXT", "CRASH", "FIRE", "INJURED", "DEATHS", "COMPDESC", "LDATE"]
    values = ["1", "ACME", "X", "2021", "N", "Y", "2", "", "ENGINE", "20230101"]  # a made-up complaint
    files = {"a.txt": [names, values], "b.txt": [[*names[::-1], "EXTRA"], [*["7"] + values[1:]][::-1] + ["?"], ["9"] * 12],
             "c.txt": [names[:-1], ["8", *values[1:-1]]]}
    work = run_folder(spark, "test-bulk-names")
    store = AppendOnlyTable(spark, loads.COMPLAINT_STORE, [], f"{work}/store")
    rejects = AppendOnlyTable(spark, None, [], f"{work}/rejects")
    os.makedirs(_local(f"{work}/landing"), exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(_local(f"{work}/landing"), name), "w", encoding="latin-1") as out:
            out.write("".join("|".join(line) + "\n" for line in lines))
        got = streams.stream_bulk_load(spark, f"{work}/landing", store, rejects, f"{work}/ckpt").collect()
    assert sorted((r.cmplid, r.maketxt, r.fire, r.injured, r.deaths, r.ldate) for r in got) == [
        ("1", "ACME", "Y", 2, 0, "20230101"), ("7", "ACME", "Y", 2, 0, "20230101")]
    assert sorted(r.reason for r in streams.appended_rows(rejects).collect()) == ["too_many_fields", "unusable_file"]
