"""The weekly run and the jobs around its feedback loop.

A weekly run, in order: look up the vehicles of the complaint watch list and
store their new complaints, do the same for the recall watch list and the
campaigns (updating the recall state), publish the six marts, then evaluate
the alert from the published scores and record it in the outbox. Every reply
is logged before its records are stored. Every write is a committed segment
named after the run, so rerunning a run that stopped anywhere redoes only what
is missing: it asks no vehicle and fires no alert twice.

Both lookups take a service (see ``sources.lookup``), or a log of requests made
elsewhere, of which the run's own replies for the listed vehicles count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallradar.operators import alerts, feedback, risk
from recallradar.plans import alerting, loads, publishing
from recallradar.schemas import LOOKUP_RESPONSES, VEHICLE_KEY
from recallradar.session import run_folder
from recallradar.sources import lookup
from recallradar.sources.store import AppendOnlyTable
from recallradar.sources.tables import read_table

KEY = list(VEHICLE_KEY)


def _stores(spark: SparkSession, root: str, warehouse: str):
    return (loads.complaint_store(spark, root, f"{warehouse}/cmpl_store"),
            loads.recall_store(spark, root, f"{warehouse}/rcl_store"),
            loads.state_log(spark, root, f"{warehouse}/etl_state_log"))


def _polled(spark: SparkSession, source: lookup.Service | DataFrame, listed: DataFrame, warehouse: str, kind: str,
            run_id: int) -> DataFrame:
    """The run's replies for the listed vehicles, asked for now if ``source`` is a service."""
    if isinstance(source, DataFrame):
        return source.where(F.col("run_id") == run_id).join(F.broadcast(listed.select(*KEY)), KEY, "left_semi")
    return lookup.logged_replies(source, listed, reply_log(spark, warehouse, kind), run_id, segment_of(run_id))


def reply_log(spark: SparkSession, warehouse: str, kind: str) -> AppendOnlyTable:
    """Every reply of the ``complaint`` or ``recall`` service, run by run."""
    return AppendOnlyTable(spark, LOOKUP_RESPONSES, [], f"{warehouse}/{kind}_replies")


def segment_of(run_id: int) -> str:
    return f"run-{run_id:08d}"


def complaint_step(spark: SparkSession, root: str, warehouse: str, run_id: int,
                   source: lookup.Service | DataFrame) -> DataFrame:
    """Step 1: look up the vehicles on the complaint watch list and store their new complaints."""
    segment = segment_of(run_id)
    cstore, rstore, _ = _stores(spark, root, warehouse)
    scores = risk.risk_scores(risk.vehicle_risk_summary(cstore.read(before=segment), rstore.read(before=segment)))
    polled = _polled(spark, source, risk.complaint_watchlist(scores), warehouse, "complaint", run_id)
    return loads.ingest_complaint_responses(polled, cstore, segment)


def recall_step(spark: SparkSession, root: str, warehouse: str, run_id: int, source: lookup.Service | DataFrame,
                run_ts: dt.datetime) -> DataFrame:
    """Step 2: look up the recall watch list and store its new campaigns, then the recall state."""
    segment = segment_of(run_id)
    cstore, rstore, state = _stores(spark, root, warehouse)
    polled = _polled(spark, source, risk.recall_watchlist(cstore.read()), warehouse, "recall", run_id)
    return loads.ingest_recall_responses(polled, rstore, state, segment, run_ts)


def publish_step(spark: SparkSession, root: str, warehouse: str, run_id: int) -> DataFrame:
    """Step 3: publish the six marts as this run, counting only the complaints stored since the last one."""
    cstore, rstore, _ = _stores(spark, root, warehouse)
    tables = publishing.marts_from_cube(publishing.merged_cube(cstore, warehouse), rstore.read())
    return publishing.publish_marts(tables, warehouse, segment_of(run_id))


def alert_step(spark: SparkSession, root: str, warehouse: str, run_id: int, run_ts: dt.datetime,
               recipients: str = "") -> DataFrame:
    """Step 4: evaluate the alert on this run's published scores and record it in the outbox."""
    segment = segment_of(run_id)
    scores = publishing.read_mart(spark, warehouse, "vehicle_risk_scores", segment)
    outbox = alerting.outbox_table(spark, f"{warehouse}/alert_outbox")
    return alerting.evaluate_alert(alerts.alert_payload(scores), read_table(spark, root, "alert_marks"), outbox,
                                   segment, run_ts, run_id, recipients=recipients)


def run_week(spark: SparkSession, root: str, warehouse: str, run_id: int,
             complaints: lookup.Service | DataFrame, recalls: lookup.Service | DataFrame, run_ts: dt.datetime,
             recipients: str = "") -> DataFrame:
    """Run one week against the stores under ``root`` plus everything already stored in ``warehouse``.

    Each step skips what a stopped earlier attempt of the same run already committed.
    """
    complaint_step(spark, root, warehouse, run_id, complaints)
    recall_step(spark, root, warehouse, run_id, recalls, run_ts)
    counts = publish_step(spark, root, warehouse, run_id)
    decision = alert_step(spark, root, warehouse, run_id, run_ts, recipients)
    stored = zip(("complaints_appended", "recalls_appended"), _stores(spark, root, warehouse), strict=False)
    steps = [(name, store.segment_rows(segment_of(run_id))) for name, store in stored]
    steps += [(f"mart:{r['mart']}", r["row_count"]) for r in counts.collect()]
    steps.append(("alert_fired", int(bool(decision.first()["fires"]))))
    return spark.createDataFrame(
        [(run_id, name, int(n)) for name, n in steps], "run_id long, step string, rows long")


def weekly_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the newest recorded week end to end in a fresh warehouse folder.

    The services answer each vehicle with its newest recorded reply.
    """
    responses = read_table(spark, root, "cmpl_api_responses")
    recall_responses = read_table(spark, root, "rcl_api_responses")
    newest = responses.agg(F.max("run_id"), F.max("requested_at")).first()
    return run_week(spark, root, run_folder(spark, "weekly_run"), int(newest[0]),
                    lookup.recorded_service(responses, pause=0.05), lookup.recorded_service(recall_responses, pause=0.05),
                    newest[1] or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def vehicle_lookup_fetch(spark: SparkSession, root: str, attempts: int = 3, pause: float = 0.05) -> DataFrame:
    """Poll the complaint watch list once per vehicle, with retries and pauses.

    Without network access the transport answers each vehicle with its most
    recent recorded response, so the retry and status handling run exactly as
    they would against the service.
    """
    watch = risk.complaint_watchlist(risk.risk_scores(risk.vehicle_risk_summary(
        read_table(spark, root, "cmpl_store"), read_table(spark, root, "rcl_store"))))
    service = lookup.recorded_service(read_table(spark, root, "cmpl_api_responses"), attempts=attempts, pause=pause)
    return service(watch).drop("fetched_at")


def watchlist_feedback_replay(spark: SparkSession, root: str) -> DataFrame:
    return feedback.watchlist_feedback_replay(read_table(spark, root, "cmpl_api_responses"),
                                              read_table(spark, root, "cmpl_store"), read_table(spark, root, "rcl_store"))


def score_change_alerts(spark: SparkSession, root: str) -> DataFrame:
    return feedback.score_change_alerts(read_table(spark, root, "cmpl_store"), read_table(spark, root, "rcl_store"),
                                        read_table(spark, root, "cmpl_api_responses"))
