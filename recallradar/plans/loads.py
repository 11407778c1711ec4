"""Ingest jobs: lookup responses and landed bulk files into the complaint and recall stores.

The stores are append-only (``AppendOnlyTable``): the stored table under
``root`` is the base and each load commits one new segment. The segment is the
durable record of what was stored, so the data is written first and state
after it, and a rerun that finds its segment committed writes nothing again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallradar.operators import ingest
from recallradar.schemas import COMPLAINT_STORE, RECALL_STORE, STATE_LOG
from recallradar.session import run_folder, staged
from recallradar.sources import bulk
from recallradar.sources import responses as resp
from recallradar.sources.store import AppendOnlyTable
from recallradar.sources.tables import read_table, table_path


def complaint_store(spark: SparkSession, root: str, segments: str | None = None) -> AppendOnlyTable:
    return AppendOnlyTable(spark, COMPLAINT_STORE, [table_path(root, "cmpl_store")], segments)


def recall_store(spark: SparkSession, root: str, segments: str | None = None) -> AppendOnlyTable:
    return AppendOnlyTable(spark, RECALL_STORE, [table_path(root, "rcl_store")], segments)


def state_log(spark: SparkSession, root: str, segments: str | None = None) -> AppendOnlyTable:
    return AppendOnlyTable(spark, STATE_LOG, [table_path(root, "etl_state_log")], segments, sequence="seq")


# --- read-only views of the incoming data -----------------------------------------------------

def complaint_response_records(spark: SparkSession, root: str) -> DataFrame:
    return resp.complaint_response_records(read_table(spark, root, "cmpl_api_responses"))


def recall_response_records(spark: SparkSession, root: str) -> DataFrame:
    return resp.recall_response_records(read_table(spark, root, "rcl_api_responses"))


def api_complaints_normalized(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_api_complaints(read_table(spark, root, "cmpl_api_responses"))


def file_complaints_normalized(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_file_complaints(read_table(spark, root, "cmpl_bulk_rows"))


def recalls_normalized(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_recalls(read_table(spark, root, "rcl_api_responses"))


def failed_lookups(spark: SparkSession, root: str) -> DataFrame:
    return resp.failed_lookups(read_table(spark, root, "cmpl_api_responses"),
                               read_table(spark, root, "rcl_api_responses"))


def ingest_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run: distinct requests, failed requests, records returned, and complaints new to the store."""
    responses = read_table(spark, root, "cmpl_api_responses")
    requests = responses.groupBy("run_id").agg(F.countDistinct("request_id").alias("requests"))
    failed = resp.failed_requests(responses, "complaint").groupBy("run_id").agg(F.count(F.lit(1)).alias("failed"))
    # Bodies are parsed once; the record counts and the ingest both read the parsed records.
    normalized = staged(ingest.normalize_api_complaints(responses))
    records = normalized.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))
    appended = (ingest.new_from_normalized(normalized, read_table(spark, root, "cmpl_store"))
                .groupBy("run_id").agg(F.count(F.lit(1)).alias("appended")))
    out = requests
    for part in (failed, records, appended):
        out = out.join(part, "run_id", "left")
    return out.select("run_id", "requests", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                              for c in ("failed", "records", "appended")])


def campaign_multi_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns returned for two or more vehicles, which the store keeps for one vehicle only."""
    recs = ingest.normalize_recalls(read_table(spark, root, "rcl_api_responses"))
    multi = (recs.groupBy("campno").agg(F.countDistinct("maketxt", "modeltxt", "yeartxt").alias("vehicles"))
             .where(F.col("vehicles") >= 2))
    present = ingest.present_ids(multi.select("campno"), read_table(spark, root, "rcl_store"), "campno")
    return (multi.join(present.withColumn("in_store", F.lit(True)), "campno", "left")
            .select("campno", "vehicles", F.coalesce("in_store", F.lit(False)).alias("in_store")))


# --- loads that append -------------------------------------------------------------------------

def ingest_complaint_responses(responses: DataFrame, store: AppendOnlyTable, segment: str,
                               failures: AppendOnlyTable | None = None) -> DataFrame:
    """Append the new complaints of ``responses`` as one segment; return the rows appended.

    With ``failures``, the failed and unparseable requests are set aside there first, so a
    failure is kept as such instead of reading as a vehicle without complaints.
    """
    if failures is not None:
        failures.append(resp.failed_requests(responses, "complaint"), segment)
    if store.is_committed(segment):
        return store.read_segment(segment)
    return store.append(ingest.new_api_complaints(responses, store.read(before=segment)), segment)


def ingest_recall_responses(responses: DataFrame, store: AppendOnlyTable, state: AppendOnlyTable | None,
                            segment: str, run_ts: dt.datetime,
                            campaign_field: str = resp.CAMPAIGN_FIELD) -> DataFrame:
    """Append the new campaigns as one segment; only if any were new, record the fetch time and the
    stored campaign count in the state log (after the data write)."""
    if not store.is_committed(segment):
        store.append(ingest.new_recalls(responses, store.read(before=segment), campaign_field), segment)
    appended = store.read_segment(segment)
    if state is not None and not state.is_committed(segment) and store.segment_rows(segment) > 0:
        ts = run_ts.replace(microsecond=0)
        writes = responses.sparkSession.createDataFrame(
            [(1, "last_recall_fetch", ts.isoformat(), ts), (2, "total_recalls_loaded", str(store.count()), ts)], STATE_LOG)
        state.append(writes, segment)
    return appended


def load_bulk_lines(lines: DataFrame, store: AppendOnlyTable, segment: str,
                    quarantine: AppendOnlyTable | None = None) -> DataFrame:
    """Append the new complaints of bulk file lines as one segment; optionally quarantine the rest."""
    lines = staged(lines)  # the files are read and cut into fields once
    known = store.read(before=segment)
    if quarantine is not None:
        quarantine.append(ingest.bulk_load_rejects(lines, known), segment)
    return store.append(ingest.new_file_complaints(lines, known), segment)


def import_complaint_files(lines: DataFrame, store: AppendOnlyTable, segment: str,
                           quarantine: AppendOnlyTable | None = None) -> DataFrame:
    """Append the new complaints of full-layout files, given as raw lines, with all columns of the store.

    Lines that are not appended are set aside in ``quarantine`` with the reason. A rerun appends nothing.
    """
    fields = staged(bulk.named_fields(lines, _first_lines(lines), COMPLAINT_STORE.fieldNames()))
    known = store.read(before=segment)
    if quarantine is not None:
        quarantine.append(ingest.bulk_load_rejects(fields, known), segment)
    return store.append(ingest.new_full_layout_complaints(fields, known), segment)


def fill_failed_lookups(responses: DataFrame, lines: DataFrame, store: AppendOnlyTable, segment: str) -> DataFrame:
    """For vehicles whose last lookup failed, append their complaints from full-layout files as one segment."""
    if not store.is_committed(segment):
        fields = staged(bulk.named_fields(lines, _first_lines(lines), COMPLAINT_STORE.fieldNames()))
        failed = resp.failed_vehicles(responses, "complaint")
        store.append(ingest.fallback_complaints(fields, failed, store.read()), segment)
    return store.read_segment(segment)


def _first_lines(lines: DataFrame) -> DataFrame:
    return lines.where("line_no = 1").select("file_name", "line_no", "line").distinct()


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def complaint_api_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "complaint_api_ingest")
    store = complaint_store(spark, root, work + "/cmpl_store")
    failures = AppendOnlyTable(spark, None, [], work + "/failed_lookups")
    return ingest_complaint_responses(read_table(spark, root, "cmpl_api_responses"), store, "load-0001", failures)


def recall_api_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "recall_api_ingest")
    store = recall_store(spark, root, work + "/rcl_store")
    state = state_log(spark, root, work + "/etl_state_log")
    return ingest_recall_responses(read_table(spark, root, "rcl_api_responses"), store, state, "load-0001", _now())


def bulk_complaint_load(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "bulk_complaint_load")
    store = complaint_store(spark, root, work + "/cmpl_store")
    quarantine = AppendOnlyTable(spark, None, [], work + "/bulk_rejects")
    return load_bulk_lines(read_table(spark, root, "cmpl_bulk_rows"), store, "load-0001", quarantine)


def bulk_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "bulk_load_rejects")
    quarantine = AppendOnlyTable(spark, None, [], work + "/bulk_rejects")
    rejects = ingest.bulk_load_rejects(read_table(spark, root, "cmpl_bulk_rows"), read_table(spark, root, "cmpl_store"))
    return quarantine.append(rejects, "load-0001")


def complaint_file_import(spark: SparkSession, root: str) -> DataFrame:
    """Import the landed full-layout complaint files and return the complaints appended."""
    work = run_folder(spark, "complaint_file_import")
    store = complaint_store(spark, root, work + "/cmpl_store")
    quarantine = AppendOnlyTable(spark, None, [], work + "/file_rejects")
    return import_complaint_files(read_table(spark, root, "cmpl_file_lines"), store, "load-0001", quarantine)


def complaint_lookup_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Store what the service answered, then fill in the vehicles it failed for from the landed files."""
    store = complaint_store(spark, root, run_folder(spark, "complaint_lookup_fallback") + "/cmpl_store")
    responses = read_table(spark, root, "cmpl_api_responses")
    ingest_complaint_responses(responses, store, "load-0001")
    return fill_failed_lookups(responses, read_table(spark, root, "cmpl_file_lines"), store, "fallback-0001")
