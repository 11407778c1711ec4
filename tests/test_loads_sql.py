"""Ingest, state, alert and quality jobs against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from recallradar.operators import alerts, backtest, ingest, quality, state
from recallradar.plans import alerting, loads, publishing, reports, state_jobs
from recallradar.sources import responses
from tests.oracle import assert_same, duck

CASES = {
    "complaint_response_records": (loads.complaint_response_records, responses.COMPLAINT_RESPONSE_RECORDS_SQL, False),
    "recall_response_records": (loads.recall_response_records, responses.RECALL_RESPONSE_RECORDS_SQL, False),
    "failed_lookups": (loads.failed_lookups, responses.FAILED_LOOKUPS_SQL, False),
    "api_complaints_normalized": (loads.api_complaints_normalized, ingest.API_COMPLAINTS_NORMALIZED_SQL, False),
    "file_complaints_normalized": (loads.file_complaints_normalized, ingest.FILE_COMPLAINTS_NORMALIZED_SQL, False),
    "recalls_normalized": (loads.recalls_normalized, ingest.RECALLS_NORMALIZED_SQL, False),
    "complaint_api_ingest": (loads.complaint_api_ingest, ingest.COMPLAINT_API_INGEST_SQL, False),
    "recall_api_ingest": (loads.recall_api_ingest, ingest.RECALL_API_INGEST_SQL, False),
    "bulk_complaint_load": (loads.bulk_complaint_load, ingest.BULK_COMPLAINT_LOAD_SQL, False),
    "bulk_load_rejects": (loads.bulk_load_rejects, ingest.BULK_LOAD_REJECTS_SQL, False),
    "new_recalls_json_export": (publishing.new_recalls_json_export, ingest.RECALL_API_INGEST_SQL, False),
    "complaint_file_import": (loads.complaint_file_import, ingest.COMPLAINT_FILE_IMPORT_SQL, False),
    "complaint_lookup_fallback": (loads.complaint_lookup_fallback, ingest.COMPLAINT_LOOKUP_FALLBACK_SQL, False),
    "complaint_store_merge": (reports.complaint_store_merge, quality.MERGED_COMPLAINTS_SQL, False),
    "risk_score_backtest": (reports.risk_score_backtest, backtest.RISK_SCORE_BACKTEST_SQL, False),
    "state_latest": (state_jobs.state_latest, state.STATE_LATEST_SQL, False),
    "state_seed": (state_jobs.state_seed, state.STATE_SEED_SQL, False),
    "etl_status": (state_jobs.etl_status, state.ETL_STATUS_SQL, True),
    "seen_id_merge": (state_jobs.seen_id_merge, state.SEEN_ID_MERGE_SQL, False),
    "recall_load_counter": (state_jobs.recall_load_counter, state.RECALL_LOAD_COUNTER_SQL, True),
    "alert_fingerprints": (alerting.alert_fingerprints, alerts.ALERT_FINGERPRINTS_SQL, False),
    "alert_gate_history": (alerting.alert_gate_history, alerts.ALERT_GATE_HISTORY_SQL, False),
    "alert_outbox_messages": (alerting.alert_outbox_messages, alerts.ALERT_OUTBOX_MESSAGES_SQL, False),
    "cross_source_duplicates": (None, quality.CROSS_SOURCE_DUPLICATES_SQL, False),
    "complaint_filing_dates": (None, quality.COMPLAINT_FILING_DATES_SQL, False),
}


def _job(name):
    job = CASES[name][0]
    if job is None:
        from recallradar.plans import reports
        from recallradar.operators import quality as q
        return lambda spark, root: getattr(q, name)(reports.complaints(spark, root))
    return job


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_job_matches_sql(spark, request, where, name):
    root = request.getfixturevalue(where)
    _, sql, ordered = CASES[name]
    assert_same(_job(name)(spark, root), duck(root, sql), ordered=ordered)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_alert_suppression_report_matches_sql(spark, request, where):
    root = request.getfixturevalue(where)
    assert_same(alerting.alert_suppression_report(spark, root), duck(root, alerts.ALERT_SUPPRESSION_REPORT_SQL))
