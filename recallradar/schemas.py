"""Explicit schemas of the stored tables and of the lookup-service payloads.

Every read in the library goes through one of these, so nothing is ever
type-inferred and a column never silently changes type between runs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

VEHICLE_KEY = ("maketxt", "modeltxt", "yeartxt")


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, TS = StringType(), LongType(), IntegerType(), BooleanType(), TimestampNTZType()

COMPLAINT_STORE = _struct(
    ("cmplid", S), ("odino", S), ("mfr_name", S), ("maketxt", S), ("modeltxt", S),
    ("yeartxt", S), ("crash", S), ("faildate", S), ("fire", S), ("injured", L),
    ("deaths", L), ("compdesc", S), ("city", S), ("state", S), ("vin", S),
    ("ldate", S), ("miles", L), ("cdescr", S), ("prod_type", S),
)

RECALL_STORE = _struct(
    ("campno", S), ("record_id", L), ("maketxt", S), ("modeltxt", S), ("yeartxt", S),
    ("compname", S), ("mfgname", S), ("rcltypecd", S), ("potaff", L), ("rcdate", S),
    ("desc_defect", S), ("conequence_defect", S), ("corrective_action", S),
)

BULK_FIELDS = (
    "cmplid", "odino", "maketxt", "modeltxt", "yeartxt", "crash", "fire", "injured",
    "deaths", "compdesc", "city", "state", "ldate", "miles", "cdescr",
)

BULK_ROWS = _struct(("file_name", S), ("line_no", L), *[(f, S) for f in BULK_FIELDS])

FILE_LINES = _struct(("file_name", S), ("line_no", L), ("line", S))

LOOKUP_RESPONSES = _struct(
    ("request_id", L), ("run_id", L), ("requested_at", TS), ("watch_rank", I),
    ("maketxt", S), ("modeltxt", S), ("yeartxt", S), ("http_status", I),
    ("attempts", I), ("body", S),
)

LOOKUP_TRIES = _struct(
    ("run_id", L), ("maketxt", S), ("modeltxt", S), ("yeartxt", S), ("try_no", I),
    ("replied_at", TS), ("http_status", I), ("body", S),
)

STATE_LOG = _struct(("seq", L), ("state_key", S), ("state_value", S), ("updated_at", TS))

ALERT_PAYLOADS = _struct(
    ("run_id", L), ("run_ts", TS), ("section", S), ("pos", I), ("maketxt", S),
    ("modeltxt", S), ("yeartxt", S), ("value", S), ("category", S),
)

ALERT_MARKS = _struct(("alert_name", S), ("last_payload_hash", S), ("updated_at", TS))

# The ten complaint columns a loader fills (file layout) and the eleven the API
# loader fills (the file's ten plus the narrative).
LOADED_FILE_COLUMNS = (
    "cmplid", "maketxt", "modeltxt", "yeartxt", "crash", "fire", "injured", "deaths",
    "compdesc", "ldate",
)
LOADED_API_COLUMNS = LOADED_FILE_COLUMNS[:-1] + ("cdescr", "ldate")

# The eight recall columns the recall loader fills.
LOADED_RECALL_COLUMNS = (
    "campno", "maketxt", "modeltxt", "yeartxt", "compname", "desc_defect", "rcdate", "potaff",
)

COMPLAINT_RECORD = _struct(
    ("odiNumber", L), ("manufacturer", S), ("crash", B), ("fire", B),
    ("numberOfInjuries", L), ("numberOfDeaths", L), ("dateOfIncident", S),
    ("dateComplaintFiled", S), ("vin", S), ("components", S), ("summary", S),
)
COMPLAINT_BODY = _struct(("count", L), ("message", S), ("results", ArrayType(COMPLAINT_RECORD)))


def recall_body(campaign_field: str) -> StructType:
    """A recall lookup's body; services differ in the name of the field that holds the campaign number."""
    record = _struct(
        ("Manufacturer", S), (campaign_field, S), ("parkIt", B), ("parkOutSide", B),
        ("overTheAirUpdate", B), ("ReportReceivedDate", S), ("Component", S), ("Summary", S),
        ("Consequence", S), ("Remedy", S), ("ModelYear", S), ("Make", S), ("Model", S),
        ("PotentialUnitsAffected", L),
    )
    return _struct(("Count", L), ("Message", S), ("results", ArrayType(record)))


TABLE_SCHEMAS = {
    "cmpl_store": COMPLAINT_STORE,
    "rcl_store": RECALL_STORE,
    "cmpl_bulk_rows": BULK_ROWS,
    "cmpl_file_lines": FILE_LINES,
    "cmpl_api_responses": LOOKUP_RESPONSES,
    "rcl_api_responses": LOOKUP_RESPONSES,
    "rcl_lookup_tries": LOOKUP_TRIES,
    "etl_state_log": STATE_LOG,
    "alert_payloads": ALERT_PAYLOADS,
    "alert_marks": ALERT_MARKS,
}
