"""Normalizing incoming complaint and recall records, and storing each id once.

Incoming batches (a week of responses, a landed file) are small next to the
stores. Two rules make the ingest safe at any size:

* The first record per id wins through a grouped ``min`` over a struct that
  leads with the ordering columns. It aggregates map-side, so an id repeated
  millions of times is reduced in every task before the shuffle; a window
  partitioned by id would send every copy of a hot id to one task.
* New ids are found by way of the store's ids that occur in the batch. Spark can only broadcast the second side
  of these joins, so the store is reduced by the batch first: a small batch then meets it without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallradar.functions.text import empty_to_null, whole_number, whole_number_or_zero
from recallradar.schemas import COMPLAINT_STORE, LOADED_API_COLUMNS, LOADED_FILE_COLUMNS, LOADED_RECALL_COLUMNS, VEHICLE_KEY
from recallradar.session import staged
from recallradar.sources.responses import CAMPAIGN_FIELD, complaint_records, recall_records

# Order in which API records compete for the same id.
API_ORDER = ("run_id", "watch_rank", "request_id", "pos")
# Order in which bulk file lines compete for the same id.
FILE_ORDER = ("file_name", "line_no")


def _yes_no(c: Column) -> Column:
    return F.when(c, F.lit("Y")).otherwise(F.lit("N"))


def normalize_api_complaints(responses: DataFrame) -> DataFrame:
    """Complaint records on the store's columns; the vehicle comes from the request."""
    r = complaint_records(responses).where(F.col("rec.odiNumber").isNotNull())
    return r.select(
        "request_id", "pos", "run_id", "watch_rank",
        F.col("rec.odiNumber").cast("string").alias("cmplid"), "maketxt", "modeltxt", "yeartxt",
        _yes_no(F.col("rec.crash")).alias("crash"), _yes_no(F.col("rec.fire")).alias("fire"),
        F.coalesce(F.col("rec.numberOfInjuries"), F.lit(0).cast("long")).alias("injured"),
        F.coalesce(F.col("rec.numberOfDeaths"), F.lit(0).cast("long")).alias("deaths"),
        F.col("rec.components").alias("compdesc"), F.col("rec.summary").alias("cdescr"),
        F.col("rec.dateComplaintFiled").alias("ldate"))


def normalize_file_complaints(lines: DataFrame) -> DataFrame:
    """Bulk file lines with an id, on the ten loaded columns; empty fields become NULL."""
    has_id = F.col("cmplid").isNotNull() & (F.col("cmplid") != "")
    text = ("cmplid", "maketxt", "modeltxt", "yeartxt", "crash", "fire")
    return lines.where(has_id).select(
        "file_name", "line_no", *[empty_to_null(F.col(c)).alias(c) for c in text],
        whole_number_or_zero(F.col("injured")).alias("injured"),
        whole_number_or_zero(F.col("deaths")).alias("deaths"),
        empty_to_null(F.col("compdesc")).alias("compdesc"), empty_to_null(F.col("ldate")).alias("ldate"))


def normalize_full_layout(lines: DataFrame) -> DataFrame:
    """Lines of full-layout files with an id, on all columns of the complaint store; empty fields become NULL."""
    numbers = {"injured": whole_number_or_zero, "deaths": whole_number_or_zero, "miles": whole_number}
    return lines.where("problem is null and cmplid != ''").select(
        *FILE_ORDER, *[numbers.get(c, empty_to_null)(F.col(c)).alias(c) for c in COMPLAINT_STORE.fieldNames()])


def normalize_recalls(responses: DataFrame, campaign_field: str = CAMPAIGN_FIELD) -> DataFrame:
    """Recall records on the eight loaded columns with the loader's defaults; the vehicle comes from the record.

    ``campaign_field`` is the record's field that holds the campaign number.
    """
    camp = F.col(f"rec.{campaign_field}")
    r = recall_records(responses, campaign_field).where(camp.isNotNull() & (camp != ""))
    return r.select(
        "request_id", "pos", "run_id", "watch_rank", camp.alias("campno"),
        F.coalesce(F.col("rec.Make"), F.lit("UNKNOWN")).alias("maketxt"),
        F.coalesce(F.col("rec.Model"), F.lit("UNKNOWN")).alias("modeltxt"),
        F.coalesce(F.col("rec.ModelYear"), F.lit("9999")).alias("yeartxt"),
        F.coalesce(F.col("rec.Component"), F.lit("")).alias("compname"),
        F.coalesce(F.col("rec.Summary"), F.lit("")).alias("desc_defect"),
        F.coalesce(F.col("rec.ReportReceivedDate"), F.lit("")).alias("rcdate"),
        F.coalesce(F.col("rec.PotentialUnitsAffected"), F.lit(0).cast("long")).alias("potaff"))


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The first row per ``key`` in ``order`` (ascending), as a map-side combinable aggregate."""
    payload = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*payload).alias("_row"))
    return df.groupBy(key).agg(F.min(packed).alias("_w")).select(key, "_w._row.*")


def present_ids(ids: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``ids[key]`` that also occur in ``known[key]``; ``known`` may be much larger."""
    return known.select(key).join(ids.select(key).distinct(), key, "left_semi").distinct()


def unseen_rows(batch: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not in ``known`` (exact match); ``known`` may be much larger.

    The batch is written out first, so that Spark knows its size when it plans the joins.
    """
    batch = staged(batch)
    return batch.join(present_ids(batch, known, key), key, "left_anti")


def new_api_complaints(responses: DataFrame, store: DataFrame) -> DataFrame:
    """Complaints to append: first record per id across the responses, not already stored."""
    return new_from_normalized(normalize_api_complaints(responses), store)


def new_from_normalized(records: DataFrame, store: DataFrame) -> DataFrame:
    """As ``new_api_complaints``, from records already normalized."""
    winners = first_per_key(records, "cmplid", API_ORDER)
    return unseen_rows(winners, store, "cmplid").select(*LOADED_API_COLUMNS, "run_id")


def new_file_complaints(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Complaints to append from bulk file lines: first line per id, not already stored."""
    winners = first_per_key(normalize_file_complaints(lines), "cmplid", FILE_ORDER)
    return unseen_rows(winners, store, "cmplid").select(*LOADED_FILE_COLUMNS)


def new_full_layout_complaints(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Complaints to append from full-layout files: first line per id, not already stored."""
    winners = first_per_key(normalize_full_layout(lines), "cmplid", FILE_ORDER)
    return unseen_rows(winners, store, "cmplid").select(*COMPLAINT_STORE.fieldNames())


def fallback_complaints(lines: DataFrame, failed: DataFrame, store: DataFrame) -> DataFrame:
    """Complaints about ``failed`` vehicles, from full-layout file lines, that the store does not hold under any number.

    The service numbers complaints as the agency does (``odino``, or ``cmplid`` where a file gives none), so they are
    stored under that number, and a later answer of the service adds none of them again. ``file_cmplid`` is the
    number in the file.
    """
    found = (first_per_key(normalize_full_layout(lines), "cmplid", FILE_ORDER).join(failed, list(VEHICLE_KEY), "left_semi")
             .withColumn("agency_no", F.coalesce("odino", "cmplid")))
    numbers = store.select(F.explode(F.array_compact(F.array("cmplid", "odino"))).alias("agency_no"))
    new = unseen_rows(unseen_rows(found, numbers, "agency_no"), store, "cmplid")
    return first_per_key(new.withColumnRenamed("cmplid", "file_cmplid"), "agency_no", FILE_ORDER).select(
        F.col("agency_no").alias("cmplid"), "file_cmplid", *(c for c in LOADED_API_COLUMNS if c != "cmplid"))


def new_recalls(responses: DataFrame, store: DataFrame, campaign_field: str = CAMPAIGN_FIELD) -> DataFrame:
    """Campaigns to append: first record per campaign (so one vehicle per campaign), not already stored."""
    winners = first_per_key(normalize_recalls(responses, campaign_field), "campno", API_ORDER)
    return unseen_rows(winners, store, "campno").select(*LOADED_RECALL_COLUMNS, "run_id")


def bulk_load_rejects(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Every bulk line the load does not append, with the first reason that applies.

    A line whose fields could not be told apart counts with its ``problem`` (see ``sources.bulk.named_fields``).
    """
    no_id = F.coalesce("problem", F.lit("missing_id")) if "problem" in lines.columns else F.lit("missing_id")
    missing = lines.where(F.col("cmplid").isNull() | (F.col("cmplid") == "")) \
        .select("file_name", "line_no", "cmplid", no_id.alias("reason"))
    with_id = lines.where(F.col("cmplid").isNotNull() & (F.col("cmplid") != ""))
    first = first_per_key(with_id.select("cmplid", "file_name", "line_no"), "cmplid", FILE_ORDER) \
        .select("cmplid", F.col("file_name").alias("_ff"), F.col("line_no").alias("_fl"))
    stored = present_ids(with_id, store, "cmplid")
    known = first.join(stored.withColumn("_stored", F.lit(True)), "cmplid", "left")
    tagged = with_id.select("file_name", "line_no", "cmplid").join(known, "cmplid")
    reason = (F.when(F.col("_stored"), F.lit("already_stored"))
              .when((F.col("file_name") != F.col("_ff")) | (F.col("line_no") != F.col("_fl")), "duplicate_line"))
    rest = tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("file_name", "line_no", "cmplid", "reason")
    return missing.unionByName(rest)


API_COMPLAINTS_NORMALIZED_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM cmpl_api_responses
           WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
e AS (SELECT *, UNNEST(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i FROM r
      WHERE json_type(body, '$.results') = 'ARRAY'),
x AS (SELECT *, json_extract(body, '$.results[' || i || ']') AS rec FROM e)
SELECT request_id, CAST(i + 1 AS INTEGER) AS pos, run_id, watch_rank,
       CAST(TRY_CAST(rec->>'odiNumber' AS BIGINT) AS VARCHAR) AS cmplid, maketxt, modeltxt, yeartxt,
       CASE WHEN TRY_CAST(rec->>'crash' AS BOOLEAN) THEN 'Y' ELSE 'N' END AS crash,
       CASE WHEN TRY_CAST(rec->>'fire' AS BOOLEAN) THEN 'Y' ELSE 'N' END AS fire,
       COALESCE(TRY_CAST(rec->>'numberOfInjuries' AS BIGINT), 0) AS injured,
       COALESCE(TRY_CAST(rec->>'numberOfDeaths' AS BIGINT), 0) AS deaths,
       rec->>'components' AS compdesc, rec->>'summary' AS cdescr, rec->>'dateComplaintFiled' AS ldate
FROM x WHERE TRY_CAST(rec->>'odiNumber' AS BIGINT) IS NOT NULL
"""

_WHOLE = "COALESCE(CASE WHEN TRY_CAST({c} AS DOUBLE) = floor(TRY_CAST({c} AS DOUBLE)) " \
         "THEN TRY_CAST(TRY_CAST({c} AS DOUBLE) AS BIGINT) END, 0)"

FILE_COMPLAINTS_NORMALIZED_SQL = f"""
SELECT file_name, line_no, cmplid, NULLIF(maketxt, '') AS maketxt, NULLIF(modeltxt, '') AS modeltxt,
       NULLIF(yeartxt, '') AS yeartxt, NULLIF(crash, '') AS crash, NULLIF(fire, '') AS fire,
       {_WHOLE.format(c='injured')} AS injured, {_WHOLE.format(c='deaths')} AS deaths,
       NULLIF(compdesc, '') AS compdesc, NULLIF(ldate, '') AS ldate
FROM cmpl_bulk_rows WHERE cmplid IS NOT NULL AND cmplid <> ''
"""

RECALLS_NORMALIZED_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM rcl_api_responses
           WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
e AS (SELECT *, UNNEST(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i FROM r
      WHERE json_type(body, '$.results') = 'ARRAY'),
x AS (SELECT *, json_extract(body, '$.results[' || i || ']') AS rec FROM e)
SELECT request_id, CAST(i + 1 AS INTEGER) AS pos, run_id, watch_rank, rec->>'CampaignNumber' AS campno,
       COALESCE(rec->>'Make', 'UNKNOWN') AS maketxt, COALESCE(rec->>'Model', 'UNKNOWN') AS modeltxt,
       COALESCE(rec->>'ModelYear', '9999') AS yeartxt, COALESCE(rec->>'Component', '') AS compname,
       COALESCE(rec->>'Summary', '') AS desc_defect, COALESCE(rec->>'ReportReceivedDate', '') AS rcdate,
       COALESCE(TRY_CAST(rec->>'PotentialUnitsAffected' AS BIGINT), 0) AS potaff
FROM x WHERE rec->>'CampaignNumber' IS NOT NULL AND rec->>'CampaignNumber' <> ''
"""

COMPLAINT_API_INGEST_SQL = f"""
WITH n AS ({API_COMPLAINTS_NORMALIZED_SQL}),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY cmplid ORDER BY run_id, watch_rank, request_id, pos) AS rn FROM n)
SELECT cmplid, maketxt, modeltxt, yeartxt, crash, fire, injured, deaths, compdesc, cdescr, ldate, run_id
FROM f WHERE rn = 1 AND cmplid NOT IN (SELECT cmplid FROM cmpl_store)
"""

RECALL_API_INGEST_SQL = f"""
WITH n AS ({RECALLS_NORMALIZED_SQL}),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY campno ORDER BY run_id, watch_rank, request_id, pos) AS rn FROM n)
SELECT campno, maketxt, modeltxt, yeartxt, compname, desc_defect, rcdate, potaff, run_id
FROM f WHERE rn = 1 AND campno NOT IN (SELECT campno FROM rcl_store)
"""

BULK_COMPLAINT_LOAD_SQL = f"""
WITH n AS ({FILE_COMPLAINTS_NORMALIZED_SQL}),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY cmplid ORDER BY file_name, line_no) AS rn FROM n)
SELECT cmplid, maketxt, modeltxt, yeartxt, crash, fire, injured, deaths, compdesc, ldate
FROM f WHERE rn = 1 AND cmplid NOT IN (SELECT cmplid FROM cmpl_store)
"""

BULK_LOAD_REJECTS_SQL = """
WITH l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY cmplid ORDER BY file_name, line_no) AS rn
           FROM cmpl_bulk_rows WHERE cmplid IS NOT NULL AND cmplid <> '')
SELECT file_name, line_no, cmplid, 'missing_id' AS reason FROM cmpl_bulk_rows
WHERE cmplid IS NULL OR cmplid = ''
UNION ALL
SELECT file_name, line_no, cmplid,
       CASE WHEN cmplid IN (SELECT cmplid FROM cmpl_store) THEN 'already_stored' ELSE 'duplicate_line' END
FROM l WHERE cmplid IN (SELECT cmplid FROM cmpl_store) OR rn > 1
"""

INGEST_BY_RUN_SQL = f"""
WITH q AS (SELECT DISTINCT ON (request_id) * FROM cmpl_api_responses),
req AS (SELECT run_id, COUNT(*) AS requests,
               COUNT(*) FILTER (WHERE CASE WHEN http_status IS NULL OR http_status <> 200 OR body IS NULL
                                             OR NOT json_valid(body) THEN true
                                        ELSE json_type(body) <> 'OBJECT' END) AS failed
        FROM q GROUP BY run_id),
rec AS (SELECT run_id, COUNT(*) AS records FROM ({API_COMPLAINTS_NORMALIZED_SQL}) n GROUP BY run_id),
app AS (SELECT run_id, COUNT(*) AS appended FROM ({COMPLAINT_API_INGEST_SQL}) a GROUP BY run_id)
SELECT req.run_id, CAST(req.requests AS BIGINT) AS requests, CAST(req.failed AS BIGINT) AS failed,
       CAST(COALESCE(rec.records, 0) AS BIGINT) AS records, CAST(COALESCE(app.appended, 0) AS BIGINT) AS appended
FROM req LEFT JOIN rec USING (run_id) LEFT JOIN app USING (run_id)
"""

CAMPAIGN_MULTI_VEHICLE_SQL = f"""
WITH n AS ({RECALLS_NORMALIZED_SQL})
SELECT campno, CAST(COUNT(DISTINCT (maketxt, modeltxt, yeartxt)) AS BIGINT) AS vehicles,
       campno IN (SELECT campno FROM rcl_store) AS in_store
FROM n GROUP BY campno HAVING COUNT(DISTINCT (maketxt, modeltxt, yeartxt)) >= 2
"""

_FULL_LAYOUT_TEXT = ", ".join(
    f"COALESCE(TRY_CAST(TRY_CAST({c} AS DOUBLE) AS BIGINT), 0) AS {c}" if c in ("injured", "deaths")
    else f"TRY_CAST(TRY_CAST({c} AS DOUBLE) AS BIGINT) AS {c}" if c == "miles" else c for c in COMPLAINT_STORE.fieldNames())
_FULL_LAYOUT_FIELDS = ", ".join(
    f"NULLIF(f[NULLIF(list_position(h, '{c.upper()}'), 0)], '') AS {c}" for c in COMPLAINT_STORE.fieldNames())
_FULL_LAYOUT_NEEDED = ", ".join(f"'{c.upper()}'" for c in LOADED_FILE_COLUMNS)
_FILE_COMPLAINTS = f"""
WITH h AS (SELECT file_name, string_split(line, '|') AS h FROM cmpl_file_lines WHERE line_no = 1),
l AS (SELECT file_name, line_no, string_split(line, '|') AS f, h FROM cmpl_file_lines JOIN h USING (file_name)
      WHERE line_no > 1 AND list_has_all(h, [{_FULL_LAYOUT_NEEDED}])),
c AS (SELECT DISTINCT ON (cmplid) * FROM (SELECT file_name, line_no, {_FULL_LAYOUT_FIELDS} FROM l WHERE len(f) <= len(h)) t
      WHERE cmplid IS NOT NULL ORDER BY cmplid, file_name, line_no)
"""
COMPLAINT_FILE_IMPORT_SQL = f"""{_FILE_COMPLAINTS}
SELECT {_FULL_LAYOUT_TEXT} FROM c WHERE cmplid NOT IN (SELECT cmplid FROM cmpl_store)
"""

COMPLAINT_LOOKUP_FALLBACK_SQL = f"""{_FILE_COMPLAINTS},
w AS (SELECT file_name, line_no, COALESCE(odino, cmplid) AS agency_no, {_FULL_LAYOUT_TEXT} FROM c),
q AS (SELECT DISTINCT ON (maketxt, modeltxt, yeartxt) * FROM cmpl_api_responses
      ORDER BY maketxt, modeltxt, yeartxt, run_id DESC, request_id DESC),
v AS (SELECT maketxt, modeltxt, yeartxt FROM q WHERE http_status IS DISTINCT FROM 200 OR body IS NULL
                                                  OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'),
s AS (SELECT cmplid, odino FROM cmpl_store UNION ALL SELECT cmplid, NULL FROM ({COMPLAINT_API_INGEST_SQL}) a)
SELECT DISTINCT ON (agency_no) agency_no AS cmplid, cmplid AS file_cmplid, maketxt, modeltxt, yeartxt, crash, fire,
       injured, deaths, compdesc, cdescr, ldate
FROM w SEMI JOIN v USING (maketxt, modeltxt, yeartxt)
WHERE agency_no NOT IN (SELECT cmplid FROM s) AND agency_no NOT IN (SELECT odino FROM s WHERE odino IS NOT NULL)
  AND cmplid NOT IN (SELECT cmplid FROM s)
ORDER BY agency_no, file_name, line_no
"""
