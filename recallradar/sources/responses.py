"""Lookup-service responses: one logged row per request, holding the raw JSON body.

Bodies are parsed once, with an explicit schema. A body counts only when the
request got HTTP 200 and the text is a complete, valid JSON object; truncated,
HTML or error bodies give no records and are reported by ``failed_lookups``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallradar.functions.text import is_one_json_value
from recallradar.schemas import COMPLAINT_BODY, recall_body

CAMPAIGN_FIELD = "CampaignNumber"

REQUEST_COLUMNS = ("request_id", "run_id", "requested_at", "watch_rank", "maketxt", "modeltxt", "yeartxt",
                   "http_status", "attempts")


def distinct_requests(responses: DataFrame) -> DataFrame:
    """One row per request: a request logged twice is a verbatim copy."""
    return responses.dropDuplicates(["request_id"])


def is_json_object(body: Column) -> Column:
    return F.json_object_keys(body).isNotNull() & is_one_json_value(body)


def usable_body(responses: DataFrame) -> Column:
    return F.coalesce(F.col("http_status") == 200, F.lit(False)) & is_json_object(F.col("body"))


def _records(responses: DataFrame, body_schema: StructType) -> DataFrame:
    """Request columns, ``pos`` (1-based) and ``rec`` for each element of each usable body's results."""
    parsed = (responses.where(usable_body(responses))
              .select(*REQUEST_COLUMNS, F.from_json("body", body_schema).alias("_b")))
    # copies of a request repeat its records, so they are dropped by place, after the bodies are gone
    return parsed.select(*REQUEST_COLUMNS, F.posexplode("_b.results").alias("_pos", "rec")) \
        .withColumn("pos", (F.col("_pos") + 1).cast("int")).drop("_pos").dropDuplicates(["request_id", "pos"])


def complaint_records(responses: DataFrame) -> DataFrame:
    """Every complaint record returned, fields as sent (NULL when absent), with its request columns."""
    return _records(responses, COMPLAINT_BODY)


def recall_records(responses: DataFrame, campaign_field: str = CAMPAIGN_FIELD) -> DataFrame:
    """Every recall record returned, fields as sent (NULL when absent), with its request columns."""
    return _records(responses, recall_body(campaign_field))


def complaint_response_records(responses: DataFrame) -> DataFrame:
    r = complaint_records(responses)
    return r.select(
        "request_id", "pos", F.col("rec.odiNumber").alias("odi_number"), F.col("rec.crash").alias("crash"),
        F.col("rec.fire").alias("fire"), F.col("rec.numberOfInjuries").alias("injuries"),
        F.col("rec.numberOfDeaths").alias("deaths"), F.col("rec.components").alias("components"),
        F.col("rec.summary").alias("summary"), F.col("rec.dateComplaintFiled").alias("date_filed"))


def recall_response_records(responses: DataFrame) -> DataFrame:
    r = recall_records(responses)
    return r.select(
        "request_id", "pos", F.col("rec.CampaignNumber").alias("campaign"), F.col("rec.Make").alias("make"),
        F.col("rec.Model").alias("model"), F.col("rec.ModelYear").alias("model_year"),
        F.col("rec.Component").alias("component"), F.col("rec.Summary").alias("summary"),
        F.col("rec.ReportReceivedDate").alias("received"), F.col("rec.PotentialUnitsAffected").alias("units"),
        F.col("rec.parkIt").alias("park_it"))


def failed_requests(responses: DataFrame, source: str) -> DataFrame:
    """Requests that failed: no response, an HTTP error, or a 200 whose body is not a JSON object."""
    status = F.col("http_status")
    reason = (F.when(status.isNull(), "no_response")
              .when(status != 200, "http_error")
              .when(~is_json_object(F.col("body")), "bad_body"))
    return (distinct_requests(responses).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.lit(source).alias("source"), "request_id", "run_id", "maketxt", "modeltxt", "yeartxt",
                    "http_status", "attempts", "reason"))


def failed_vehicles(responses: DataFrame, source: str) -> DataFrame:
    """Vehicles whose last request failed."""
    last = responses.groupBy("maketxt", "modeltxt", "yeartxt").agg(F.max(F.struct("run_id", "request_id")).alias("last"))
    return (failed_requests(responses, source).join(last.select("last.request_id"), "request_id", "left_semi")
            .select("maketxt", "modeltxt", "yeartxt"))


def failed_lookups(complaint_responses: DataFrame, recall_responses: DataFrame) -> DataFrame:
    return failed_requests(complaint_responses, "complaint").unionByName(failed_requests(recall_responses, "recall"))


_USABLE_SQL = "http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'"

COMPLAINT_RESPONSE_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM cmpl_api_responses WHERE {_USABLE_SQL}),
e AS (SELECT request_id, UNNEST(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i, body FROM r
      WHERE json_type(body, '$.results') = 'ARRAY'),
x AS (SELECT request_id, i, json_extract(body, '$.results[' || i || ']') AS rec FROM e)
SELECT request_id, CAST(i + 1 AS INTEGER) AS pos,
       TRY_CAST(rec->>'odiNumber' AS BIGINT) AS odi_number, TRY_CAST(rec->>'crash' AS BOOLEAN) AS crash,
       TRY_CAST(rec->>'fire' AS BOOLEAN) AS fire, TRY_CAST(rec->>'numberOfInjuries' AS BIGINT) AS injuries,
       TRY_CAST(rec->>'numberOfDeaths' AS BIGINT) AS deaths, rec->>'components' AS components,
       rec->>'summary' AS summary, rec->>'dateComplaintFiled' AS date_filed
FROM x
"""

RECALL_RESPONSE_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM rcl_api_responses WHERE {_USABLE_SQL}),
e AS (SELECT request_id, UNNEST(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i, body FROM r
      WHERE json_type(body, '$.results') = 'ARRAY'),
x AS (SELECT request_id, i, json_extract(body, '$.results[' || i || ']') AS rec FROM e)
SELECT request_id, CAST(i + 1 AS INTEGER) AS pos, rec->>'CampaignNumber' AS campaign, rec->>'Make' AS make,
       rec->>'Model' AS model, rec->>'ModelYear' AS model_year, rec->>'Component' AS component,
       rec->>'Summary' AS summary, rec->>'ReportReceivedDate' AS received,
       TRY_CAST(rec->>'PotentialUnitsAffected' AS BIGINT) AS units, TRY_CAST(rec->>'parkIt' AS BOOLEAN) AS park_it
FROM x
"""


def _failed_sql(table: str, source: str) -> str:
    return f"""
SELECT '{source}' AS source, request_id, run_id, maketxt, modeltxt, yeartxt, http_status, attempts,
       CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status <> 200 THEN 'http_error'
            ELSE 'bad_body' END AS reason
FROM (SELECT DISTINCT ON (request_id) * FROM {table}) r
WHERE http_status IS NULL OR http_status <> 200 OR body IS NULL OR NOT json_valid(body)
   OR json_type(body) <> 'OBJECT'
"""


FAILED_LOOKUPS_SQL = _failed_sql("cmpl_api_responses", "complaint") + " UNION ALL " + \
    _failed_sql("rcl_api_responses", "recall")
