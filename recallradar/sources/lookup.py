"""Calling the agency's lookup service once per watch-list vehicle.

The calls run on executors through ``mapInPandas``: the key list is spread
over ``partitions`` tasks, which bounds how many requests run at once. The
caller supplies the transport (a function of one key row returning
``(status, body)``), so the job itself holds no network client. A failed
attempt (an exception, any status but 200, or a body that is not a JSON object) is retried after a pause;
every vehicle gets one output row with its final status and attempt count,
so a failure is never mistaken for an empty answer.

Tasks can be re-run by Spark, so the result is written to storage once and read from there:
``logged_replies`` keeps every reply of a run in a log, shaped as the ingest reads it, before anything else is
done with it. A run that is repeated finds its replies there and asks no vehicle again.

A *service* is a function from the vehicles to look up (``watch_rank`` and the vehicle key) to one reply each
(the columns of ``FETCH_RESULT``). ``http_service`` asks over the network, ``recorded_service`` answers from a log.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from recallradar.schemas import LOOKUP_RESPONSES, VEHICLE_KEY
from recallradar.sources.store import AppendOnlyTable

Transport = Callable[[object], tuple]
Service = Callable[[DataFrame], DataFrame]
#: Vehicles that one run may ask a service for; request ids are numbered within it.
RUN_REQUESTS = 1 << 20

FETCH_RESULT = StructType([
    StructField("watch_rank", IntegerType()), StructField("maketxt", StringType()),
    StructField("modeltxt", StringType()), StructField("yeartxt", StringType()),
    StructField("http_status", IntegerType()), StructField("attempts", IntegerType()),
    StructField("body", StringType()), StructField("fetched_at", TimestampNTZType()),
])


def succeeded(status, body) -> bool:
    """Whether a reply is HTTP 200 with a complete JSON object."""
    try:
        return status == 200 and isinstance(json.loads(body or ""), dict)
    except ValueError:
        return False


def fetch_one(row, transport: Transport, attempts: int, pause: float, sleep=time.sleep) -> tuple:
    """Call ``transport`` for one key row with retries; return (status, attempts used, body)."""
    status, body, used = None, None, 0
    for used in range(1, attempts + 1):
        try:
            status, body = transport(row)
        except Exception:
            status, body = None, None
        if succeeded(status, body):
            break
        if used < attempts:
            sleep(pause)
    return status, used, body


def fetch_lookups(keys: DataFrame, make_transport: Callable[[], Transport], attempts: int = 3,
                  pause: float = 2.0, spacing: float = 0.0, partitions: int = 4) -> DataFrame:
    """One output row per key row (``watch_rank`` and the vehicle key, plus any columns the transport
    reads) with the final HTTP status, the attempts used, the body and the fetch time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                status, used, body = fetch_one(row, transport, attempts, pause)
                out.append((row.watch_rank, row.maketxt, row.modeltxt, row.yeartxt, status, used, body,
                            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
                if spacing:
                    time.sleep(spacing)
            yield pd.DataFrame(out, columns=FETCH_RESULT.fieldNames()).astype(
                {"http_status": "Int32", "attempts": "Int32", "watch_rank": "Int32"})
    # Ship this module's functions by value, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return keys.repartition(partitions).mapInPandas(run, FETCH_RESULT)


def http_transport(base_url: str, timeout: float = 20.0) -> Transport:
    """A transport that GETs ``base_url`` with make, model and modelYear as query parameters."""
    def call(row) -> tuple:
        query = urllib.parse.urlencode({"make": row.maketxt, "model": row.modeltxt, "modelYear": row.yeartxt})
        try:
            with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, None
    return call


def recorded_transport(row) -> tuple:
    """A transport that answers from a response recorded on the row (``recorded_status``, ``recorded_body``)."""
    status = None if pd.isna(row.recorded_status) else int(row.recorded_status)
    return status, row.recorded_body


def http_service(base_url: str, **options) -> Service:
    """The service at ``base_url``; ``options`` are those of ``fetch_lookups``."""
    return lambda keys: fetch_lookups(keys, lambda: http_transport(base_url), **options)


def recorded_service(replies: DataFrame, **options) -> Service:
    """A service that gives each vehicle its newest reply in ``replies``, a log of requests; none where it has none."""
    newest = (replies.groupBy(*VEHICLE_KEY).agg(F.max(F.struct("run_id", "request_id", "http_status", "body")).alias("reply"))
              .select(*VEHICLE_KEY, F.col("reply.http_status").alias("recorded_status"), F.col("reply.body").alias("recorded_body")))
    return lambda keys: fetch_lookups(keys.join(newest, list(VEHICLE_KEY), "left"), lambda: recorded_transport, **options)


def logged_replies(service: Service, keys: DataFrame, log: AppendOnlyTable, run_id: int, segment: str) -> DataFrame:
    """Ask ``service`` about the vehicles in ``keys`` unless ``segment`` of the log holds its replies already.

    Returns the replies, failed ones included, as logged requests of the run.
    """
    if not log.is_committed(segment):
        asked = service(keys.select("watch_rank", *VEHICLE_KEY)).withColumns({
            "request_id": F.lit(run_id * RUN_REQUESTS) + F.col("watch_rank"), "run_id": F.lit(run_id).cast("long"),
            "requested_at": F.col("fetched_at")})
        log.append(asked.select(*LOOKUP_RESPONSES.fieldNames()), segment)
    return log.read_segment(segment)
