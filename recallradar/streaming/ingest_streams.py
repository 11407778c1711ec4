"""Streaming forms of the loads: landed files are consumed with ``availableNow`` triggers.

Each micro-batch runs the same batch operator against the store as it stands
and commits its result as the store segment ``batch-<epoch>``. Spark replays an
epoch after a restart with the same input, and a replayed epoch whose segment
is already committed writes nothing, so no id is ever appended twice. Ids are
remembered for ever because the store itself is the seen set: there is no
watermark and no growing ``dropDuplicates`` state, and late records are
accepted whatever their dates.

A run takes all files that wait in one micro-batch, since each micro-batch looks
through all that is stored: one for every file would make a backlog's cost grow
with the square of its files. ``files_per_batch`` cuts a backlog up where one
micro-batch should stay small.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from recallradar.functions import scopes
from recallradar.operators import alerts
from recallradar.operators.ingest import first_per_key, unseen_rows
from recallradar.plans import loads
from recallradar.schemas import ALERT_PAYLOADS, COMPLAINT_STORE, LOOKUP_RESPONSES
from recallradar.session import run_folder
from recallradar.sources import bulk, fs
from recallradar.sources.store import AppendOnlyTable

# Ids already counted by the vehicle-count stream, with the vehicle they count for.
COUNTED_IDS = StructType([StructField(c, StringType()) for c in ("cmplid", "maketxt", "modeltxt", "yeartxt")])
# One row per gated run; the message is set on firing runs (the outbox).
GATE_LOG = StructType([StructField("run_id", LongType()), StructField("run_ts", TimestampNTZType()),
                       StructField("payload_hash", StringType()), StructField("fires", BooleanType()),
                       StructField("message", StringType())])


def segment_name(stream_id: str, epoch: int) -> str:
    """A micro-batch's segment: the same when it is replayed, another for every other stream."""
    return f"batch-{stream_id}-{epoch:012d}"


def _run(stream: DataFrame, handle: Callable[[DataFrame, str], None], checkpoint: str) -> None:
    """Call ``handle`` with each micro-batch and its segment name, which holds the id in the stream's checkpoint."""
    def named(batch: DataFrame, epoch: int) -> None:
        stream_id = json.loads(fs.read_text(batch.sparkSession, f"{checkpoint}/metadata"))["id"]
        handle(batch, segment_name(stream_id, epoch))

    query = (stream.writeStream.foreachBatch(named).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _batch_limit(files_per_batch: int | None) -> dict[str, int]:
    """Reader options for micro-batches of so many files; None: of all that wait."""
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def response_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed response files (parquet, whole runs per file, landed in run order) as a stream."""
    return (spark.readStream.schema(LOOKUP_RESPONSES).options(**_batch_limit(files_per_batch))
            .parquet(landing))


def stream_complaint_ingest(spark: SparkSession, landing: str, store: AppendOnlyTable, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Ingest complaint responses as they land; return every row the stream has appended so far."""
    def handle(batch: DataFrame, name: str) -> None:
        loads.ingest_complaint_responses(batch, store, name)
    _run(response_stream(spark, landing, files_per_batch), handle, checkpoint)
    return appended_rows(store)


def stream_recall_ingest(spark: SparkSession, landing: str, store: AppendOnlyTable, state: AppendOnlyTable,
                         checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest recall responses as they land, updating the recall state after each non-empty append."""
    def handle(batch: DataFrame, name: str) -> None:
        run_ts = batch.agg(F.max("requested_at")).first()[0] or dt.datetime(1970, 1, 1)
        loads.ingest_recall_responses(batch, store, state, name, run_ts)
    _run(response_stream(spark, landing, files_per_batch), handle, checkpoint)
    return appended_rows(store)


def stream_bulk_load(spark: SparkSession, landing: str, store: AppendOnlyTable, quarantine: AppendOnlyTable,
                     checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Load bulk complaint files as they land (in file-name order); return every row appended so far."""
    def handle(batch: DataFrame, name: str) -> None:
        lines = bulk.with_line_positions(batch)
        loads.load_bulk_lines(bulk.named_fields(lines, bulk.header_lines(lines)), store, name, quarantine)
    stream = (spark.readStream.schema(bulk.LINE_SCHEMA).options(**bulk.LINE_OPTIONS)
              .options(**_batch_limit(files_per_batch)).csv(landing))
    stream = bulk.file_columns(stream)
    _run(stream, handle, checkpoint)
    return appended_rows(store)


def appended_rows(table: AppendOnlyTable) -> DataFrame:
    """The union of all committed segments of ``table`` (the rows appended beyond its base)."""
    paths = [commit.path for commit in table.commits()]
    if not paths:
        return table.spark.createDataFrame([], table.schema)
    return table.spark.read.parquet(*paths)


def stream_vehicle_counts(spark: SparkSession, landing: str, counted: AppendOnlyTable, checkpoint: str,
                          scope: scopes.Scope = scopes.SCORING, files_per_batch: int | None = None) -> DataFrame:
    """Keep per-vehicle counts of distinct in-scope complaints as the complaint store grows.

    Each batch appends its newly counted ids (with their vehicle) as one
    segment; an id already counted is skipped. An id that several files hold
    counts for the vehicle in the oldest. The running count of a vehicle is the
    number of counted ids it holds, so a restart recounts nothing.
    """
    def handle(batch: DataFrame, name: str) -> None:
        fresh = first_per_key(scope.apply(batch).select("cmplid", "maketxt", "modeltxt", "yeartxt", "landed"),
                              "cmplid", ("landed", "maketxt", "modeltxt", "yeartxt")).drop("landed")
        counted.append(unseen_rows(fresh, counted.read(before=name), "cmplid"), name)

    stream = (spark.readStream.schema(COMPLAINT_STORE).options(**_batch_limit(files_per_batch))
              .parquet(landing).select("*", F.col("_metadata.file_modification_time").alias("landed")))
    _run(stream, handle, checkpoint)
    return (counted.read().groupBy("maketxt", "modeltxt", "yeartxt")
            .agg(F.count(F.lit(1)).alias("total_complaints")))


def vehicle_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Count the complaints per vehicle of the store under ``root``, read as a stream of its files."""
    work = run_folder(spark, "vehicle_counts_stream")
    # a stream takes a pattern where the path may be one file or a folder of files
    return stream_vehicle_counts(spark, f"{root}/{{cmpl_store.parquet}}", counted_ids_table(spark, f"{work}/counted_ids"),
                                 f"{work}/checkpoint")


def stream_alert_gate(spark: SparkSession, landing: str, marks: DataFrame, gate_log: AppendOnlyTable,
                      checkpoint: str, files_per_batch: int | None = None,
                      alert_name: str = alerts.ALERT_NAME) -> DataFrame:
    """Gate weekly payloads as they land; a firing run's outbox message is written with its gate row.

    The stored fingerprint before a batch is the hash of the last run that
    fired in earlier batches (else the marks table), so one write per batch
    carries both the decisions and the new stored state.
    """
    def handle(batch: DataFrame, name: str) -> None:
        earlier = gate_log.read(before=name).where("fires")
        last = earlier.orderBy(F.col("run_id").desc()).limit(1).select("payload_hash")
        initial = F.coalesce(last.scalar(), alerts.stored_hash(marks, alert_name))
        fp = alerts.fingerprints(batch, ["run_id", "run_ts"])
        gated = alerts.gate_history(fp, initial)
        msgs = alerts.message_sections(batch, ["run_id"])
        rows = gated.join(msgs, "run_id", "left").select(
            "run_id", "run_ts", "payload_hash", "fires",
            F.when(F.col("fires"), alerts.message_text(F.col("zero_recall_lines"), F.col("ratio_lines"),
                                                       F.col("run_ts"))).alias("message"))
        gate_log.append(rows, name)

    stream = (spark.readStream.schema(ALERT_PAYLOADS).options(**_batch_limit(files_per_batch))
              .parquet(landing))
    _run(stream, handle, checkpoint)
    return appended_rows(gate_log).select("run_id", "run_ts", "payload_hash", "fires")


def gate_log_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, GATE_LOG, [], folder)


def counted_ids_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, COUNTED_IDS, [], folder)


def stored_fingerprint(gate_log: AppendOnlyTable, marks: DataFrame, alert_name: str = alerts.ALERT_NAME):
    """The fingerprint stored after the stream: the last firing run's hash, else the marks value."""
    spark = marks.sparkSession
    last = appended_rows(gate_log).where("fires").orderBy(F.col("run_id").desc()).limit(1).select("payload_hash")
    return spark.range(1).select(F.coalesce(last.scalar(), alerts.stored_hash(marks, alert_name))
                                 .alias("last_payload_hash")).first()[0]

