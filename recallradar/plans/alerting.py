"""Alert jobs: this week's payload and gate, and replays over the recorded payload history.

Sending mail is replaced by an outbox table: a firing alert appends one
outbox row holding the message and the new fingerprint in the same write, so
the stored fingerprint can never disagree with what was sent. The last
stored fingerprint per alert is the newest outbox row, else the alert marks
table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

from recallradar.operators import alerts
from recallradar.plans import reports
from recallradar.schemas import ALERT_MARKS
from recallradar.session import run_folder, staged
from recallradar.sources.store import AppendOnlyTable
from recallradar.sources.tables import read_table

OUTBOX = StructType([
    StructField("alert_name", StringType()), StructField("run_id", LongType()),
    StructField("run_ts", TimestampNTZType()), StructField("payload_hash", StringType()),
    StructField("lines", LongType()), StructField("zero_recall_lines", ArrayType(StringType())),
    StructField("ratio_lines", ArrayType(StringType())), StructField("message", StringType()),
    StructField("recipients", ArrayType(StringType())),
])


def outbox_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, OUTBOX, [], folder)


def effective_marks(marks: DataFrame, outbox: AppendOnlyTable, before: str | None = None) -> DataFrame:
    """Last stored fingerprint per alert: the newest outbox row (of segments committed before ``before``)
    wins over the marks table."""
    sent = outbox.read(before=before).select("alert_name", F.col("payload_hash").alias("last_payload_hash"),
                                F.col("run_ts").alias("updated_at"), F.lit(1).alias("_src"), "run_id")
    base = marks.select(*ALERT_MARKS.fieldNames(), F.lit(0).alias("_src"), F.lit(None).cast("long").alias("run_id"))
    w = F.max(F.struct("_src", "run_id", "updated_at", "last_payload_hash")).alias("_w")
    return base.unionByName(sent).groupBy("alert_name").agg(w) \
        .select("alert_name", "_w.last_payload_hash", "_w.updated_at")


def evaluate_alert(payload: DataFrame, marks: DataFrame, outbox: AppendOnlyTable, segment: str,
                   run_ts: dt.datetime, run_id: int | None = None,
                   alert_name: str = alerts.ALERT_NAME, recipients: str = "") -> DataFrame:
    """Gate the payload against the stored fingerprint; when it fires, append the message to the outbox.

    The decision reads only outbox segments committed before ``segment``, so it is
    the same whether or not this run's own row has been written (a rerun
    returns the same decision and writes nothing twice).
    """
    spark = payload.sparkSession
    payload = staged(payload)  # so that the message does not compute the scores again
    outcome = alerts.current_alert(payload, effective_marks(marks, outbox, before=segment), alert_name)
    decision = spark.createDataFrame([outcome.first()], outcome.schema)
    if decision.first()["fires"] and not outbox.is_committed(segment):
        sections = alerts.message_sections(payload.withColumn("_one", F.lit(1)), ["_one"])
        ts = F.lit(run_ts.replace(microsecond=0)).cast("timestamp_ntz")
        row = decision.withColumn("_one", F.lit(1)).join(F.broadcast(sections), "_one").select(
            "alert_name", F.lit(run_id).cast("long").alias("run_id"), ts.alias("run_ts"), "payload_hash", "lines",
            "zero_recall_lines", "ratio_lines",
            alerts.message_text(F.col("zero_recall_lines"), F.col("ratio_lines"), ts).alias("message"),
            alerts.recipient_list(F.lit(recipients)).alias("recipients"))
        outbox.append(row, segment)
    return decision


def alert_payload(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_payload(reports.vehicle_risk_scores(spark, root))


def critical_vehicle_alert(spark: SparkSession, root: str) -> DataFrame:
    outbox = outbox_table(spark, run_folder(spark, "critical_vehicle_alert") + "/alert_outbox")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return evaluate_alert(alert_payload(spark, root), read_table(spark, root, "alert_marks"), outbox, "run-0001", now)


def alert_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return alerts.fingerprints(read_table(spark, root, "alert_payloads"), ["run_id", "run_ts"])


def alert_gate_history(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_gate_history(read_table(spark, root, "alert_payloads"), read_table(spark, root, "alert_marks"))


def alert_outbox_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the replayed history, appended to an outbox table and read back."""
    messages = alerts.alert_outbox_messages(read_table(spark, root, "alert_payloads"),
                                            read_table(spark, root, "alert_marks"))
    outbox = AppendOnlyTable(spark, None, [], run_folder(spark, "alert_outbox_messages") + "/alert_outbox")
    return outbox.append(messages, "history").select("run_id", "run_ts", "payload_hash", "zero_recall_lines",
                                                     "ratio_lines")


def alert_suppression_report(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_suppression_report(read_table(spark, root, "alert_payloads"),
                                           read_table(spark, root, "alert_marks"))
