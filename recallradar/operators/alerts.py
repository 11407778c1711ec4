"""The critical-vehicle alert: payload, fingerprint, gate and message.

A payload is at most five zero-recall vehicles plus ten high-ratio vehicles,
so collecting one payload's lines into an ordered list is bounded by design.
The gate only fires when the fingerprint differs from the one stored last;
an empty payload neither fires nor changes what is stored, so the stored
fingerprint before a run is always the fingerprint of the previous non-empty
payload. Replaying a history therefore needs only ``lag`` over one row per
run, not a sequential loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallradar.operators.risk import (ALERT_RATIO_SQL, ALERT_ZERO_RECALL_SQL, alert_ratio, alert_zero_recall,
                                        by_complaints)
from recallradar.functions.ranking import asc

ALERT_NAME = "critical_vehicle_risk"
ZERO_RECALL, RATIO_RISK = "ZERO_RECALL", "RATIO_RISK"
BULLET, DASH = "•", "—"


def alert_payload(scores: DataFrame) -> DataFrame:
    """Zero-recall lines, then ratio lines, each with its 1-based position and its value as text."""
    zero = alert_zero_recall(scores).withColumn(
        "pos", F.row_number().over(Window.orderBy(*by_complaints())).cast("int"))
    ratio = alert_ratio(scores).withColumn(
        "pos", F.row_number().over(Window.orderBy(F.col("risk_ratio").desc(),
                                                  *asc("maketxt", "modeltxt", "yeartxt"))).cast("int"))
    # Values become text inside each section: '445' for counts, '100.0' for ratios.
    z = zero.select(F.lit(ZERO_RECALL).alias("section"), "pos", "maketxt", "modeltxt", "yeartxt",
                    F.col("total_complaints").cast("string").alias("value"), F.lit(ZERO_RECALL).alias("category"))
    r = ratio.select(F.lit(RATIO_RISK).alias("section"), "pos", "maketxt", "modeltxt", "yeartxt",
                     F.col("risk_ratio").cast("decimal(18,1)").cast("string").alias("value"),
                     F.lit(RATIO_RISK).alias("category"))
    return z.unionByName(r)


def _section_rank(section: Column) -> Column:
    return F.when(section == ZERO_RECALL, 0).when(section == RATIO_RISK, 1).otherwise(2)


def payload_line(df: DataFrame) -> Column:
    return F.concat_ws("-", "maketxt", "modeltxt", "yeartxt", "value", "category")


def fingerprints(payload: DataFrame, group: list[str]) -> DataFrame:
    """Per group: line count and the SHA-256 of the lines joined by '|' in section, pos order.

    The order comes from the rows' section and pos, never from how they are stored or partitioned.
    """
    lines = payload.select(*group, F.struct(_section_rank(F.col("section")).alias("s"), F.col("pos").alias("p"),
                                            payload_line(payload).alias("line")).alias("_l"))
    agg = lines.groupBy(*group).agg(F.count(F.lit(1)).alias("lines"),
                                    F.array_sort(F.collect_list("_l")).alias("_ls"))
    text = F.array_join(F.transform("_ls", lambda x: x["line"]), "|")
    return agg.select(*group, "lines", F.sha2(text, 256).alias("payload_hash"))


def stored_hash(marks: DataFrame, alert_name: str = ALERT_NAME) -> Column:
    """The last stored fingerprint of ``alert_name`` as a scalar (NULL when absent)."""
    return marks.where(F.col("alert_name") == alert_name).select("last_payload_hash").scalar()


def current_alert(payload: DataFrame, marks: DataFrame, alert_name: str = ALERT_NAME) -> DataFrame:
    """One row: the current payload's size and fingerprint against the stored one, and whether it fires."""
    spark = payload.sparkSession
    fp = fingerprints(payload.withColumn("_one", F.lit(1)), ["_one"])
    one = spark.range(1).select(F.lit(1).alias("_one"))
    row = one.join(F.broadcast(fp), "_one", "left").select(
        F.lit(alert_name).alias("alert_name"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"), "payload_hash",
        stored_hash(marks, alert_name).alias("previous_hash"))
    fires = F.col("payload_hash").isNotNull() & ~F.col("payload_hash").eqNullSafe(F.col("previous_hash"))
    return row.withColumn("fires", fires)


def gate_history(run_hashes: DataFrame, initial: Column) -> DataFrame:
    """Replay the gate over runs (``run_id``, ``payload_hash``) in run order, starting from ``initial``."""
    prev = F.lag("payload_hash").over(Window.orderBy("run_id"))
    return (run_hashes.withColumn("_stored", F.coalesce(prev, initial))
            .withColumn("fires", ~F.col("payload_hash").eqNullSafe(F.col("_stored")))
            .drop("_stored"))


def alert_gate_history(payloads: DataFrame, marks: DataFrame, alert_name: str = ALERT_NAME) -> DataFrame:
    fp = fingerprints(payloads, ["run_id", "run_ts"])
    return gate_history(fp, stored_hash(marks, alert_name)).select("run_id", "run_ts", "payload_hash", "fires")


def vehicle_sets(payload: DataFrame, group: list[str]) -> DataFrame:
    """Per group: the SHA-256 of the payload's sorted (section, vehicle) lines, ignoring order and values."""
    lines = payload.select(*group, F.concat_ws("-", "section", "maketxt", "modeltxt", "yeartxt").alias("_v"))
    return (lines.groupBy(*group).agg(F.array_sort(F.collect_set("_v")).alias("_vs"))
            .select(*group, F.sha2(F.array_join("_vs", "|"), 256).alias("vehicle_set_hash")))


def alert_suppression_report(payloads: DataFrame, marks: DataFrame, alert_name: str = ALERT_NAME) -> DataFrame:
    """Replayed gate decisions with whether each firing run named the same vehicles as the run before.

    A run that fires although its set of (section, vehicle) lines equals the previous run's fired
    only because positions or values moved; ``same_vehicles`` marks those candidates for suppression.
    """
    gated = alert_gate_history(payloads, marks, alert_name)
    sets = vehicle_sets(payloads, ["run_id"])
    prev = F.lag("vehicle_set_hash").over(Window.orderBy("run_id"))
    return (gated.join(sets, "run_id")
            .withColumn("same_vehicles", F.coalesce(F.col("vehicle_set_hash") == prev, F.lit(False)))
            .select("run_id", "run_ts", "payload_hash", "vehicle_set_hash", "fires", "same_vehicles"))


def _message_line(section: str) -> Column:
    tail = " complaints, ZERO recalls" if section == ZERO_RECALL else " complaints per recall"
    return F.concat(F.lit(BULLET + " "), F.concat_ws(" ", "maketxt", "modeltxt", "yeartxt"),
                    F.lit(f" {DASH} "), F.col("value"), F.lit(tail))


def message_sections(payload: DataFrame, group: list[str]) -> DataFrame:
    """Per group: the message lines of each section in pos order (an empty list for an empty section)."""
    def section(name: str) -> Column:
        item = F.when(F.col("section") == name, F.struct(F.col("pos").alias("p"), _message_line(name).alias("t")))
        return F.transform(F.array_sort(F.collect_list(item)), lambda x: x["t"])
    return payload.groupBy(*group).agg(section(ZERO_RECALL).alias("zero_recall_lines"),
                                       section(RATIO_RISK).alias("ratio_lines"))


def alert_outbox_messages(payloads: DataFrame, marks: DataFrame, alert_name: str = ALERT_NAME) -> DataFrame:
    fired = alert_gate_history(payloads, marks, alert_name).where("fires")
    sections = message_sections(payloads, ["run_id"])
    return fired.join(sections, "run_id").select("run_id", "run_ts", "payload_hash", "zero_recall_lines",
                                                 "ratio_lines")


def message_text(zero_lines: Column, ratio_lines: Column, run_ts: Column) -> Column:
    """The full message body: a header, the non-empty sections, and the evaluation time."""
    def block(title: str, lines: Column) -> Column:
        return F.when(F.size(lines) > 0, F.concat(F.lit(title + "\n"), F.array_join(lines, "\n")))
    return F.concat_ws("\n\n", F.lit("Critical vehicle risk alert"),
                       block("Zero-recall vehicles with high complaint counts:", zero_lines),
                       block("Vehicles with 100+ complaints per recall:", ratio_lines),
                       F.concat(F.lit("Evaluated at "), F.date_format(run_ts, "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC")))


def recipient_list(text: Column) -> Column:
    """A comma-separated recipient setting as a list of trimmed, non-empty addresses."""
    return F.filter(F.transform(F.split(text, ","), lambda x: F.trim(x)), lambda x: x != "")


_LINE_SQL = "maketxt || '-' || modeltxt || '-' || yeartxt || '-' || value || '-' || category"

ALERT_FINGERPRINTS_SQL = f"""
SELECT run_id, run_ts, CAST(COUNT(*) AS BIGINT) AS lines,
       sha256(string_agg({_LINE_SQL}, '|' ORDER BY CASE section WHEN 'ZERO_RECALL' THEN 0
                                                  WHEN 'RATIO_RISK' THEN 1 ELSE 2 END, pos)) AS payload_hash
FROM alert_payloads GROUP BY run_id, run_ts
"""

ALERT_GATE_HISTORY_SQL = f"""
WITH f AS ({ALERT_FINGERPRINTS_SQL}),
m AS (SELECT last_payload_hash AS h FROM alert_marks WHERE alert_name = 'critical_vehicle_risk')
SELECT run_id, run_ts, payload_hash,
       payload_hash IS DISTINCT FROM COALESCE(LAG(payload_hash) OVER (ORDER BY run_id), (SELECT h FROM m)) AS fires
FROM f
"""

ALERT_OUTBOX_MESSAGES_SQL = f"""
WITH g AS ({ALERT_GATE_HISTORY_SQL}),
l AS (SELECT run_id,
             COALESCE(list('• ' || maketxt || ' ' || modeltxt || ' ' || yeartxt || ' — ' || value
                           || ' complaints, ZERO recalls' ORDER BY pos) FILTER (WHERE section = 'ZERO_RECALL'),
                      []) AS zero_recall_lines,
             COALESCE(list('• ' || maketxt || ' ' || modeltxt || ' ' || yeartxt || ' — ' || value
                           || ' complaints per recall' ORDER BY pos) FILTER (WHERE section = 'RATIO_RISK'),
                      []) AS ratio_lines
      FROM alert_payloads GROUP BY run_id)
SELECT g.run_id, g.run_ts, g.payload_hash, l.zero_recall_lines, l.ratio_lines
FROM g JOIN l USING (run_id) WHERE g.fires
"""

ALERT_PAYLOAD_SQL = f"""
SELECT 'ZERO_RECALL' AS section,
       CAST(ROW_NUMBER() OVER (ORDER BY total_complaints DESC, maketxt, modeltxt, yeartxt) AS INTEGER) AS pos,
       maketxt, modeltxt, yeartxt, CAST(total_complaints AS VARCHAR) AS value, 'ZERO_RECALL' AS category
FROM ({ALERT_ZERO_RECALL_SQL}) z
UNION ALL
SELECT 'RATIO_RISK', CAST(ROW_NUMBER() OVER (ORDER BY risk_ratio DESC, maketxt, modeltxt, yeartxt) AS INTEGER),
       maketxt, modeltxt, yeartxt, CAST(CAST(risk_ratio AS DECIMAL(18,1)) AS VARCHAR), 'RATIO_RISK'
FROM ({ALERT_RATIO_SQL}) r
"""

CRITICAL_VEHICLE_ALERT_SQL = f"""
WITH p AS ({ALERT_PAYLOAD_SQL}),
h AS (SELECT COUNT(*) AS lines,
             CASE WHEN COUNT(*) > 0 THEN sha256(string_agg({_LINE_SQL}, '|' ORDER BY
                  CASE section WHEN 'ZERO_RECALL' THEN 0 ELSE 1 END, pos)) END AS payload_hash FROM p),
m AS (SELECT last_payload_hash AS h FROM alert_marks WHERE alert_name = 'critical_vehicle_risk')
SELECT 'critical_vehicle_risk' AS alert_name, CAST(lines AS BIGINT) AS lines, payload_hash,
       (SELECT h FROM m) AS previous_hash,
       payload_hash IS NOT NULL AND payload_hash IS DISTINCT FROM (SELECT h FROM m) AS fires
FROM h
"""

ALERT_SUPPRESSION_REPORT_SQL = f"""
WITH g AS ({ALERT_GATE_HISTORY_SQL}),
v AS (SELECT run_id, sha256(string_agg(DISTINCT section || '-' || maketxt || '-' || modeltxt || '-' || yeartxt,
                                       '|' ORDER BY section || '-' || maketxt || '-' || modeltxt || '-' || yeartxt))
                    AS vehicle_set_hash
      FROM alert_payloads GROUP BY run_id)
SELECT g.run_id, g.run_ts, g.payload_hash, v.vehicle_set_hash, g.fires,
       COALESCE(v.vehicle_set_hash = LAG(v.vehicle_set_hash) OVER (ORDER BY g.run_id), false) AS same_vehicles
FROM g JOIN v USING (run_id)
"""
