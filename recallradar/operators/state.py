"""Pipeline state kept as an append-only key/value log.

A write never updates a row: the current value of a key is its write with
the greatest ``seq``. Keys compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from recallradar.functions.text import is_one_json_value

# The four keys a fresh state holds, with their default values.
DEFAULT_STATE = (
    ("last_recall_fetch", "2024-01-01"),
    ("last_complaint_check", "2024-Q4"),
    ("total_recalls_loaded", "0"),
    ("seen_campaign_numbers", "[]"),
)
STATUS_KEYS = ("last_recall_fetch", "total_recalls_loaded")
SEEN_KEYS = (("seen_campaign_numbers", "campaign"), ("seen_odi_numbers", "complaint"))


def state_latest(log: DataFrame) -> DataFrame:
    """The latest write per key: last write wins by ``seq``."""
    w = F.max(F.struct("seq", "state_value", "updated_at")).alias("_w")
    return log.groupBy("state_key").agg(w).select("state_key", "_w.state_value", "_w.updated_at")


def state_seed(latest: DataFrame, defaults=DEFAULT_STATE) -> DataFrame:
    """The current state after adding absent default keys; ``seeded`` marks the keys added now."""
    spark = latest.sparkSession
    seeds = spark.createDataFrame(list(defaults), "state_key string, state_value string")
    added = seeds.join(latest.select("state_key"), "state_key", "left_anti")
    return (latest.select("state_key", "state_value", F.lit(False).alias("seeded"))
            .unionByName(added.withColumn("seeded", F.lit(True))))


def etl_status(latest: DataFrame, keys=STATUS_KEYS) -> DataFrame:
    return latest.where(F.col("state_key").isin(*keys)).select("state_key", "state_value", "updated_at") \
        .orderBy("state_key")


def seen_id_merge(latest: DataFrame, complaints: DataFrame, recalls: DataFrame) -> DataFrame:
    """Ids listed in the state's JSON arrays next to the ids actually stored, one row per (kind, id)."""
    kind = F.when(F.col("state_key") == SEEN_KEYS[0][0], SEEN_KEYS[0][1]).otherwise(SEEN_KEYS[1][1])
    listed = (latest.where(F.col("state_key").isin(*[k for k, _ in SEEN_KEYS]) & is_one_json_value(F.col("state_value")))
              .select(kind.alias("kind"),
                      F.explode(F.from_json("state_value", ArrayType(StringType()))).alias("id"))
              .select("kind", "id", F.lit(True).alias("in_state"), F.lit(False).alias("in_store")))
    stored = (recalls.select(F.lit("campaign").alias("kind"), F.col("campno").alias("id"))
              .unionByName(complaints.select(F.lit("complaint").alias("kind"), F.col("cmplid").alias("id")))
              .select("kind", "id", F.lit(False).alias("in_state"), F.lit(True).alias("in_store")))
    # A union and one grouped pass instead of a full outer join: pre-aggregated on both sides.
    return (listed.unionByName(stored).where(F.col("id").isNotNull())
            .groupBy("kind", "id").agg(F.max("in_state").alias("in_state"), F.max("in_store").alias("in_store")))


def recall_load_counter(latest: DataFrame, recalls: DataFrame) -> DataFrame:
    """The stored campaign count next to the counter kept in state."""
    spark = latest.sparkSession
    trimmed = F.regexp_replace("state_value", r"^\s+|\s+$", "")
    counter = (latest.where(F.col("state_key") == "total_recalls_loaded")
               .select(F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("long")).alias("c")))
    out = spark.range(1).select(
        recalls.agg(F.count(F.lit(1))).scalar().alias("stored_campaigns"),
        counter.scalar().alias("state_counter"))
    return out.withColumn("matches", F.coalesce(F.col("state_counter") == F.col("stored_campaigns"), F.lit(False)))


STATE_LATEST_SQL = """
SELECT state_key, arg_max(state_value, seq) AS state_value, arg_max(updated_at, seq) AS updated_at
FROM etl_state_log GROUP BY state_key
"""

STATE_SEED_SQL = f"""
WITH l AS ({STATE_LATEST_SQL}),
d AS (SELECT * FROM (VALUES ('last_recall_fetch', '2024-01-01'), ('last_complaint_check', '2024-Q4'),
                            ('total_recalls_loaded', '0'), ('seen_campaign_numbers', '[]')) t(state_key, state_value))
SELECT state_key, state_value, false AS seeded FROM l
UNION ALL
SELECT state_key, state_value, true AS seeded FROM d WHERE state_key NOT IN (SELECT state_key FROM l)
"""

ETL_STATUS_SQL = f"""
SELECT state_key, state_value, updated_at FROM ({STATE_LATEST_SQL}) l
WHERE state_key IN ('last_recall_fetch', 'total_recalls_loaded') ORDER BY state_key
"""

SEEN_ID_MERGE_SQL = f"""
WITH l AS ({STATE_LATEST_SQL}),
s AS (SELECT CASE WHEN state_key = 'seen_campaign_numbers' THEN 'campaign' ELSE 'complaint' END AS kind,
             UNNEST(TRY_CAST(state_value AS VARCHAR[])) AS id
      FROM l WHERE state_key IN ('seen_campaign_numbers', 'seen_odi_numbers') AND json_valid(state_value)
        AND json_type(state_value) = 'ARRAY'),
t AS (SELECT 'campaign' AS kind, campno AS id FROM rcl_store UNION ALL
      SELECT 'complaint', cmplid FROM cmpl_store),
a AS (SELECT kind, id, true AS st, false AS so FROM s UNION ALL SELECT kind, id, false, true FROM t)
SELECT kind, id, bool_or(st) AS in_state, bool_or(so) AS in_store FROM a WHERE id IS NOT NULL GROUP BY kind, id
"""

RECALL_LOAD_COUNTER_SQL = f"""
WITH c AS (SELECT CASE WHEN regexp_full_match(trim(state_value, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(state_value, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) END AS v
           FROM ({STATE_LATEST_SQL}) l WHERE state_key = 'total_recalls_loaded')
SELECT (SELECT COUNT(*) FROM rcl_store) AS stored_campaigns, (SELECT v FROM c) AS state_counter,
       COALESCE((SELECT v FROM c) = (SELECT COUNT(*) FROM rcl_store), false) AS matches
"""
