"""State jobs: the current pipeline state, seeding it, and checking it against the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallradar.operators import state
from recallradar.plans.loads import state_log
from recallradar.schemas import STATE_LOG
from recallradar.session import run_folder
from recallradar.sources.store import AppendOnlyTable
from recallradar.sources.tables import read_table


def state_latest(spark: SparkSession, root: str) -> DataFrame:
    return state.state_latest(read_table(spark, root, "etl_state_log"))


def seed_state(log: AppendOnlyTable, segment: str) -> DataFrame:
    """Append seed writes for absent default keys (none when all are present); return the seeded state."""
    seeded = state.state_seed(state.state_latest(log.read(before=segment)))
    added = seeded.where("seeded")
    if added.limit(1).count() > 0 and not log.is_committed(segment):
        state_upsert(log, added.select("state_key", "state_value"), segment)
    return seeded.select("state_key", "state_value", "seeded")


def state_upsert(log: AppendOnlyTable, updates: DataFrame, segment: str) -> DataFrame:
    """Write (state_key, state_value) pairs to the log as one segment; the last write per key wins.

    Values are text, ``seq`` follows the keys, and ``updated_at`` is the write time. The log continues ``seq``
    in the order of commits, so jobs that write at once never share one.
    """
    writes = (updates.select(F.col("state_key").cast("string"), F.col("state_value").cast("string"))
              .withColumn("seq", F.row_number().over(Window.orderBy("state_key")).cast("long"))
              .withColumn("updated_at", F.localtimestamp()))
    return log.append(writes.select(*STATE_LOG.fieldNames()), segment)


def state_get(latest: DataFrame, key: str):
    """The current value of ``key`` as a scalar column (NULL when the key was never written)."""
    return latest.where(F.col("state_key") == key).select("state_value").scalar()


def state_seed(spark: SparkSession, root: str) -> DataFrame:
    log = state_log(spark, root, run_folder(spark, "state_seed") + "/etl_state_log")
    return seed_state(log, "seed-0001")


def etl_status(spark: SparkSession, root: str) -> DataFrame:
    return state.etl_status(state_latest(spark, root))


def seen_id_merge(spark: SparkSession, root: str) -> DataFrame:
    return state.seen_id_merge(state_latest(spark, root), read_table(spark, root, "cmpl_store"),
                               read_table(spark, root, "rcl_store"))


def recall_load_counter(spark: SparkSession, root: str) -> DataFrame:
    return state.recall_load_counter(state_latest(spark, root), read_table(spark, root, "rcl_store"))
