"""Places in a total order of all rows, without a group or a partition that must hold them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallradar.session import run_folder

#: ``place`` holds the number of the task that sorted a row above these bits, and the row's number in it below.
TASK_BITS = 33


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` sorted by the columns ``order`` (nulls first), with ``place`` (long), which grows with that order.

    The sort is spread over tasks by range. Rows that are equal in ``order`` may be many, so they are spread as
    well. The result is written to the working folder and read again, so that places never change.
    """
    folder = run_folder(rows.sparkSession, "in_order")
    by = [*(F.col(f"`{c}`") for c in order), F.col("place")]
    (rows.withColumn("place", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(folder))
    return rows.sparkSession.read.parquet(folder)


def numbered(rows: DataFrame, group: str, *order: str, name: str = "slot") -> DataFrame:
    """``rows`` with ``name``: their number from 0, without gaps, among the rows of their ``group`` by ``order``.

    ``group`` is a column without nulls. A group may hold most rows: each task numbers its own share, and one
    row per task and group tells how many come before.
    """
    task = F.shiftright("place", TASK_BITS).alias("task")
    placed = in_order(rows, group, *order)
    shares = placed.groupBy(group, task).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select(group, "task", (F.col("first") - F.coalesce(F.sum("rows").over(earlier), F.lit(0))).alias("start"))
    return (placed.select("*", task).join(starts, [group, "task"])
            .withColumn(name, F.col("place") - F.col("start")).drop("task", "place", "start"))
