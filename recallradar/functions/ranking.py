"""Ordered results: top-k with positions, and positions over unlimited results.

A top-k keeps at most k rows per task before merging (Spark plans
``orderBy().limit(k)`` as a bounded ``TakeOrderedAndProject``), so numbering
those k rows in one window is cheap. An unlimited ranking must not pull every
row into one task: ``with_position`` range-partitions on the order, numbers
rows inside each range, and adds the sizes of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallradar.session import staged


def asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``; optionally numbered from 1 in column ``position``."""
    out = df.orderBy(*order).limit(k)
    if position is not None:
        out = out.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out


def with_position(df: DataFrame, order: Sequence[Column], name: str = "rank",
                  partitions: int | None = None) -> DataFrame:
    """Number every row from 1 in ``order`` (which must be a total order) without a global window.

    Rows are range-partitioned on ``order`` and sorted within each range. The
    row's place inside its range comes from ``monotonically_increasing_id``
    (partition index in the upper bits, record number in the lower 33), which
    after the sort is the row's local position, so no window and no second
    exchange are needed. The numbered rows are written once; the per-range
    sizes (one row per partition) are read from them and broadcast back as
    offsets.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    low_bits = (1 << 33) - 1
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_id", F.monotonically_increasing_id())
                .withColumn("_range", F.shiftright("_id", 33))
                .withColumn("_local", F.col("_id").bitwiseAND(F.lit(low_bits)) + 1)
                .drop("_id"))
    numbered = staged(numbered)
    sizes = numbered.groupBy("_range").agg(F.max("_local").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_range", "_offset")
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_range", "_local", "_offset"))
