"""Comparing the members of a group in bounded tiles, and the classes that the links found make up.

A group may hold a third of all rows, so it is dealt to blocks and compared block against block. A tile
reports one row per linked member, never one per pair: its number of links, and a member of the tile that
it is connected to. Classes follow from those rows alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKED_SCHEMA = "id long, links long, peer long"


def tiled(rows: DataFrame, group: list[str], key: str, limit: int) -> DataFrame:
    """Copies of ``rows`` for every pair of blocks of their group: adds low, high and block.

    Blocks hold about ``limit`` rows. A tile is (group, low, high); it holds the rows of both blocks, or of
    one where low = high. Each pair of rows of a group meets in exactly one tile that is to compare it:
    within a block where low = high, across blocks otherwise.
    """
    sizes = rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / limit).cast("int").alias("blocks"))
    return (rows.join(sizes, group)
            .withColumn("block", F.expr(f"cast(pmod(xxhash64(`{key}`), blocks) as int)"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("blocks", "other"))


def linked_members(ids: np.ndarray, linked: np.ndarray) -> dict[str, np.ndarray]:
    """LINKED_SCHEMA columns for a symmetric matrix of links; ``peer`` is one member per connected set."""
    links = linked.sum(axis=1)
    peer = np.full(len(ids), -1)
    for root in np.flatnonzero(links):
        if peer[root] >= 0:
            continue
        reached = frontier = np.arange(len(ids)) == root
        while frontier.any():
            frontier = linked[frontier].any(axis=0) & ~reached
            reached = reached | frontier
        peer[reached] = root
    some = links > 0
    return {"id": ids[some], "links": links[some], "peer": ids[peer[some]]}


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for the ids in ``edges`` (columns id and peer).

    Each round points every id and all its neighbours at the smallest of them, until no edge changes; the
    number of rounds grows with the logarithm of the longest path. A frequent id is pre-aggregated in the
    grouped minimum and may be split in the join.
    """
    edges = _downwards(edges).checkpoint()
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("peer").alias("id"), F.col("id").alias("peer")))
        least = both.groupBy("id").agg(F.min("peer").alias("least")).select("id", F.least("id", "least").alias("least"))
        edges = _downwards(both.join(least, "id").select(F.col("peer").alias("id"), F.col("least").alias("peer"))
                           .unionByName(least.withColumnRenamed("least", "peer"))).checkpoint()
    roots = edges.select(F.col("peer").alias("id"), F.col("peer").alias("component")).distinct()
    return edges.select("id", F.col("peer").alias("component")).unionByName(roots)


def _downwards(edges: DataFrame) -> DataFrame:
    return (edges.where("id != peer")
            .select(F.greatest("id", "peer").alias("id"), F.least("id", "peer").alias("peer")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "peer").cast("decimal(38,0)"))).first())
