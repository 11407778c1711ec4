"""Exact top-k search by inner product with a vector-approximation file.

Vectors are cut into blocks, and each block is approximated by one byte per component: the cell that the
component lies in. A scan of the cells bounds every score from both sides. The exact vectors are then read
in order of their bound, best first, until the k-th result cannot be beaten by any vector left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
READ_AT_ONCE = 32
#: Scaled components are held within this bound, so that each fits 64 bits.
LARGEST = 1 << 62
LOWEST_SCORE, HIGHEST_SCORE = -(1 << 63), (1 << 63) - 1


def finite_vectors(rows: DataFrame, key: str, vector: str, *more: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``more`` of the rows whose vector is there, filled and finite throughout."""
    usable = f"size(`{vector}`) > 0 and forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    return rows.where(usable).select(F.col(f"`{key}`").cast("long").alias("id"),
                                     F.col(f"`{vector}`").cast("array<double>").alias("vector"), *more)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """The ``k`` highest scores of each row of ``queries`` among all ``vectors`` with another key.

    Components count as floor(scale * x), so scores are whole numbers; equal scores go to the smaller key.
    A score that does not fit a long counts as the nearest long, and a scaled component beyond 2**62 as 2**62.
    Returns query_id, rank (from 1), the key column and score; fewer than k rows where fewer vectors exist.
    Vectors that are null, empty or hold a null or non-finite component take no part, nor do rows without a
    key; vectors meet only queries of their own length. A repeated row is a candidate each time it occurs.
    """
    data, asked = (finite_vectors(rows, key, vector).where("id is not null") for rows in (vectors, queries))
    blocks = max(1, -(-data.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    mine = "cast(pmod(xxhash64(id), {}) as int)"
    tiles = (data.withColumns({"query": F.lit(False), "block": F.expr(mine.format(blocks)),
                               "query_block": F.explode(F.expr(f"sequence(0, {query_blocks - 1})"))})
             .unionByName(asked.withColumns({"query": F.lit(True), "query_block": F.expr(mine.format(query_blocks)),
                                             "block": F.explode(F.expr(f"sequence(0, {blocks - 1})"))}))
             .withColumn("length", F.size("vector")))

    def search(tile: pa.Table) -> pa.Table:
        return _search_block(tile, k, scale)

    best = (tiles.groupBy("length", "block", "query_block")
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), F.col("vec_id").alias(key), "score"))


def _search_block(tile: pa.Table, k: int, scale: float) -> pa.Table:
    """The best ``k`` vectors of this block for each of its queries."""
    length = tile.column("length")[0].as_py()
    flat = tile.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, length)
    whole = np.clip(np.floor(scale * flat), -LARGEST, LARGEST).astype(np.int64)
    ids, is_query = tile.column("id").to_numpy(), np.asarray(tile.column("query").combine_chunks())
    exact, exact_ids = whole[~is_query], ids[~is_query]
    found: dict[str, list[int]] = {"query_id": [], "vec_id": [], "score": []}
    if len(exact) and is_query.any():
        cells, width = _cells(exact)
        queries = whole[is_query].astype(float)
        floor_score = queries @ (cells.astype(float) * (width + 1)).T
        highest = floor_score + (width * np.maximum(queries, 0).sum(axis=1))[:, None]
        lowest = floor_score + (width * np.minimum(queries, 0).sum(axis=1))[:, None]
        # more than the bounds can be off by, as floating point rounds large sums
        slack = 1 + length * 2.0 ** -50 * _reach(exact, whole[is_query])
        lowest = np.clip(lowest - slack, LOWEST_SCORE, HIGHEST_SCORE)
        highest = np.clip(highest + slack, LOWEST_SCORE, HIGHEST_SCORE)
        for q, query_id in enumerate(ids[is_query]):
            for score, vec_id in _best(whole[is_query][q], exact, exact_ids, query_id, lowest[q], highest[q], k):
                found["query_id"].append(query_id)
                found["vec_id"].append(vec_id)
                found["score"].append(score)
    return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})


def _reach(vectors: np.ndarray, queries: np.ndarray) -> float:
    """No inner product of these, nor any partial sum of one, is larger in size."""
    return vectors.shape[-1] * float(np.abs(vectors).max()) * float(np.abs(queries).max())


def _scores(vectors: np.ndarray, query: np.ndarray) -> list[int]:
    if _reach(vectors, query) < 2.0 ** 62:
        return (vectors @ query).tolist()
    exact = vectors.astype(object) @ query.astype(object)
    return [min(max(score, LOWEST_SCORE), HIGHEST_SCORE) for score in exact.tolist()]


def _cells(exact: np.ndarray) -> tuple[np.ndarray, int]:
    """One signed byte per component, and the width: a component lies in [cell * (width + 1), ... + width]."""
    shift = max(0, int(np.abs(exact).max()).bit_length() - 7)
    return (exact >> shift).astype(np.int8), (1 << shift) - 1


def _best(query, exact, exact_ids, query_id, lowest, highest, k) -> list[tuple[int, int]]:
    others = np.flatnonzero(exact_ids != query_id)
    if len(others) > k:
        certain = np.partition(lowest[others], -k)[-k]  # k vectors reach this score at least
        others = others[highest[others] >= certain]
    others = others[np.argsort(-highest[others])]
    best: list[tuple[int, int]] = []
    for start in range(0, len(others), READ_AT_ONCE):
        if len(best) == k and highest[others[start]] < best[-1][0]:
            break
        read = others[start:start + READ_AT_ONCE]
        best = sorted([*best, *zip(_scores(exact[read], query), exact_ids[read].tolist(), strict=True)],
                      key=lambda hit: (-hit[0], hit[1]))[:k]
    return best
