"""Near-duplicate embeddings by PCA-ordered tiled comparison.

A rotation to principal axes keeps every inner product and moves most of a vector's length into its first
dimensions. The vectors of a label are dealt to blocks by their first coordinate, in which similar unit vectors
lie close together, so that blocks too far apart never meet. Within a tile the products of the leading dimensions
are summed first. What the rest can still add is at most the product of the two suffix norms, so most pairs are
out after a few dimensions, and only the pairs left are taken further.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from recallradar.llm.graph import LINKED_SCHEMA, components, linked_members
from recallradar.llm.ordering import numbered
from recallradar.llm.vector_search import finite_vectors

SIMILAR_COSINE = 0.93
BLOCK_VECTORS = 1024
#: Dimensions summed before pairs are dropped, as shares of all.
STEPS = (1 / 8, 1 / 4, 1 / 2, 1)
ROUNDING = 1e-9
PAIRS_AT_ONCE = 1 << 16


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthonormal axes (columns) of the most frequent vector length, by falling variance; empty without vectors."""
    length = vectors.agg(F.mode(F.size("vector"))).first()[0]
    if length is None:
        return np.zeros((0, 0))
    equal = vectors.where(F.size("vector") == length).select(array_to_vector("vector").alias("vector"))
    if equal.limit(2).count() < 2:
        return np.eye(length)
    return PCA(k=length, inputCol="vector", outputCol="rotated").fit(equal).pc.toArray()


def _labelled_vectors(rows: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that can be compared, one row per key."""
    labelled = rows.where(f"`{label}` is not null and `{key}` is not null").select(
        F.col(f"`{key}`").alias("id"), F.struct(F.col(f"`{label}`").alias("label"),
                                                F.col(f"`{vector}`").alias("vector")).alias("row"))
    single = labelled.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    return finite_vectors(single, "id", "vector", "label")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = SIMILAR_COSINE, key: str = "vec_id",
                           vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``threshold``, and the classes they make up.

    Returns for every row of ``vectors`` its key, ``n_links`` (rows linked directly), ``component_id`` (the
    smallest key reachable by links, itself included) and ``kept`` (whether it is that one). Vectors that are
    null, empty, zero or hold a null or non-finite component, and rows without a label or key, are linked
    with nothing. Rows that repeat a key count as one vector, the first by value.
    """
    usable = _labelled_vectors(vectors, key, vector, label)
    axes = principal_axes(usable)

    def compare(tile: pa.Table) -> pa.Table:
        return _similar_vectors(tile, axes, threshold)

    links = (_tiles(usable, axes[:, 0] if len(axes) else axes, math.sqrt(max(0.0, 2 - 2 * threshold)))
             .groupBy("group", "low", "high").applyInArrow(compare, LINKED_SCHEMA).checkpoint())
    found = (links.groupBy("id").agg(F.sum("links").alias("links"))
             .join(components(links), "id").withColumnRenamed("id", "linked"))
    own = F.col(f"`{key}`")
    return (vectors.select(own).join(found, own == F.col("linked"), "left")
            .select(own, F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", own).alias("component_id"))
            .withColumn("kept", own.eqNullSafe(F.col("component_id"))))


def _tiles(usable: DataFrame, axis: np.ndarray, reach: float) -> DataFrame:
    """``id`` and ``vector`` once for each tile (``group``, ``low``, ``high``) of two ``block`` numbers, or of one twice.

    Blocks follow the first coordinate of the unit vectors. Those of similar vectors differ by ``reach`` at most, so
    a block meets only the blocks that begin no further than that beyond its end.
    """
    def with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            first = np.zeros(len(batch))
            comparable = np.flatnonzero(np.asarray(vectors.value_lengths()) == len(axis))
            if len(axis) and len(comparable):
                first[comparable] = _unit(vectors.take(pa.array(comparable)).flatten().to_numpy().reshape(-1, len(axis))) @ axis
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("group"), pa.array(first)], names=["id", "group", "first"])

    rows = usable.select("id", F.struct("label", F.size("vector").alias("length")).alias("group"), "vector")
    rows = rows.mapInArrow(with_first, StructType([*rows.schema.fields[:2], StructField("first", DoubleType())]))
    dealt = numbered(rows, "group", "first", "id").withColumn("block", F.expr(f"cast(slot div {BLOCK_VECTORS} as int)"))
    ends = dealt.groupBy("group", "block").agg(F.min("first").alias("least"), F.max("first").alias("most"))
    far = reach + ROUNDING
    each = F.struct("block", "least", "most")
    meets = (F.col("other.least") <= F.col("most") + far) & (F.col("other.most") >= F.col("least") - far)
    near = (ends.join(ends.groupBy("group").agg(F.collect_list(each).alias("others")), "group")
            .withColumn("other", F.explode("others")).where(meets).select("group", "block", F.col("other.block").alias("partner")))
    return usable.select("id", "vector").join(dealt.join(near, ["group", "block"]), "id").select(
        "id", "vector", "group", "block", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1; zeros stay."""
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).tiny)  # else squares may overflow
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny)


def _similar_vectors(tile: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    ids, block = tile.column("id").to_numpy(), tile.column("block").to_numpy()
    unit = tile.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    unit = _unit(unit)
    rotated = unit @ axes if len(axes) == unit.shape[1] else unit
    within = tile.column("low")[0].as_py() == tile.column("high")[0].as_py()
    left = np.arange(len(ids)) if within else np.flatnonzero(block == block.min())
    right = left if within else np.flatnonzero(block != block.min())

    dims = unit.shape[1]
    done = max(1, int(dims * STEPS[0]))
    rest = np.linalg.norm(rotated[:, done:], axis=1)
    partial = rotated[left, :done] @ rotated[right, :done].T
    possible = partial + rest[left][:, None] * rest[right] >= threshold - ROUNDING
    if within:
        possible = np.triu(possible, 1)
    rows, columns = np.nonzero(possible)
    linked = np.zeros((len(ids), len(ids)), bool)
    for start in range(0, len(rows), PAIRS_AT_ONCE):
        r, c = rows[start:start + PAIRS_AT_ONCE], columns[start:start + PAIRS_AT_ONCE]
        a, b, total, at = left[r], right[c], partial[r, c], done
        for share in STEPS[1:-1]:
            upto = max(at, int(dims * share))
            total = total + np.einsum("ij,ij->i", rotated[a, at:upto], rotated[b, at:upto])
            rest = np.linalg.norm(rotated[:, upto:], axis=1)
            alive = total + rest[a] * rest[b] >= threshold - ROUNDING
            a, b, total, at = a[alive], b[alive], total[alive], upto
        same = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold  # the whole cosine of what is left
        linked[a[same], b[same]] = True
    linked |= linked.T
    np.fill_diagonal(linked, False)
    return pa.table(linked_members(ids, linked))
