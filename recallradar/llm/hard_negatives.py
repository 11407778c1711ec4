"""Hard negatives for contrastive training, from R-trees that are packed by Sort-Tile-Recursive (STR).

All vectors are sorted by label and first component and cut into slabs; each slab is sorted by its second
component and cut into tiles. A tile is one R-tree, packed in the same way by label and its widest components.
The box around the vectors of a node bounds every component, hence every inner product with an anchor from
both sides. Anchors visit a tree with a best-first queue, which leaves out boxes that lie outside the wanted
scores, hold no wanted label, or cannot reach the k-th result any more.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallradar.llm.ordering import numbered
from recallradar.llm.vector_search import HIGHEST_SCORE, LARGEST, LOWEST_SCORE, finite_vectors
from recallradar.session import run_folder

TILE_VECTORS = 8192
#: Anchors that search a tile together.
BLOCK_ANCHORS = 4096
LEAF_VECTORS = 32
CHILDREN = 8
#: A tile's vectors are sorted and cut by label and this many components.
SORTED_COMPONENTS = 3
ANCHORS_AT_ONCE = 256
HITS = "anchor long, positive long, found long, score long"


def str_tiles(vectors: DataFrame, scale: float, key: str, vector: str, label: str) -> DataFrame:
    """All vectors that take part, as floor(scale * x), with their tile.

    Returns ``id``, ``label``, ``vector`` (longs), ``length``, ``tile`` and ``tiles``, the number of tiles for
    vectors of that length. Of rows that repeat a key, the first by value takes part.
    """
    rows = vectors.where(f"`{label}` is not null and `{key}` is not null").select(
        F.col(f"`{key}`").alias("id"), F.struct(F.col(f"`{label}`").cast("long").alias("label"),
                                                F.col(f"`{vector}`").alias("vector")).alias("row"))
    single = finite_vectors(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "id", "vector", "label")
    whole = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)))
    folder = run_folder(vectors.sparkSession, "str_tiles")
    single.select("id", "label", whole.alias("vector"), F.size("vector").alias("length")).write.parquet(folder)
    single = vectors.sparkSession.read.parquet(folder)

    places = single.select("id", "label", "length", F.get("vector", F.lit(0)).alias("first"), F.get("vector", F.lit(1)).alias("second"))
    sizes = (places.groupBy("length").agg(F.count(F.lit(1)).alias("vectors"))
             .withColumn("slabs", F.ceil(F.sqrt(F.ceil(F.col("vectors") / TILE_VECTORS))))
             .withColumn("cuts", F.ceil(F.ceil(F.col("vectors") / TILE_VECTORS) / F.col("slabs"))))
    slabs = (numbered(places, "length", "label", "first", "id", name="rank").join(sizes, "length")
             .withColumn("slab", F.struct("length", F.expr("rank * slabs div vectors").alias("number"))))
    cut = F.least(F.expr("in_slab * slabs * cuts div vectors"), F.col("cuts") - 1)
    found = numbered(slabs, "slab", "second", "id", name="in_slab").select(
        "id", (F.col("slab.number") * F.col("cuts") + cut).alias("tile"), (F.col("slabs") * F.col("cuts")).alias("tiles"))
    return single.join(found, "id")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: float = 256.0, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best-scoring vectors of other labels that come near the positive.

    ``anchors`` holds the keys of the anchors among ``vectors``. Components count as floor(scale * x), and a score
    is an inner product of whole numbers; equal scores go to the smaller key. An anchor's positives are its first
    ``positives`` other vectors of its label. Its negatives for one of them are the first ``negatives`` vectors of
    other labels with a score s where least_percent * p <= 100 * s <= 100 * p, p being the positive's score.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; pairs without such
    a vector have no row. Rows without a key or label take no part, nor do vectors that are null, empty or hold a null
    or non-finite component. Vectors meet only those of their length. A scaled component beyond 2**62 counts as 2**62,
    a score that does not fit a long as the nearest long.
    """
    read = vectors.sparkSession.read.parquet
    folder = run_folder(vectors.sparkSession, "hard_negatives")
    str_tiles(vectors, scale, key, vector, label).write.parquet(f"{folder}/tiles")
    tiles = read(f"{folder}/tiles")
    asked = read(f"{folder}/tiles").join(anchors.select(F.col(f"`{key}`").cast("long").alias("id")).distinct(), "id", "left_semi")
    blocks = max(1, -(-asked.count() // BLOCK_ANCHORS))

    def window(low: Column, high: Column, positive: Column) -> Column:
        return F.struct(positive.cast("long").alias("positive"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    everything = F.array(window(F.lit(LOWEST_SCORE), F.lit(HIGHEST_SCORE), F.lit(None)))
    same = _best(tiles, asked.withColumn("windows", everything), positives, True, blocks)
    same.write.parquet(f"{folder}/positives")
    same = read(f"{folder}/positives")
    score = F.col("score").cast("decimal(38,0)")
    low = F.ceil(score * least_percent / 100)
    near = (same.where("score >= 0").groupBy(F.col("anchor").alias("id"))
            .agg(F.collect_list(window(low, F.col("score"), F.col("found"))).alias("windows")))
    other = _best(tiles, asked.join(near, "id"), negatives, False, blocks)
    known = same.select("anchor", F.col("found").alias("positive"), F.col("score").alias("positive_score"))
    return other.join(known, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def _best(tiles: DataFrame, anchors: DataFrame, k: int, same_label: bool, blocks: int) -> DataFrame:
    """The ``k`` best vectors for every window of every anchor: anchor, positive, found, score and rank.

    Anchors are copied to every tile, in blocks of bounded size; the vectors stay once a block.
    """
    def search(tile: pa.Table, asked: pa.Table) -> pa.Table:
        return _search_tile(tile, asked, k, same_label)

    parts = ["length", "tile", "block"]
    data = tiles.withColumn("block", F.explode(F.expr(f"sequence(0, {blocks - 1})"))).select(*parts, "id", "label", "vector")
    copies = (anchors.withColumn("tile", F.explode(F.expr("sequence(0, tiles - 1)")))
              .withColumn("block", F.expr(f"cast(pmod(xxhash64(id), {blocks}) as int)"))
              .select(*parts, "id", "label", "vector", "windows"))
    hits = data.groupBy(*parts).cogroup(copies.groupBy(*parts)).applyInArrow(search, HITS)
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "found")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


@dataclass
class Tree:
    """An R-tree over packed vectors. Nodes are numbered from the leaves upwards, the root last.

    Leaf i holds vectors ``bounds[i]:bounds[i + 1]``; an inner node has ``children``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray
    children: list[range]
    lowest: np.ndarray
    highest: np.ndarray


def packed_order(columns: list[np.ndarray], leaf: int) -> np.ndarray:
    """STR: sort by the first column, cut into equal slabs, and pack each slab by the columns left."""
    order = np.argsort(columns[0], kind="stable")
    leaves = -(-len(order) // leaf)
    if len(columns) == 1 or leaves <= 1:
        return order
    slabs = int(np.ceil(leaves ** (1 / len(columns))))
    size = -(-leaves // slabs) * leaf  # whole leaves, so that none reaches over two slabs
    return np.concatenate([cut[packed_order([c[cut] for c in columns[1:]], leaf)]
                           for cut in np.split(order, range(size, len(order), size))])


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    spread = np.argsort(-np.ptp(vectors.astype(float), axis=0))[:SORTED_COMPONENTS]
    order = packed_order([labels, *(vectors[:, c] for c in spread)], LEAF_VECTORS)
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    boxed = np.column_stack([labels, vectors])
    starts = np.arange(0, len(ids), LEAF_VECTORS)
    lows, highs = [np.minimum.reduceat(boxed, starts)], [np.maximum.reduceat(boxed, starts)]
    children, first = [], 0
    while len(lows[-1]) > 1:
        below = len(lows[-1])
        cuts = np.arange(0, below, CHILDREN)
        children += [range(first + c, first + min(c + CHILDREN, below)) for c in cuts]
        first += below
        lows.append(np.minimum.reduceat(lows[-1], cuts))
        highs.append(np.maximum.reduceat(highs[-1], cuts))
    return Tree(ids, labels, vectors, np.append(starts, len(ids)), children, np.concatenate(lows), np.concatenate(highs))


def _search_tile(tile: pa.Table, asked: pa.Table, k: int, same_label: bool) -> pa.Table:
    found: list[tuple] = []
    if len(tile) and len(asked):
        tree = build_tree(tile.column("id").to_numpy(), tile.column("label").to_numpy(), _matrix(tile))
        anchors, labels, ids = _matrix(asked), asked.column("label").to_pylist(), asked.column("id").to_pylist()
        windows = asked.column("windows").to_pylist()
        for start in range(0, len(ids), ANCHORS_AT_ONCE):
            lower, upper = _score_bounds(tree, anchors[start:start + ANCHORS_AT_ONCE])
            for i in range(start, min(start + ANCHORS_AT_ONCE, len(ids))):
                search = Search(tree, ids[i], labels[i], anchors[i], lower[i - start], upper[i - start], same_label)
                for wanted in windows[i]:
                    found += [(ids[i], wanted["positive"], -key, score)
                              for score, key in search.best(wanted["low"], wanted["high"], k)]
    columns = list(zip(*found, strict=True)) or [()] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor", "positive", "found", "score"])


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _reach(vectors: np.ndarray, others: np.ndarray) -> float:
    """No inner product of these, nor any partial sum of one, is larger in size."""
    return vectors.shape[-1] * float(np.abs(vectors).max()) * float(np.abs(others).max())


def _score_bounds(tree: Tree, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that any vector in each box can have with each anchor."""
    rising, falling = np.maximum(anchors, 0).astype(float), np.minimum(anchors, 0).astype(float)
    low, high = tree.lowest[:, 1:].astype(float).T, tree.highest[:, 1:].astype(float).T
    reach = _reach(tree.vectors, anchors)
    slack = 0 if reach < 2.0 ** 52 else 1 + reach * anchors.shape[1] * 2.0 ** -50  # sums are rounded beyond 53 bits
    return rising @ low + falling @ high - slack, rising @ high + falling @ low + slack


class Search:
    """One anchor's search of one tree; leaves that several windows reach are scored once."""

    def __init__(self, tree, anchor, label, vector, lower, upper, same_label):
        self.tree, self.anchor, self.vector = tree, anchor, vector
        low, high = tree.lowest[:, 0], tree.highest[:, 0]
        has_wanted = (low <= label) & (label <= high) if same_label else (low != label) | (high != label)
        self.lower, self.upper, self.has_wanted = lower.tolist(), upper.tolist(), has_wanted.tolist()
        self.wanted = (tree.labels == label) == same_label
        self.scored: dict[int, list[tuple[int, int]]] = {}

    def best(self, low: int, high: int, k: int) -> list[tuple[int, int]]:
        """(score, -key) of the ``k`` best wanted vectors with a score from ``low`` to ``high``."""
        leaves = len(self.tree.bounds) - 1
        root = len(self.lower) - 1
        queue, best = [(-self.upper[root], root)], []
        while queue:
            highest, node = heapq.heappop(queue)
            if len(best) == k and -highest < best[0][0]:
                break  # strictly below the k-th, so not even a tie
            if node < leaves:
                for hit in self._leaf(node):
                    if low <= hit[0] <= high:
                        if len(best) < k:
                            heapq.heappush(best, hit)
                        elif hit > best[0]:
                            heapq.heapreplace(best, hit)
                continue
            for child in self.tree.children[node - leaves]:
                if self.has_wanted[child] and self.upper[child] >= low and self.lower[child] <= high:
                    heapq.heappush(queue, (-self.upper[child], child))
        return best

    def _leaf(self, leaf: int) -> list[tuple[int, int]]:
        if leaf not in self.scored:
            own = slice(self.tree.bounds[leaf], self.tree.bounds[leaf + 1])
            keep = self.wanted[own] & (self.tree.ids[own] != self.anchor)
            vectors, ids = self.tree.vectors[own][keep], self.tree.ids[own][keep]
            self.scored[leaf] = list(zip(_scores(vectors, self.vector), (-ids).tolist(), strict=True))
        return self.scored[leaf]


def _scores(vectors: np.ndarray, anchor: np.ndarray) -> list[int]:
    if not len(vectors) or _reach(vectors, anchor) < 2.0 ** 62:
        return (vectors @ anchor).tolist()
    exact = (vectors.astype(object) @ anchor.astype(object)).tolist()  # whole numbers of any size
    return [min(max(score, LOWEST_SCORE), HIGHEST_SCORE) for score in exact]
