"""Exact near-duplicate join on word shingles by prefix filters under several global orders.

Two documents are similar when the Jaccard similarity of their sets of five-word shingles is at least 80 %.
Take any one order of all shingles: the sets of a similar pair must then share a shingle among the first
``size - required overlap + 1`` of each. That holds under every order, so a pair that fails under one order
is out before its sets are compared.

All orders used begin with the shingles that only one set holds. Those match nothing, so they never leave
the counting step, and a set with too many of them has no partner at all. What differs is the order of the
rest: rarest first, or by one of two hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallradar.llm import exchange
from recallradar.llm.graph import LINKED_SCHEMA, components, linked_members, tiled
from recallradar.llm.rows import carried
from recallradar.llm.texts import CASELESS_CODES, find_words, mix, span_hashes, text_parts
from recallradar.session import run_folder

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Sets in a block of candidates; a tile compares two blocks.
BLOCK_SETS = 256
COLUMNS_AT_ONCE = 1 << 13


def _shingles(part: pa.RecordBatch) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    words = find_words(part.column("text"))
    starts, ends, ranges = words.windows(SHINGLE_WORDS, whole_if_shorter=True)
    hashes = span_hashes(words.hashes(CASELESS_CODES), starts, ends)
    return [np.unique(hashes[a:b]) for a, b in zip(ranges[:-1], ranges[1:], strict=True)]


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).astype(np.int64)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``key``, ``n_shingles`` and ``set_id``, equal for equal sets (null for an empty one)."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            sets = _shingles(part)
            sizes = np.array([len(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(sizes, pa.int64()), pa.array(_set_ids(sets), mask=sizes == 0)],
                names=["key", "n_shingles", "set_id"])

    return docs.select("key", "text").mapInArrow(profile, "key long, n_shingles long, set_id long")


def shared_shingles(docs: DataFrame) -> DataFrame:
    """``set_id`` and ``shared``: its shingles that other sets hold too, each with the number of sets."""
    buckets = exchange.bucket_count(docs.sparkSession)

    def pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            sets = _shingles(part)
            yield exchange.pack(np.repeat(_set_ids(sets), [len(s) for s in sets]), np.concatenate(sets), buckets)

    def count_sets(bucket: pa.Table) -> pa.Table:
        sets, hashes, _ = exchange.unpack(bucket)
        order = np.argsort(hashes)
        sets, hashes = sets[order], hashes[order]
        again = hashes[1:] == hashes[:-1]
        several = np.append(again, False) | np.append(False, again)
        sets, hashes = sets[several], hashes[several]
        order = np.lexsort((sets, hashes))  # equal sets, from copies of a text, count once
        sets, hashes = sets[order], hashes[order]
        new = np.ones(len(sets), bool)
        new[1:] = (sets[1:] != sets[:-1]) | (hashes[1:] != hashes[:-1])
        sets, hashes = sets[new], hashes[new]
        counts = np.diff(np.append(exchange.group_starts(hashes), len(hashes)))
        counts = np.repeat(counts, counts)
        sets, hashes, counts = sets[counts > 1], hashes[counts > 1], counts[counts > 1]
        order = np.argsort(sets, kind="stable")
        return pa.Table.from_batches([exchange.pack(sets[order], hashes[order], buckets, by_key=True, notes=counts[order])])

    packed = docs.select("key", "text").mapInArrow(pack_sets, exchange.PACKED_SCHEMA)
    found = exchange.lists_by_key(packed.groupBy("bucket").applyInArrow(count_sets, exchange.PACKED_SCHEMA))
    return found.select(F.col("key").alias("set_id"), F.arrays_zip(F.col("notes").alias("sets"), F.col("hashes").alias("shingle"))
                        .alias("shared"))


def _candidates(profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per set that may have a partner: ``id`` (its smallest key), ``n_shingles``, ``shared`` (rarest
    first), ``prefix`` (how many of those its filters look at) and ``cluster``.

    Clusters follow from the prefix under the first order: sets that share no such shingle, not even by way
    of others, are never compared.
    """
    sets = profiles.where("set_id is not null").groupBy("set_id").agg(F.min("key").alias("id"),
                                                                      F.first("n_shingles").alias("n_shingles"))
    folder = run_folder(docs.sparkSession, "ngram_join")
    (shared_shingles(docs).join(sets, "set_id")
     .withColumn("prefix", F.expr(f"size(shared) - cast(ceil({SIMILAR_PERCENT} * n_shingles / 100) as int) + 1"))
     .where("prefix > 0 and id is not null")
     .select("id", "n_shingles", "prefix", F.array_sort("shared").alias("shared")).write.parquet(folder))
    sets = docs.sparkSession.read.parquet(folder)
    first = sets.select("id", F.explode(F.expr("transform(slice(shared, 1, prefix), s -> s.shingle)")).alias("shingle"))
    leaders = first.groupBy("shingle").agg(F.min("id").alias("peer"))
    clusters = components(first.join(leaders, "shingle").select("id", "peer"))
    return sets.join(clusters.withColumnRenamed("component", "cluster"), "id")


def _similar_sets(tile: pa.Table) -> pa.Table:
    """The linked sets of a tile: pairs that pass the filter of every order, then by their whole overlap."""
    ids, sizes, prefix, block = (tile.column(c).to_numpy() for c in ("id", "n_shingles", "prefix", "block"))
    lists = tile.column("shared").combine_chunks()
    counts = np.asarray(lists.value_lengths())
    shingle = lists.flatten().field("shingle").to_numpy().astype(np.uint64)
    rarity = lists.flatten().field("sets").to_numpy()
    owner = np.repeat(np.arange(len(ids)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    column = np.unique(shingle, return_inverse=True)[1]

    possible = (block[:, None] != block) if tile.column("low")[0].as_py() != tile.column("high")[0].as_py() \
        else ~np.eye(len(ids), dtype=bool)
    possible &= 100 * np.minimum(sizes[:, None], sizes) >= SIMILAR_PERCENT * np.maximum(sizes[:, None], sizes)
    for order in ((shingle, rarity), (mix(shingle),), (mix(~shingle),)):
        ranked = np.lexsort((*order, owner))
        head = ranked[place < np.repeat(prefix, counts)]
        alive = possible.any(axis=1)
        head = head[alive[owner[head]]]
        possible &= _overlaps(owner[head], column[head], len(ids)) > 0
    rest = np.flatnonzero(possible.any(axis=1)[owner])
    overlap = _overlaps(owner[rest], column[rest], len(ids))
    linked = possible & (100 * overlap >= SIMILAR_PERCENT * (sizes[:, None] + sizes - overlap))
    return pa.table(linked_members(ids, linked))


def _overlaps(owner: np.ndarray, column: np.ndarray, n: int) -> np.ndarray:
    """How many columns each pair of owners shares, by products of slices of their incidence matrix."""
    out = np.zeros((n, n))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    column = np.cumsum(np.append(0, column[1:] != column[:-1])) if len(column) else column
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, (start, start + COLUMNS_AT_ONCE))
        held = np.zeros((n, min(COLUMNS_AT_ONCE, int(column[-1]) + 1 - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        out += held @ held.T
    return out


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links, for every row of ``docs``.

    A-Z compare as a-z. A text of one to four words is a single shingle; one without words has no shingle, is
    linked with nothing and is its own component. Rows of equal texts are linked. A row without a key gets the
    component of its links, if any, else null.
    """
    docs = carried(docs, key, text)
    folder = run_folder(docs.sparkSession, "ngram_join")
    shingle_sets(docs).write.parquet(folder)
    profiles = docs.sparkSession.read.parquet(folder)
    tiles = tiled(_candidates(profiles, docs), ["cluster"], "id", BLOCK_SETS)
    links = tiles.groupBy("cluster", "low", "high").applyInArrow(_similar_sets, LINKED_SCHEMA)
    classes = components(links)
    sets = (profiles.where("set_id is not null").groupBy("set_id").agg(F.min("key").alias("id"))
            .join(classes, "id", "left").select("set_id", F.coalesce("component", "id").alias("component")))
    return (profiles.join(sets, "set_id", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component_id")))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest key.

    Rows without a key stay. Rows that share a key stay or go together; they go when each is linked to a
    smaller key.
    """
    copies = (near_duplicate_groups(docs, key, text).groupBy(key).agg(F.max("component_id").alias("nearest"))
              .where(f"nearest < `{key}`").select(F.col(key).alias("copy")))
    return docs.join(copies, docs[f"`{key}`"] == copies["copy"], "left_anti")
