"""Token ids of a corpus in shards, with constant-time access to a document by its key.

A store is a Parquet table with one row per shard. ``payload`` is nothing but the ids of its documents, end
to end, in the order of their keys. A minimal perfect hash maps each key of the shard to a slot of its own;
the slot holds a fingerprint of the key, which tells other keys apart, and where the document lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallradar.llm.texts import mix, slices_of, text_parts
from recallradar.llm.word_tokens import tokenizer_file, word_tokenizer

SHARD = ("part int, first_id long, n_ids long, first_key long, last_key long, id_bytes int, payload binary, keys binary, "
         "seeds binary, fingerprints binary, starts binary, ends binary")
KEYS_PER_SEED = 4


def _slot(keys: np.ndarray, seeds: np.ndarray, slots: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + mix(seeds.astype(np.uint64) + np.uint64(1))) % np.uint64(slots)).astype(np.int64)


def _group(keys: np.ndarray, groups: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Seeds, one per group of about four keys, that send distinct ``keys`` to distinct slots 0 to n - 1.

    Large groups choose first: each takes the first seed that sends all its keys to free slots.
    """
    n = len(keys)
    seeds = np.zeros(-(-n // KEYS_PER_SEED), np.uint32)
    group = _group(keys, len(seeds))
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(len(seeds) + 1))
    free = np.ones(n, bool)
    for g in np.argsort(-np.diff(bounds), kind="stable"):
        own = keys[order[bounds[g]:bounds[g + 1]]]
        tries = np.arange(64)
        while len(own):
            slots = np.sort(_slot(own[None, :], tries[:, None], n), axis=1)
            good = free[slots].all(axis=1) & (np.diff(slots, axis=1) != 0).all(axis=1)
            if good.any():
                seeds[g] = tries[good.argmax()]
                free[slots[good.argmax()]] = False
                break
            tries = tries[-1] + 1 + np.arange(min(2 * len(tries), 1 << 14))
    return seeds


@dataclass
class Shard:
    """A shard's row, read for access by key."""

    ids: np.ndarray
    keys: np.ndarray
    seeds: np.ndarray
    fingerprints: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Shard:
        return cls(np.frombuffer(row["payload"], f"<u{row['id_bytes']}"), np.frombuffer(row["keys"], "<i8"),
                   *(np.frombuffer(row[c], "<u4") for c in ("seeds", "fingerprints", "starts", "ends")))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for a key that the shard does not hold."""
        slots = _slot(keys, self.seeds[_group(keys, len(self.seeds))], len(self.fingerprints))
        return np.where(self.fingerprints[slots] == fingerprint(keys), slots, -1)


def _shard_row(keys: np.ndarray, ids: np.ndarray, bounds: np.ndarray, id_bytes: int) -> dict:
    """Index and payload of documents in key order; rows that repeat a key are one entry."""
    distinct, first = np.unique(keys, return_index=True)
    starts, ends = bounds[first], bounds[np.append(first[1:], len(keys))]
    seeds = perfect_hash(distinct)
    slots = _slot(distinct, seeds[_group(distinct, len(seeds))], len(distinct))
    place = np.argsort(slots)
    return {"n_ids": len(ids), "first_key": int(keys[0]), "last_key": int(keys[-1]), "id_bytes": id_bytes,
            "payload": ids.astype(f"<u{id_bytes}").tobytes(), "keys": distinct.astype("<i8").tobytes(),
            "seeds": seeds.astype("<u4").tobytes(), "fingerprints": fingerprint(distinct)[place].astype("<u4").tobytes(),
            "starts": starts[place].astype("<u4").tobytes(), "ends": ends[place].astype("<u4").tobytes()}


def write_tokens(docs: DataFrame, folder: str, definition: str | None = None, key: str = "doc_id",
                 text: str = "text") -> None:
    """Write the ids of all texts, each with an end id, to a new store in ``folder`` in ascending order of ``key``.

    A null or empty text has the end id only. Rows that repeat a key become one document, one text after the
    other. Rows without a key cannot be looked up and are left out. Ids take two bytes if the vocabulary allows.
    """
    definition = definition or tokenizer_file("word_bpe_49k.json")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = 0
        for part in _whole_keys(text_parts(batches)):
            tokenizer = word_tokenizer(definition)
            ids, bounds = tokenizer.encode(part.column("text"))
            row = _shard_row(part.column("key").to_numpy(), ids, bounds,
                             2 if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else 4)
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "first_id": first_id, **row}], _arrow(SHARD))
            first_id += len(ids)

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text")).where("key is not null")
     .repartitionByRange(n, "key").sortWithinPartitions("key", "text").mapInArrow(shards, SHARD)
     .write.option("compression", "zstd").parquet(folder))


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _whole_keys(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, with those that repeat a key in one batch."""
    held = None
    for part in parts:
        if held is not None:
            part = pa.concat_batches([held, part])
        keys = part.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield part.slice(0, cut)
        held = part.slice(cut)
    if held is not None:
        yield held


def read_documents(spark: SparkSession, folder: str, keys: list[int] | None = None) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit) of the documents in a store, or of those with the given ``keys`` that it holds.

    Only shards whose key range may hold one of ``keys`` are read, and only their ids at the slot of that key.
    """
    rows = spark.read.parquet(folder)
    before = (rows.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
              .select("part", (F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")).alias("before")))
    if keys is not None:
        asked = F.array(*(F.lit(k).cast("long") for k in keys))
        ranges = (rows.select("first_key", "last_key").distinct()
                  .where(F.exists(asked, lambda k: k.between(F.col("first_key"), F.col("last_key")))).collect())
        # plain comparisons, by which Parquet leaves out the payload of other shards
        rows = rows.where(reduce(or_, ((F.col("first_key") == a) & (F.col("last_key") == b) for a, b in ranges), F.lit(False)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                shard = Shard.of(row)
                wanted = shard.keys if keys is None else np.unique(np.array(keys, np.int64))
                slots = shard.find(wanted)
                wanted, slots = wanted[slots >= 0], slots[slots >= 0]
                starts, ends = shard.starts[slots].astype(np.int64), shard.ends[slots].astype(np.int64)
                ids = np.concatenate([shard.ids[a:b] for a, b in zip(starts, ends, strict=True)] or [shard.ids[:0]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted), pa.array(starts + row["first_id"] + row["before"]), pa.array(ends - starts),
                     slices_of(ids.astype("<u4"), np.append(0, np.cumsum(ends - starts)))],
                    names=["key", "start", "n_tokens", "ids"])

    return rows.join(before, "part").mapInArrow(look_up, "key long, start long, n_tokens long, ids binary")
