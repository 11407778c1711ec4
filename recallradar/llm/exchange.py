"""Bringing equal hashes of a corpus together, and the findings back to their documents, without a row for each.

A task packs its entries, a document's key and a hash each, into one binary row per bucket. Equal hashes
fall into the same bucket, so the group of a bucket sees every document that holds one of its hashes. What
it finds is packed again, by key. An entry costs seven bytes and its share of a key instead of a row; the
number of the bucket supplies the bits that the seven bytes leave out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recallradar.llm.texts import mix

COLUMNS = ("keys", "runs", "hashes", "notes")
PACKED_SCHEMA = "bucket int, keys binary, runs binary, hashes binary, notes binary"
STORED_BYTES = 7
#: What is left of a hash once it has been packed.
STORED_BITS = np.uint64((1 << 8 * STORED_BYTES) - 1)


def bucket_count(spark: SparkSession) -> int:
    """One bucket for each shuffle partition, the number that a session sizes by its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(keys: np.ndarray, hashes: np.ndarray, buckets: int, by_key: bool = False,
         notes: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of PACKED_SCHEMA for entries (key, hash and perhaps a 32-bit note), bucketed by hash or key.

    Equal keys should be neighbours: each run of them is stored once.
    """
    by = mix(keys.astype(np.uint64)) if by_key else hashes
    bucket = ((by >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    bucket, keys, stored = bucket[order], keys[order], hashes[order].astype("<u8").view(np.uint8).reshape(-1, 8)
    cuts = np.append(group_starts(bucket), len(bucket))
    rows: dict[str, list] = {"bucket": [], **{c: [] for c in COLUMNS}}
    for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
        runs = group_starts(keys[start:stop])
        rows["bucket"].append(int(bucket[start]))
        rows["keys"].append(keys[start:stop][runs].astype("<i8").tobytes())
        rows["runs"].append(np.diff(np.append(runs, stop - start)).astype("<u4").tobytes())
        rows["hashes"].append(stored[start:stop, :STORED_BYTES].tobytes())
        rows["notes"].append(b"" if notes is None else notes[order[start:stop]].astype("<u4").tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["bucket"], pa.int32()), *(pa.array(rows[c], pa.binary()) for c in COLUMNS)], names=list(rows))


def unpack(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, stored hash and note (none if none were packed) of every entry of a bucket."""
    joined = {c: b"".join(bucket.column(c).to_pylist()) for c in COLUMNS}
    keys = np.repeat(np.frombuffer(joined["keys"], "<i8"), np.frombuffer(joined["runs"], "<u4"))
    hashes = np.zeros((len(keys), 8), np.uint8)
    hashes[:, :STORED_BYTES] = np.frombuffer(joined["hashes"], np.uint8).reshape(-1, STORED_BYTES)
    return keys, hashes.view("<u8").ravel(), np.frombuffer(joined["notes"], "<u4")


def group_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)


def lists_by_key(packed: DataFrame) -> DataFrame:
    """``key`` with all its ``hashes`` and their ``notes``, for entries packed by key."""
    def lists(bucket: pa.Table) -> pa.Table:
        keys, hashes, notes = unpack(bucket)
        order = np.argsort(keys, kind="stable")
        starts = group_starts(keys[order])
        bounds = pa.array(np.append(starts, len(keys)), pa.int32())
        columns = [pa.array(keys[order][starts]), pa.ListArray.from_arrays(bounds, pa.array(hashes[order].astype(np.int64)))]
        columns.append(pa.ListArray.from_arrays(bounds, pa.array(notes[order].astype(np.int64))) if len(notes)
                       else pa.nulls(len(starts), pa.list_(pa.int64())))
        return pa.table(columns, names=["key", "hashes", "notes"])

    return packed.groupBy("bucket").applyInArrow(lists, "key long, hashes array<long>, notes array<long>")
