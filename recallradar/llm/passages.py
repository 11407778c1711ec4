"""Removing passages that an earlier document already holds.

Every window of ``size`` consecutive words is hashed (Rabin-Karp), equal hashes meet in Spark, and each
document learns which of its windows also start in a document with a smaller key. Those windows merge
into maximal intervals, which are cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallradar.llm import exchange
from recallradar.llm.rows import carried, restored
from recallradar.llm.texts import find_words, span_hashes, text_parts

WINDOW_WORDS = 13
ADDED = "n_words long, n_removed long, removed array<struct<first:long,words:long>>"


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``key`` and ``repeated``: the hashes of a document's windows that start in a smaller key as well.

    ``docs`` has columns key (long) and text. Rows without a key are left out.
    """
    buckets = exchange.bucket_count(docs.sparkSession)

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            words = find_words(part.column("text"))
            starts, ends, ranges = words.windows(size)
            yield exchange.pack(np.repeat(part.column("key").to_numpy(), np.diff(ranges)),
                                span_hashes(words.hashes(), starts, ends), buckets)

    def later_copies(bucket: pa.Table) -> pa.Table:
        keys, hashes, _ = exchange.unpack(bucket)
        order = np.argsort(hashes)
        keys, hashes = keys[order], hashes[order]
        starts = exchange.group_starts(hashes)
        first = np.repeat(np.minimum.reduceat(keys, starts), np.diff(np.append(starts, len(keys))))
        keys, hashes = keys[keys > first], hashes[keys > first]
        order = np.argsort(keys, kind="stable")
        return pa.Table.from_batches([exchange.pack(keys[order], hashes[order], buckets, by_key=True)])

    packed = docs.where("key is not null").select("key", "text").mapInArrow(pack_windows, exchange.PACKED_SCHEMA)
    later = packed.groupBy("bucket").applyInArrow(later_copies, exchange.PACKED_SCHEMA)
    return exchange.lists_by_key(later).select("key", F.col("hashes").alias("repeated"))


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS, key: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """``docs`` with each word removed that a window also found in a smaller ``key`` covers.

    Words are runs of bytes other than white space (0x20, 0x09-0x0D) and compare unchanged. Windows are
    judged on the input, so a passage stays in the document with the smallest key only. White space between
    kept words stays as it was. Adds ``n_words`` and ``n_removed`` (long) and ``removed``, the maximal
    intervals (first word, number of words).

    Null and empty texts have no words and stay as they are. Rows that share a key do not remove each
    other's words. A row without a key keeps its text and removes nothing elsewhere.
    """
    whole = carried(docs, key, text)
    joined = whole.join(repeated_windows(whole, size), "key", "left")
    schema = StructType([joined.schema["rest"], joined.schema["text"], *StructType.fromDDL(ADDED).fields])
    arrow_runs = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            words = find_words(part.column("text"))
            texts, repeated = part.column("text"), part.column("repeated")
            removed, runs = np.zeros(len(part), np.int64), [[] for _ in range(len(part))]
            touched = np.flatnonzero(np.asarray(repeated.is_valid()))
            if len(touched):
                starts, ends, ranges = words.windows(size)
                hashes = span_hashes(words.hashes(), starts, ends) & exchange.STORED_BITS
                texts = texts.to_pylist()
                for d in touched:
                    own = np.isin(hashes[ranges[d]:ranges[d + 1]], repeated[d].values.to_numpy().astype(np.uint64))
                    first, end = covered_runs(np.flatnonzero(own), size)
                    removed[d] = (end - first).sum()
                    runs[d] = [{"first": a, "words": b - a} for a, b in zip(first.tolist(), end.tolist(), strict=True)]
                    texts[d] = without_runs(words, d, first, end)
                texts = pa.array(texts, part.column("text").type)
            yield pa.RecordBatch.from_arrays(
                [part.column("rest"), texts, pa.array(np.diff(words.bounds), pa.int64()), pa.array(removed),
                 pa.array(runs, arrow_runs)], names=schema.names)

    return restored(joined.mapInArrow(cut, schema), docs, text, "n_words", "n_removed", "removed")


def covered_runs(windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal word intervals covered by windows of ``size`` words that start at the given ascending words."""
    if not len(windows):
        return windows, windows
    gap = np.flatnonzero(np.diff(windows) > size)
    return windows[np.append(0, gap + 1)], windows[np.append(gap, len(windows) - 1)] + size


def without_runs(words, doc: int, first: np.ndarray, end: np.ndarray) -> str:
    """The document's text without the given word intervals, each cut up to the next kept word."""
    base, stop = words.bounds[doc], words.bounds[doc + 1]
    pieces, at = [], words.texts[doc]
    for a, b in zip(first + base, end + base, strict=True):
        pieces.append(words.data[at:words.starts[a]].tobytes())
        at = words.starts[b] if b < stop else words.ends[b - 1]
    pieces.append(words.data[at:words.texts[doc + 1]].tobytes())
    return b"".join(pieces).decode("utf-8")
