"""Packing tokenized documents into training sequences of equal length and balanced attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallradar.llm.texts import slices_of, text_parts
from recallradar.llm.word_tokens import tokenizer_file, word_tokenizer

SEQUENCE_TOKENS = 2048
#: Attention over n tokens costs about n * n; all other layers about this many times n.
LINEAR_COST = 4096
#: Text that is packed together; each such part wastes less than one sequence.
PART_BYTES = 8 << 20
PIECES = "key long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def assign(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents in the fewest sequences that can hold them: (document, start, length, sequence, offset).

    What exceeds ``capacity`` is cut into full sequences first. The rest goes by descending length to the
    sequence with the lowest cost so far among those with room for it. Where none has room, the document is
    cut to fill the emptiest one.
    """
    full, rest = lengths // capacity, lengths % capacity
    number = 0
    for doc in np.flatnonzero(full):
        for i in range(full[doc]):
            yield doc, i * capacity, capacity, number, 0
            number += 1
    free = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(free))
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(full[doc]) * capacity, int(rest[doc])
        while left:
            best = int(np.where(free >= left, cost, np.inf).argmin())
            if free[best] < left:
                best = int(free.argmax())
            length = min(left, int(free[best]))
            yield doc, start, length, number + best, capacity - int(free[best])
            free[best] -= length
            cost[best] += LINEAR_COST * length + length * length
            start, left = start + length, left - length


def pack_documents(docs: DataFrame, definition: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every document: its key, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    A document is its ids by the tokenizer ``definition`` and an end id, so that a null or empty text has one
    id. Every row is packed, also those that repeat a key or have none. Tasks pack the documents they read,
    in parts, without a shuffle; sequence ids are unique but leave gaps.
    """
    definition = definition or tokenizer_file("word_bpe_49k.json")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        for part in text_parts(batches, limit=PART_BYTES):
            ids, bounds = word_tokenizer(definition).encode(part.column("text"))
            lengths = np.diff(bounds)
            doc, start, length, sequence, offset = np.array(list(assign(lengths, capacity)), np.int64).T
            order = np.lexsort((start, doc))  # in the order of the ids, so that pieces are slices of them
            doc, start, length, sequence, offset = (x[order] for x in (doc, start, length, sequence, offset))
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(doc)), pa.array(start), pa.array(length),
                 slices_of(ids, np.append(0, np.cumsum(length))), pa.array(lengths[doc]),
                 pa.array(sequence + next_id), pa.array(offset)],
                names=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            next_id += int(sequence.max()) + 1

    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(pack, PIECES).withColumnRenamed("key", key)
