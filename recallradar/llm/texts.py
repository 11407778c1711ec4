"""Vectorised access to the texts of Arrow batches: words, and Rabin-Karp hashes of runs of words.

Nothing here loops over words in Python: a slice of a batch is one byte array, words are found by
comparing neighbouring bytes, and the hash of any run comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the temporary arrays whatever the batch holds.
PART_BYTES = 8 << 20
WORDS_AT_ONCE = 1 << 18

#: True for the bytes that separate words: space and 0x09 to 0x0D.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random 64-bit value for each byte.
BYTE_CODES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same, with A-Z coded as a-z.
CASELESS_CODES = BYTE_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def text_parts(batches: Iterable[pa.RecordBatch], column: str = "text",
               limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices with at most ``limit`` bytes of text (or one longer text)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of ``values[s:e]`` for each span.

    Equal runs hash alike wherever they stand: the prefix sums weigh position i with BASE**i, and the
    difference of two sums is scaled back by BASE**-s.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values))[starts])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Words of a column: byte ranges in ``data``; document d has words ``bounds[d]:bounds[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray

    def hashes(self, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        for i in range(0, len(out), WORDS_AT_ONCE):
            starts, ends = self.starts[i:i + WORDS_AT_ONCE], self.ends[i:i + WORDS_AT_ONCE]
            first = starts[0]
            out[i:i + WORDS_AT_ONCE] = span_hashes(codes[self.data[first:ends[-1]]], starts - first, ends - first)
        return out

    def windows(self, size: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and end word of each window of ``size`` words, and each document's range of windows.

        With ``whole_if_shorter`` a document of fewer words (but some) is one window by itself.
        """
        counts = np.diff(self.bounds)
        per_doc = np.maximum(counts - size + 1, np.minimum(counts, 1) if whole_if_shorter else 0)
        ranges = np.concatenate([[0], np.cumsum(per_doc)])
        starts = np.arange(ranges[-1]) + np.repeat(self.bounds[:-1] - ranges[:-1], per_doc)
        ends = np.minimum(starts + size, np.repeat(self.bounds[1:], per_doc))
        return starts, ends, ranges


def find_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split every text at the separator bytes; a null text has no words."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    texts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    texts = texts.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[texts[0]:texts[-1]] if data else np.zeros(0, np.uint8)
    texts -= texts[0]
    inside = ~separators[data]
    begins, closes = np.ones(len(data), bool), np.ones(len(data), bool)
    begins[1:], closes[:-1] = ~inside[:-1], ~inside[1:]
    begins[texts[texts < len(data)]] = True  # a word also ends where its text does
    closes[texts[texts > 0] - 1] = True
    starts, ends = np.flatnonzero(inside & begins), np.flatnonzero(inside & closes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, texts), texts)


def take_runs(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[bounds[w]:bounds[w + 1]]`` for each w of ``which``, end to end, and the bounds of the results."""
    sizes = np.diff(bounds)[which]
    out = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(out[-1]) + np.repeat(bounds[which] - out[:-1], sizes)], out


def slices_of(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary array whose element i holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
