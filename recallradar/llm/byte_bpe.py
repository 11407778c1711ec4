"""Byte-level BPE by replaying the merges over many texts at once.

The distinct pieces of a batch that are new to the worker are laid end to end as bytes. An index maps each pair
of neighbouring tokens that has a merge to its positions. Merges are then applied in rank order, each to all its
positions, and only the pairs that a merge touches are looked up anew.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallradar.llm.texts import find_words, slices_of, take_runs, text_parts
from recallradar.llm.word_tokens import LONGEST_REMEMBERED, REMEMBERED, tokenizer_file

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII; a text that has any is split as a whole.
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Text handled at once; an encoder needs about 40 bytes for each.
PART_BYTES = 4 << 20
NO_MERGE = np.iinfo(np.int32).max


class TokenBytes:
    """The bytes that each token id stands for."""

    def __init__(self, ids: dict[bytes, int]):
        tokens = [b""] * (max(ids.values()) + 1)
        for token, rank in ids.items():
            tokens[rank] = token
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts end to end, and the bounds of each text."""
        data, ends = take_runs(self.data, self.bounds, ids)
        return data, ends[bounds]


def _token_ids(ranks: str) -> dict[bytes, int]:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteBpe:
    """Token ids are ranks: the merge with the lowest rank goes first."""

    def __init__(self, ranks: str, pattern: str = SPLIT_PATTERN):
        ids = _token_ids(ranks)
        # Python counts four control characters as white space that the pattern's other engines do not
        self.pattern = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                                     .replace(r"\S", r"\P{White_Space}"))
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        halves = [(ids[t[:i]] << 32 | ids[t[i:]], rank) for t, rank in ids.items()
                  for i in range(1, len(t)) if t[:i] in ids and t[i:] in ids]
        merges = np.array(sorted(halves) or [(-1, 0)])
        self.pairs, self.merged = merges[:, 0], merges[:, 1].astype(np.int32)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text."""
        segments, of_text = self._segments(pc.fill_null(texts, ""))
        coded = segments.dictionary_encode()
        pieces: dict[str, int] = {}
        parts, counts = [], []
        for segment in coded.dictionary.to_pylist():
            found = self.pattern.findall(segment)
            parts += [pieces.setdefault(piece, len(pieces)) for piece in found]
            counts.append(len(found))
        ids, bounds = take_runs(*self._ids_of(list(pieces)), np.array(parts, np.int64))
        ids, bounds = take_runs(ids, bounds[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])], coded.indices.to_numpy())
        return ids, bounds[of_text]

    def _ids_of(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every piece and their bounds; pieces that are not known yet are merged together."""
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        new = [piece for piece in pieces if piece not in self.known]
        ids, bounds = self._merge([piece.encode() for piece in new])
        merged, ends = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
        self.known.update((piece, merged[a:b]) for piece, a, b in zip(new, ends[:-1], ends[1:], strict=True))
        found = [self.known[piece] for piece in pieces]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self.known[piece]
        return np.frombuffer(b"".join(found), "<u4"), np.cumsum([0, *map(len, found)]) // 4

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Slices of the texts that can be split one by one, and the range of slices of each text.

        No piece reaches from other characters into the white space after them, so a word with the white
        space before it is such a slice, and so is what follows the last word.
        """
        words = find_words(texts)
        wide = np.asarray(pc.match_substring_regex(texts, WIDE_SPACE))
        cuts = _distinct(np.concatenate([words.ends[~np.repeat(wide, np.diff(words.bounds))], words.texts]))
        whole = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1,
                                      [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(words.data))])
        return whole, np.searchsorted(cuts, words.texts)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, or NO_MERGE."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_MERGE)

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every piece and their bounds."""
        ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
        token = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(token)
        if not n:
            return token, np.zeros(1, np.int64)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[ends - 1], before[np.append(0, ends[:-1])] = -1, -1
        rank = np.full(n, NO_MERGE, np.int32)
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def look_up(places: np.ndarray) -> None:
            places = places[after[places] >= 0]
            rank[places] = found = self._ranks(token[places], token[after[places]])
            places, found = places[found != NO_MERGE], found[found != NO_MERGE]
            order = np.argsort(found, kind="stable")
            places, found = places[order], found[order]
            cuts = np.flatnonzero(np.diff(found, prepend=-1))
            for r, own in zip(found[cuts].tolist(), np.split(places, cuts[1:]), strict=False):
                if r not in index:
                    heapq.heappush(waiting, r)
                index[r].append(own)

        look_up(np.arange(n, dtype=np.int32))
        while waiting:
            merged = heapq.heappop(waiting)
            left = _distinct(np.concatenate(index.pop(merged)))
            left = left[rank[left] == merged]
            chained = np.append(False, after[left[:-1]] == left[1:]) if len(left) else np.zeros(0, bool)
            if chained.any():  # of overlapping pairs, as in "aaa", every other one from the left
                place = np.arange(len(left))
                left = left[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            if not len(left):
                continue
            right = after[left]
            following = after[right]
            token[left], token[right], rank[left], rank[right], after[left] = merged, -1, NO_MERGE, NO_MERGE, following
            before[following[following >= 0]] = left[following >= 0]
            previous = before[left]
            look_up(_distinct(np.concatenate([left, previous[previous >= 0]])))
        alive = token >= 0
        return token[alive], np.concatenate([[0], np.cumsum(alive)])[np.append(0, ends)]


def _distinct(places: np.ndarray) -> np.ndarray:
    places.sort()
    return places[np.append(True, places[1:] != places[:-1])] if len(places) else places


@lru_cache(maxsize=2)
def byte_bpe(ranks: str) -> ByteBpe:
    """One encoder per worker process and vocabulary."""
    return ByteBpe(ranks)


@lru_cache(maxsize=2)
def token_bytes(ranks: str) -> TokenBytes:
    """One decoder per worker process and vocabulary."""
    return TokenBytes(_token_ids(ranks))


def encode_texts(docs: DataFrame, ranks: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every row's whole text.

    ``ranks`` holds the lines of a rank file. Strings of special tokens are ordinary text; a null or empty
    text has no ids. Repeated rows and rows without a key are encoded like all others.
    """
    ranks = ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, limit=PART_BYTES):
            ids, bounds = byte_bpe(ranks).encode(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(np.diff(bounds)), slices_of(ids, bounds)],
                                             names=["key", "n_tokens", "ids"])

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, n_tokens long, ids binary").withColumnRenamed("key", key)


def decode_texts(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its column ``ids`` stands for, in place of ``ids``.

    Null ids decode to no bytes, as empty ones do.
    """
    ranks = ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    others = [c for c in encoded.columns if c != "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "ids", PART_BYTES):
            sizes = pc.fill_null(pc.binary_length(part.column("ids")), 0).to_numpy(zero_copy_only=False)
            ids = np.frombuffer(b"".join(x for x in part.column("ids").to_pylist() if x), "<u4")
            data, bounds = token_bytes(ranks).decode(ids, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]) // 4)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), slices_of(data, bounds)], names=[*others, "decoded"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "ids"]
    return encoded.select(*others, "ids").mapInArrow(decode, ", ".join([*fields, "decoded binary"]))
