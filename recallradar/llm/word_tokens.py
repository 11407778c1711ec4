"""Token ids of whole texts by a ``tokenizers`` file whose tokens never reach across white space.

A corpus repeats its words, so each distinct word of a slice of texts is tokenized once, and the ids of the
texts are gathered from those of their words.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from recallradar.llm.texts import take_runs

END_ID = 1
#: Pieces whose ids a worker remembers from one batch to the next, about 150 bytes each.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 40


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordTokenizer:
    """Wraps a tokenizer with the normal form NFC, white space folded, lower case, and a split pattern before byte-level BPE."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        steps = [(s["type"]) for s in parts["normalizer"]["normalizers"]]
        split, level = parts["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or (split["type"], level["type"]) != ("Split", "ByteLevel"):
            raise ValueError("only tokenizers that drop white space and ignore case can be applied word by word")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.characters = _byte_characters()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each text followed by ``end_id``, and the bounds of each text."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        found = [self._word(word) for word in coded.dictionary.to_pylist()]
        found.append(b"" if end_id is None else _as_bytes([end_id]))
        bounds = np.cumsum([0, *map(len, found)]) // 4
        counts = np.asarray(words.value_lengths())
        which = coded.indices.to_numpy()
        if end_id is not None:
            which = np.insert(which, np.cumsum(counts), len(bounds) - 2)
            counts = counts + 1
        ids, ends = take_runs(np.frombuffer(b"".join(found), "<u4"), bounds, which)
        return ids, ends[np.concatenate([[0], np.cumsum(counts)])]

    def _word(self, word: str) -> bytes:
        if not word.isascii() and ("Σ" in word or not unicodedata.is_normalized("NFC", word)):
            return _as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)  # capital sigma: lower case by context
        word = word.lower()
        if word.isascii() and word.isalpha():
            return self._piece(word)
        return b"".join([self._piece(piece) for piece in self.pattern.findall(word)])

    def _piece(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            written = piece if piece.isalpha() and piece.isascii() else "".join(self.characters[b] for b in piece.encode())
            ids = _as_bytes([t.id for t in self.tokenizer.model.tokenize(written)])
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(piece) <= LONGEST_REMEMBERED:
                self.known[piece] = ids
        return ids


def _as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process and definition."""
    return WordTokenizer(definition)
