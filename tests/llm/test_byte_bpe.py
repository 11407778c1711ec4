"""Merge replay against tiktoken, and decoding by exact round trips. All texts are made up."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from recallradar.llm.byte_bpe import SPLIT_PATTERN, byte_bpe, decode_texts, encode_texts
from recallradar.llm.word_tokens import tokenizer_file
from test_tokens import SCHEMA, made_up_texts

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")
LIBRARY = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
    base64.b64decode(t): int(r) for t, r in map(str.split, RANKS.splitlines())})


def ids_of(texts: list[str | None]) -> list[list[int]]:
    ids, bounds = byte_bpe(RANKS).encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def test_ids_equal_the_library(spark):
    texts = made_up_texts()
    assert ids_of(texts) == [LIBRARY.encode_ordinary(t or "") for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab  \n\t\r\x1c\x85  'slte1²é日=-."), max_size=30), min_size=1, max_size=5))
def test_ids_equal_the_library_for_any_mix_of_spaces(texts):
    assert ids_of(texts) == [LIBRARY.encode_ordinary(t) for t in texts]


def test_tables_encode_and_decode(spark):
    rows = [*enumerate(made_up_texts(40)), (None, "a"), (3, "b"), (3, "b")]
    encoded = encode_texts(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r.doc_id or -1, r.n_tokens, bytes(r.decoded)) for r in decode_texts(encoded).collect())
    want = sorted((i or -1, len(LIBRARY.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)
    assert got == want
    assert decode_texts(encode_texts(spark.createDataFrame([], SCHEMA))).count() == 0
    first = encoded.where("doc_id = 4").first()
    assert hashlib.sha256(first.ids).digest() == hashlib.sha256(np.array(LIBRARY.encode_ordinary(rows[4][1]), "<u4").tobytes()).digest()
