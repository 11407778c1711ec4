"""Token ids against the tokenizer libraries; packing and storage by exact round trips. All texts are made up."""

from __future__ import annotations

import os
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recallradar.llm import packing, token_store
from recallradar.llm.packing import pack_documents
from recallradar.llm.texts import text_parts
from recallradar.llm.token_store import read_documents, write_tokens
from recallradar.llm.word_tokens import tokenizer_file, word_tokenizer

SCHEMA = "doc_id long, text string"
ODD = [None, "", " ", "a", "It's  I'LL\n\n\tgo, don't!!", "ΣΟΦΟΣ Σ ος", "été É İstanbul ǅ", "日本語のテキスト 한국어", "a  b   c　d",
       "x\x1cy \x1f z\x85", "1234 5.67 ²³ ½ Ⅷ", "<|endoftext|> a<|startoftext|>b", "🙂🙂👩‍👩‍👧 ok", "=" * 3000, "ab" * 5000, "​﻿ zero", "ß ẞ ŉ ﬁ",
       "   lead  and trail   \n", "\r\n\r\n a\r\nb", "aaa aaaa aaaaa", "don''t 's 'S '", "\x00\x01 null", "naïve café " * 200]


def made_up_texts(n: int = 300) -> list[str | None]:
    rng = random.Random(7)
    syllables = ["the", "ing", "er", "on", "ße", "ción", "é", "Th", "!", ",", "...", "'s", "9", "日", "-"]
    return ODD + ["".join(rng.choice(syllables) + rng.choice(["", "", " ", " ", "\n", "  "]) for _ in range(rng.randint(1, 400)))
                  for _ in range(n)]


@pytest.fixture(scope="module")
def expected() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in made_up_texts()]


def test_word_by_word_ids_equal_those_of_whole_texts(expected):
    ids, bounds = word_tokenizer(tokenizer_file("word_bpe_49k.json")).encode(pa.array(made_up_texts()))
    for i, want in enumerate(expected):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == want, made_up_texts()[i]


def test_every_id_is_packed_once(spark, monkeypatch, expected):
    monkeypatch.setattr(packing, "PART_BYTES", 100_000)
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), SCHEMA).repartition(2)
    pieces = pack_documents(docs).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert (len(ids), p.start, p.doc_tokens) == (p.length, len(found.get(p.doc_id, [])), len(expected[p.doc_id]))
        found.setdefault(p.doc_id, []).extend(ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == dict(enumerate(expected))
    for own in sequences.values():
        ends = [0, *(a + n for a, n in sorted(own))]
        assert [a for a, _ in sorted(own)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= sum(map(len, expected)) / 2048 + 12


def test_costs_are_balanced():
    lengths = np.array([1000, 1000, 900, 40, 30, 20, 10, 5000, 1])
    placed = list(packing.assign(lengths))
    assert sum(n for _, _, n, _, _ in placed) == lengths.sum()
    assert {d for d, *_ in placed} == set(range(9))
    assert len({s for _, _, _, s, _ in placed}) == -(-lengths.sum() // 2048)


def test_store_reads_back_and_finds_keys(spark, monkeypatch, tmp_path, expected):
    monkeypatch.setattr(token_store, "text_parts", partial(text_parts, limit=20_000))
    docs = spark.createDataFrame([(i * 7 - 500, t) for i, t in enumerate(made_up_texts())], SCHEMA)
    write_tokens(docs, f"{tmp_path}/s")
    rows = sorted(read_documents(spark, f"{tmp_path}/s").collect())
    start = 0
    for row, (i, want) in zip(rows, enumerate(expected), strict=True):
        assert (row.key, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (i * 7 - 500, start, len(want), want)
        start += len(want)
    few = read_documents(spark, f"{tmp_path}/s", [-500, 200, 201, 10**12]).collect()
    assert sorted(r.key for r in few) == [-500, 200]


def test_store_of_odd_keys(spark, tmp_path):
    write_tokens(spark.createDataFrame([(5, "a"), (5, None), (None, "b"), (-1, "c")], SCHEMA), f"{tmp_path}/a")
    assert sorted((r.key, r.start, r.n_tokens) for r in read_documents(spark, f"{tmp_path}/a").collect()) == [(-1, 0, 2), (5, 2, 3)]
    write_tokens(spark.createDataFrame([], SCHEMA), f"{tmp_path}/b")
    assert read_documents(spark, f"{tmp_path}/b").count() == 0
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert pack_documents(spark.createDataFrame([(None, "a b"), (1, None), (1, None)], SCHEMA)).count() == 3


@pytest.mark.parametrize("n", [1, 2, 5, 1000, 20_000])
def test_perfect_hash_gives_each_key_a_slot(n):
    keys = np.unique(np.random.default_rng(n).integers(-(1 << 62), 1 << 62, n))
    seeds = token_store.perfect_hash(keys)
    slots = token_store._slot(keys, seeds[token_store._group(keys, len(seeds))], len(keys))
    assert sorted(slots.tolist()) == list(range(len(keys)))


def test_lookups_by_key_push_the_shard_to_parquet(spark, tmp_path, capsys):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id long, text string")
    token_store.write_tokens(docs, f"{tmp_path}/s")
    found = token_store.read_documents(spark, f"{tmp_path}/s", [7, 150, 999])
    assert sorted(r.key for r in found.collect()) == [7, 150]
    found.explain("formatted")
    assert "EqualTo(first_key," in capsys.readouterr().out
    assert token_store.read_documents(spark, f"{tmp_path}/s", [999]).count() == 0
