"""What the jobs over stored tables report of each row, against plain Python over small made-up tables."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from recallradar.llm import queries
from recallradar.llm.byte_bpe import SPLIT_PATTERN
from recallradar.llm.packing import LINEAR_COST, assign

WORDS = re.compile("[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"word{i}" for i in range(15))
TEXTS = {3: PASSAGE, 4: f"before {PASSAGE}\nafter", 5: None, 6: "", 7: f"ends in a wide separator   {PASSAGE} \u0085", 8: " \t ",
         9: "Größe und ΣΑΣ, naïve café; it's 123 ok!!", 10: "long " * 5000, 11: PASSAGE}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    pages = [(i, f"u{i}", html) for i, html in enumerate(["<p>same</p>", "", None, "<p>same</p>", "<i>ü</i>\r\n\r\n", "<p>same</p>"])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def word_ids(text) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def checksum(ids) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_repeated_passages(spark, root):
    words = {i: WORDS.findall(t or "") for i, t in TEXTS.items()}
    first: dict[tuple, int] = {}
    for i, own in sorted(words.items()):
        for at in range(len(own) - 12):
            first.setdefault(tuple(own[at:at + 13]), i)
    want = {}
    for i, own in words.items():
        gone = {at + n for at in range(len(own) - 12) if first[tuple(own[at:at + 13])] < i for n in range(13)}
        kept = " ".join(w for n, w in enumerate(own) if n not in gone)
        want[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r[0]: tuple(r[1:4]) for r in queries.repeated_passages(spark, root).collect()} == want


def test_archived_pages(spark, root):
    got = {r.page_id: r for r in queries.archived_pages(spark, root).collect()}
    for i, html in enumerate(["<p>same</p>", "", "", "<p>same</p>", "<i>ü</i>\r\n\r\n", "<p>same</p>"]):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(html.encode()), digest)
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        0: ("revisit", 5), 1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 5), 4: ("response", None), 5: ("response", None)}


def test_packed_sequences_hold_every_id_once(spark, root):
    pieces, offsets = defaultdict(dict), defaultdict(dict)
    for r in queries.packed_sequences(spark, root).collect():
        pieces[r.doc_id][r.start] = r
        offsets[r.sequence_id][r.offset] = r.length
    for i, text in TEXTS.items():
        ids, at = word_ids(text), 0
        for start, r in sorted(pieces[i].items()):
            assert (start, r.doc_tokens, r.ids_crc32) == (at, len(ids), checksum(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    for held in offsets.values():
        at = 0
        for offset, length in sorted(held.items()):
            assert offset == at
            at += length
        assert at <= 2048


def test_each_document_goes_to_the_cheapest_sequence_with_room():
    """Replays the assignment: no sequence with room for a piece was cheaper than the one it went to."""
    lengths = [700, 30, 512, 90, 90, 1000, 411, 2048, 5000, 1, 640, 333, 20]
    cost, free = defaultdict(int), defaultdict(lambda: 2048)
    placed = list(assign(np.array(lengths)))
    partial = [p for p in placed if p[2] < 2048]
    numbers = {p[3] for p in partial}
    for _, _, length, number, offset in partial:
        room = [n for n in numbers if free[n] >= length]
        assert offset == 2048 - free[number]
        if any(free[n] >= length for n in numbers) and free[number] > length:
            assert cost[number] == min(cost[n] for n in room)
        free[number] -= length
        cost[number] += LINEAR_COST * length + length * length
    assert sum(p[2] for p in placed) == sum(lengths)


def test_stored_tokens(spark, root):
    want, before = {}, 0
    for i, text in sorted(TEXTS.items()):
        ids = word_ids(text)
        want[i] = (before, len(ids), checksum(ids))
        before += len(ids)
    assert {r[0]: tuple(r[1:4]) for r in queries.stored_tokens(spark, root).collect()} == want


def test_byte_level_tokens(spark, root):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in file)}
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, text in TEXTS.items():
        ids = encoding.encode_ordinary(text or "")
        want[i] = (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                   hashlib.sha256((text or "").encode()).hexdigest())
    assert {r[0]: tuple(r[1:4]) for r in queries.byte_level_tokens(spark, root).collect()} == want
