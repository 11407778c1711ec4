"""Repeated runs of lines against a direct version; archives by an exact round trip. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

from recallradar.llm.line_runs import remove_repeated_lines
from recallradar.llm.warc import payload_facts, read_archives, write_archives


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_later_copies_of_line_runs_go(spark, min_lines):
    rng = random.Random(min_lines)
    blocks = [[f"line {rng.randrange(60)}" for _ in range(rng.randint(1, 6))] for _ in range(12)]
    texts = {i: [*(x for _ in range(rng.randint(1, 4)) for x in rng.choice(blocks)), f"own {i}"] for i in range(60)}
    first: dict[tuple, tuple] = {}
    for key in sorted(texts):
        for i in range(len(texts[key]) - min_lines + 1):
            first.setdefault(tuple(texts[key][i:i + min_lines]), (key, i))
    df = spark.createDataFrame([(k, "\n".join(v)) for k, v in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_lines(df, min_lines).collect()}
    for key, lines in texts.items():
        gone = {j for i in range(len(lines) - min_lines + 1) if first[tuple(lines[i:i + min_lines])] < (key, i)
                for j in range(i, i + min_lines)}
        assert got[key].text == "\n".join(x for i, x in enumerate(lines) if i not in gone)
        assert (got[key].n_lines, got[key].n_removed_lines) == (len(lines), len(gone))


def test_odd_texts_of_lines(spark):
    rows = [(1, "a\n\n\nb\nc", "x"), (2, "z\n a \n\nb", "x"), (3, None, "x"), (4, "", "x"), (5, "", "x"), (None, "a\nb", "x"),
            (6, "u\nv", "x"), (6, "u\nv", "x"), (7, "u\nv", None), (8, "k\n" * 5000, "x")]
    out = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert out.columns == ["doc_id", "text", "runs", "n_lines", "n_removed_lines", "removed_lines"]
    assert sorted((r.doc_id or 0, r.text) for r in out.collect() if r.text is not None) == [
        (0, "a\nb"), (1, "a\n\n\nb\nc"), (2, "z"), (4, ""), (5, ""), (6, "u\nv"), (6, "u\nv"), (7, ""), (8, "k")]
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_single_lines_go_when_long_or_the_whole_text(spark):
    long, short = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(49))
    texts = [f"a\n{long}\nb\n{short}\nc", f"d\n {long}\ne\n{short}\nf", "only line", "only line", short, f"g\nonly line\n{long}"]
    out = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: (r.text, r.n_removed_lines, [tuple(x) for x in r.removed_lines or []]) for r in out.collect()}
    assert got == {0: (texts[0], 0, []), 1: (f"d\ne\n{short}\nf", 1, [(1, 2)]), 2: ("only line", 0, []),
                   3: ("", 1, [(0, 1)]), 4: ("", 1, [(0, 1)]), 5: ("g\nonly line", 1, [(2, 3)])}


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_archives_read_back_as_written(spark, tmp_path, min_bytes):
    html = ["<p>same</p>", "", None, "abc", "WARC/1.0\r\n\r\nWARC-Type: x\r\n\r\n", "é\x00日\n", "x" * 300_000]
    pages = [(i, None if i % 5 == 0 else f"http://host/{i}\n", html[i % len(html)]) for i in range(40)]
    write_archives(spark.createDataFrame(pages, "page_id int, url string, html string"), f"{tmp_path}/w", min_bytes)
    records = read_archives(spark, f"{tmp_path}/w", rows_at_once=3)
    assert {r.page_id: r.url for r in records.collect()} == {i: url and url.strip() for i, url, _ in pages}
    last = {text or "": i for i, _, text in pages}
    want = set()
    for i, _, text in pages:
        payload = (text or "").encode()
        revisit = len(payload) >= min_bytes and last[text or ""] != i
        want.add((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                  "revisit" if revisit else "response", last[text or ""] if revisit else None))
    assert {tuple(r) for r in payload_facts(records).collect()} == want


def test_archives_of_repeated_rows_and_no_rows(spark, tmp_path):
    schema = "page_id long, url string, html string"
    rows = [(1, "u", "a"), (1, "u", "a"), (None, "u", "a"), (None, "u", "b"), (2, "u", "c"), (2, "u", "d")]
    write_archives(spark.createDataFrame(rows, schema), f"{tmp_path}/a")
    got = payload_facts(read_archives(spark, f"{tmp_path}/a")).select("page_id", "payload_bytes", "record_type", "refers_to")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        (1, 1, "response", None), (1, 1, "response", None), (None, 1, "revisit", 1), (None, 1, "response", None),
        (2, 1, "response", None), (2, 1, "response", None)]))
    write_archives(spark.createDataFrame([], schema), f"{tmp_path}/b")
    assert payload_facts(read_archives(spark, f"{tmp_path}/b")).count() == 0
