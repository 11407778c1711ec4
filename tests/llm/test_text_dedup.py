"""Passage removal and the near-duplicate join against direct versions over small made-up texts."""

from __future__ import annotations

import itertools
import random

import pytest

from recallradar.llm import graph, ngram_join
from recallradar.llm.ngram_join import near_duplicate_groups, without_near_duplicates
from recallradar.llm.passages import remove_repeated_passages

WHITE = " \t\n\r\x0b\x0c"


def made_up_texts(seed: int, n: int = 120) -> list[tuple[int, str | None]]:
    """Invented word sequences: random texts, edited copies, shared passages and odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "naïve", "日本", "a b", "x y"]
    passages = [rng.choices(vocabulary, k=rng.randint(12, 30)) for _ in range(4)]
    texts: list[tuple[int, str | None]] = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "one two"), (1004, "ONE  two"),
                                           (1005, "w1 " * 3000), (1006, "w1 " * 2000), (1007, " ")]
    for i in range(n):
        if texts and rng.random() < 0.4:
            words = (rng.choice(texts)[1] or "").split(" ")
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = rng.choices(vocabulary, k=rng.randint(1, 90))
            if rng.random() < 0.5:
                at = rng.randrange(len(words))
                words[at:at] = rng.choice(passages)
        texts.append((rng.randrange(500) * 2 + i % 2 if i < 0 else i, rng.choice([" ", "\n", "  "]).join(words)))
    rng.shuffle(texts)
    return texts


def words_of(text: str | None) -> list[str]:
    for c in WHITE[1:]:
        text = (text or "").replace(c, " ")
    return [w for w in (text or "").split(" ") if w]


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_go_from_all_but_the_smallest_key(spark, seed):
    texts = made_up_texts(seed)
    first: dict[tuple, int] = {}
    for key, text in texts:
        words = words_of(text)
        for i in range(len(words) - 12):
            window = tuple(words[i:i + 13])
            first[window] = min(first.get(window, key), key)
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert len(got) == len(texts)
    some = 0
    for key, text in texts:
        words = words_of(text)
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < key for j in range(i, i + 13)}
        row = got[key]
        assert words_of(row.text) == [w for i, w in enumerate(words) if i not in gone]
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert gone == {j for run in row.removed for j in range(run["first"], run["first"] + run["words"])}
        assert gone or row.text == text
        some += bool(gone)
    assert some > 10


def test_passages_keep_other_columns_and_rows_without_a_key(spark):
    text = " ".join(f"v{i}" for i in range(20))
    rows = [(None, text, "a", 1), (5, text, "b", 2), (5, text, "b", 2), (7, text + " end", "c", 3)]
    out = remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string, rest string, n_words int"))
    assert out.columns == ["doc_id", "text", "rest", "n_words", "n_removed", "removed"]
    assert sorted((r.rest, r.text, r.n_words) for r in out.collect()) == [
        ("a", text, 20), ("b", text, 20), ("b", text, 20), ("c", "end", 21)]


def shingles(text: str | None) -> set[tuple]:
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words_of(text)]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts) -> dict[int, tuple[int, int]]:
    sets = {key: shingles(text) for key, text in texts}
    root = {key: key for key in sets}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {key: (len(s), find(key)) for key, s in sets.items()}


@pytest.mark.parametrize("seed,block", [(1, 256), (2, 256), (3, 3)])
def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    texts = made_up_texts(seed)
    got = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    want = expected_groups(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len({c for _, c in want.values()}) < len(texts) - 15


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f"), (2, "A b c d e f"), (9, "x"), (None, "a b c d e f"), (4, None), (5, ""), (9, "x")]
    out = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in out if r.text) == [(0, "a b c d e f"), (2, "A b c d e f"), (9, "x"), (9, "x")]
    assert len(out) == 6


@pytest.mark.parametrize("run", [remove_repeated_passages, near_duplicate_groups, without_near_duplicates])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    edges = spark.createDataFrame([*path, *((500, 500 + i) for i in range(1, 40)), (900, 900)], "id long, peer long")
    got = {r.id: r.component for r in graph.components(edges).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{500 + i: 500 for i in range(40)}}
