"""Exact search and near-duplicate embeddings against all pairs over small made-up vectors."""

from __future__ import annotations

import math
import random

import pytest

from recallradar.llm import embedding_dedup, vector_search
from recallradar.llm.embedding_dedup import near_duplicate_vectors
from recallradar.llm.vector_search import top_k

SCHEMA = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")


def made_up_vectors(seed: int, n: int = 300, dims: int = 12) -> list[tuple]:
    """Random unit vectors, close copies, exact copies and vectors that cannot be compared."""
    rng = random.Random(seed)
    rows: list[tuple] = []
    for i in range(n):
        if rows and rng.random() < 0.5:
            near = rng.choice(rows)[1]
            vec = [x + rng.choice([0, 0.03, 0.08]) * rng.gauss(0, 1) for x in near]
        else:
            vec = [rng.gauss(0, 1) for _ in range(dims)]
            vec = [x / math.hypot(*vec) for x in vec]
        rows.append((i, vec, rng.choice([0, 0, 0, 1, None])))
    zero = [0.0] * dims
    return rows + [(1000, None, 0), (1001, [None, *zero[1:]], 0), (1002, [NAN, *zero[1:]], 0), (1003, zero, 0),
                   (1004, [INF, *zero[1:]], 0), (1005, [], 0), (1006, [1e30] * dims, 0), (1007, [3e30] * dims, 0)]


def usable(vec) -> bool:
    return bool(vec) and all(x is not None and math.isfinite(x) for x in vec)


@pytest.mark.parametrize("seed,block", [(1, 8192), (2, 40)])
def test_top_k_equals_all_scores(spark, monkeypatch, seed, block):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block)
    df = spark.createDataFrame(made_up_vectors(seed), SCHEMA).where("vec_id < 1006").cache()
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in df.collect() if usable(r.embedding)}
    want = {}
    for q in (v for v in whole if v % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], vec, strict=True)), v) for v, vec in whole.items() if v != q)
        want.update({(q, rank): (v, -s) for rank, (s, v) in enumerate(scores[:5], 1)})
    got = top_k(df, df.where("vec_id % 10 = 0")).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == want


def test_top_k_with_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.5], 1), (50, [1.0, 0.5], 1), (None, [1.0, 1.0], 1)], SCHEMA)
    assert sorted(map(tuple, top_k(df, df).collect())) == [(0, 1, 50, 81920), (50, 1, 0, 81920)]
    assert top_k(df.limit(0), df.limit(0)).count() == 0


@pytest.mark.parametrize("seed,block", [(1, 1024), (2, 25)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block)
    df = spark.createDataFrame(made_up_vectors(seed), SCHEMA).cache()
    rows = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    root, links = {r[0]: r[0] for r in rows}, dict.fromkeys((r[0] for r in rows), 0)

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    good = [r for r in rows if usable(r[1]) and any(r[1]) and r[2] is not None]
    for i, (a, u, x) in enumerate(good):
        for b, v, y in good[i + 1:]:
            if x == y and sum(p * q for p, q in zip(u, v, strict=True)) / (math.hypot(*u) * math.hypot(*v)) >= 0.93:
                links[a] += 1
                links[b] += 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = near_duplicate_vectors(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        v: (links[v], find(v), find(v) == v) for v in root}
    assert sum(links.values()) > 50


def test_near_duplicates_of_an_empty_table_and_repeated_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (None, [1.0, 0.0], 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in got) == [
        (0, 0, None, True), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]


def test_large_components_keep_their_scores(spark):
    vectors = {1: [300_000.0, 1.0], 2: [400_000.0, -1.0], 3: [1e12, 0.0], 4: [1e17, 5.0], 5: [-1e17, 0.0], 6: [1.0, 1.0]}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(df, df, k=5).collect()}
    whole = {i: [int(256 * x) if abs(x) < 1e16 else max(-2**62, min(2**62, int(256 * x))) for x in v] for i, v in vectors.items()}
    for q, asked in whole.items():
        scores = {i: sum(a * b for a, b in zip(v, asked, strict=True)) for i, v in whole.items() if i != q}
        held = sorted(((-max(-2**63, min(2**63 - 1, s)), i) for i, s in scores.items()))
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in held]
