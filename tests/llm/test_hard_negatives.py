"""Hard negatives against all scores, over small made-up vectors."""

from __future__ import annotations

import math
import random

import pytest

from recallradar.llm import hard_negatives
from recallradar.llm.hard_negatives import hard_negatives as mined

SCHEMA = "vec_id long, embedding array<double>, label int, tile string"


def made_up_vectors(seed: int, n: int = 260, dims: int = 6, size: float = 1.0) -> list[tuple]:
    rng = random.Random(seed)
    rows: list[tuple] = []
    for i in range(n):
        vec = [size * rng.gauss(0.3, 1) for _ in range(dims)]
        if rows and rng.random() < 0.6:  # near and exact copies, for ties
            vec = [x + size * rng.choice([0, 0.05]) * rng.gauss(0, 1) for x in rng.choice(rows)[1]]
        rows.append((i, vec, rng.choice([0, 0, 1, 2, None]), None))
    return rows + [(900, None, 0, ""), (901, [None] * dims, 0, ""), (902, [float("nan")] * dims, 1, ""), (903, [], 0, ""),
                   (None, [1.0] * dims, 1, ""), (0, [size] * dims, 0, ""), (910, [1.0, 2.0], 0, ""), (911, [1.0, 1.5], 1, ""),
                   (912, [1.0, 2.0], 0, "")]


def expected(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    single: dict[int, tuple] = {}
    for i, vec, label, _ in rows:
        if i is not None and label is not None and vec and all(x is not None and math.isfinite(x) for x in vec):
            single[i] = min(single.get(i, (99,)), (label, vec))
    whole = {i: (label, [math.floor(256 * x) for x in vec]) for i, (label, vec) in single.items()}
    out = set()
    for a in anchors & set(whole):
        label, own = whole[a]
        scores = sorted(((-sum(p * q for p, q in zip(own, vec, strict=True)), i) for i, (_, vec) in whole.items()
                         if i != a and len(vec) == len(own)))
        for p, positive in [s for s in scores if whole[s[1]][0] == label][:5]:
            near = [(s, i) for s, i in scores if whole[i][0] != label and -80 * p <= -100 * s <= -100 * p]
            out |= {(a, positive, n, i, -p, -s) for n, (s, i) in enumerate(near[:5], 1)}
    return out


@pytest.mark.parametrize("seed,tile,leaf,size", [(1, 8192, 32, 1.0), (2, 30, 3, 1.0), (3, 60, 4, 2e5)])
def test_equals_all_scores(spark, monkeypatch, seed, tile, leaf, size):
    monkeypatch.setattr(hard_negatives, "TILE_VECTORS", tile)
    monkeypatch.setattr(hard_negatives, "LEAF_VECTORS", leaf)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    rows = made_up_vectors(seed, size=size)
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in mined(df, df.where("vec_id % 4 = 0 or vec_id > 900")).collect()]
    want = expected(rows, {i for i, *_ in rows if i is not None and (i % 4 == 0 or i > 900)})
    assert len(got) == len(want) > 200
    assert set(got) == want


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert mined(df, df).count() == 0
