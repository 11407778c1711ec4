"""Shards by weighted draws: shares, what moves when the tree changes, and gapless slots."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recallradar.llm.sharding import Node, shard_documents, shard_of, shard_tree

SCHEMA = "doc_id long, text string, slot string, key int"


def shards(spark, tree, n=6000):
    return {r.id: r.shard for r in spark.range(n).select("id", shard_of(F.col("id"), tree).alias("shard")).collect()}


def test_shares_follow_the_weights(spark):
    found = Counter(shards(spark, shard_tree(6, {0: 3.0, 5: 0.0})).values())
    assert set(found) == {0, 1, 2, 3, 4}
    for shard, count in found.items():
        assert count / 6000 == pytest.approx(3 / 7 if shard == 0 else 1 / 7, abs=0.03)


def test_a_shard_in_a_new_region_takes_rows_only_into_itself(spark):
    before, after = shards(spark, shard_tree(16)), shards(spark, shard_tree(17))
    moved = [i for i in before if before[i] != after[i]]
    assert {after[i] for i in moved} == {16}
    assert len(moved) / 6000 == pytest.approx(1 / 17, abs=0.02)


def test_a_weight_moves_rows_only_into_or_out_of_the_nodes_above_it(spark):
    before, after = shards(spark, shard_tree(12)), shards(spark, shard_tree(12, {5: 4.0}))
    region, rack = {4, 5, 6, 7}, {4, 5}
    for i in before:
        if before[i] != after[i]:
            assert after[i] in region
            assert not before[i] in region or after[i] in rack  # within the region, rows only enter the rack
    assert after != before


def test_slots_sizes_and_odd_rows(spark):
    rows = [(i, f"text {i % 7}", "mine", i) for i in range(500)]
    rows += [(3, "text 3", None, None), (3, "another ü", None, None), (None, None, None, None), (None, "", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    tree = shard_tree(5)
    got = shard_documents(df, tree, shard_tree(6)).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == texts
    assert len({r.shard for r in got if r.doc_id is None}) == 1
    ordered = sorted((r.shard, r.slot, r.doc_id if r.doc_id is not None else -1) for r in got)
    assert ordered == sorted(ordered, key=lambda r: (r[0], r[2]))


def test_empty_table_and_impossible_trees(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA), shard_tree(4)).count() == 0
    with pytest.raises(ValueError):
        shard_tree(0)
    with pytest.raises(ValueError):
        shard_of(F.col("id"), Node("root", children=[Node("shard 0", 0, 0.0)]))
