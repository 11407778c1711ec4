"""Repaired conversations against a search through all ways to edit them. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from recallradar.llm import conversations
from recallradar.llm.conversations import ordered_turns, planned_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"
FOLLOWS = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, tuple]:
    """Cost, edits and turns of the best of all ways, visited in the order of their cost and then their letters."""
    seen, queue = set(), [(0, "", 0, "", ())]
    while True:
        cost, edits, at, last, out = heapq.heappop(queue)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, out
        new = FOLLOWS[last]
        heapq.heappush(queue, (cost + 2, edits + "I", at, new[0], (*out, (new, ""))))
        if at == len(turns):
            continue
        role, text, fault = turns[at]
        heapq.heappush(queue, (cost + 3, edits + "D", at + 1, last, out))
        if fault in (None, "truncated"):
            cost += fault == "truncated"
            heapq.heappush(queue, (cost + 2, edits + "R", at + 1, new[0], (*out, (new, text))))
            if role[:1] == new[0] or (role[:1] == "s" and last == ""):
                heapq.heappush(queue, (cost, edits + "K", at + 1, role[:1], (*out, (role, text))))


def expected(rows: list[tuple]) -> dict[int, tuple]:
    found = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        found[conv].append((turn, role or "", text or ""))
    out = {}
    for conv, turns in found.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        seen, judged = set(), []
        for _, role, text in turns:
            last = text.rstrip(" \t\n\v\f\r")[-1:]
            judged.append((role, text, "blank" if not last else "duplicate" if (role, text) in seen
                           else None if last in ".!?" else "truncated"))
            seen.add((role, text))
        numbers = [t for t, _, _ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:], strict=False))
        cost, edits, left = cheapest(judged)
        faults = [fault for _, _, fault in judged]
        out[conv] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
                     hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest())
    return out


def made_up_turns(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No", "Why?", "", " \t", None, "So it is…", "Ünd!", "ends in a wide space. "]
    rows = [(conv, rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts), "mine")
            for conv in range(60) for _ in range(rng.randint(1, 9))]
    return rows + [(99, i, ("assistant", "user")[i % 3 == 0], f"Turn {i}.", None) for i in range(200)]


@pytest.mark.parametrize("seed,bits", [(1, 12), (2, 2)])
def test_report_equals_the_best_of_all_ways(spark, monkeypatch, seed, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)  # small blocks cut most conversations
    rows = made_up_turns(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r[0]: tuple(r[1:]) for r in repair_report(df, df).collect()} == expected(rows)


def test_repaired_turns_alternate(spark):
    ordered = ordered_turns(spark.createDataFrame(made_up_turns(3), SCHEMA))
    left = defaultdict(list)
    for r in sorted(repaired_turns(ordered, planned_edits(ordered)).collect(), key=lambda r: (r.place, r.at)):
        left[r.conv].append(r.role)
    for roles in left.values():
        pairs = roles[roles[0] == "system":]
        assert pairs == ["user", "assistant"] * (len(pairs) // 2) and pairs


def test_missing_turns_keys_and_conversations(spark):
    df = spark.createDataFrame([(None, 1, "user", "Lost.", None)], SCHEMA)
    asked = spark.createDataFrame([(5,)], "conv_id long")
    empty = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in repair_report(df, asked).collect()] == [(5, 0, 0, 0, 0, 0, 0, "", empty)]
    assert repair_report(df.limit(0), df.limit(0)).count() == 0
