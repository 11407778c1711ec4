"""Repairing the structure of conversations: which turns are faulty, and the cheapest edits that restore the roles' order.

All turns are sorted once, by conversation and turn, and cut into blocks of consecutive places. A conversation
may reach over many blocks. For such a one each block reports what it costs to pass from any state to any
other, so that its blocks are linked by a handful of numbers each and then solved alone (see ``turn_grammar``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from recallradar.llm import turn_grammar as grammar
from recallradar.llm.ordering import in_order
from recallradar.session import run_folder

#: Places of a block, as a power of two.
BLOCK_BITS = 12
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
LINKS = pa.schema([("conv", pa.int64()), ("block", pa.int64()), ("costs", pa.list_(pa.list_(pa.int64()))),
                   ("ranks", pa.list_(pa.list_(pa.int64()))), ("last", pa.string())])
STATES = pa.schema([("conv", pa.int64()), ("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                    ("before", pa.string()), ("closes", pa.bool_())])
EDITS = pa.schema([("place", pa.int64()), ("before", pa.string()), ("edits", pa.string()),
                   ("left", pa.list_(pa.struct([("role", pa.string()), ("own_text", pa.bool_())])))])


def ordered_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """``conv``, ``turn``, ``role``, ``text`` and ``place`` of all turns; places grow with the order of the turns.

    Turns are ordered by number (nulls first), then by role and text. A null role or text becomes an empty one.
    Rows without a conversation belong to none and are left out; repeated rows stay. Other columns are dropped.
    """
    number = F.col(f"`{turn}`").cast("long").alias("turn")
    texts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    rows = turns.select(F.col(f"`{conversation}`").cast("long").alias("conv"), number, *texts)
    return in_order(rows.where("conv is not null"), "conv", "turn", "role", "text")


def _judged(ordered: DataFrame) -> DataFrame:
    """Without its text, every turn with its ``fault``, the ``initial`` of its role and its ``block``."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    facts = ordered.select("conv", "turn", "role", "place", last.alias("last"), F.md5("text").alias("digest"))
    same = ["conv", "role", "digest"]
    seen = (facts.groupBy(*same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))
            .where("copies > 1").drop("copies"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("last").isin(*SENTENCE_ENDS), "truncated"))
    return facts.join(seen, same, "left").select("conv", "turn", "place", fault.alias("fault"), F.left("role", F.lit(1)).alias("initial"),
                                                 F.shiftright("place", BLOCK_BITS).alias("block"))


def planned_edits(ordered: DataFrame) -> DataFrame:
    """The cheapest edits for every turn of ``ordered_turns``; of several ways, the alphabetically first.

    Returns ``conv``, ``turn``, ``place`` and ``initial`` (of the role) and

    * ``fault``: the first that applies of ``blank`` (nothing but white space), ``duplicate`` (role and text
      occurred earlier in the conversation) and ``truncated`` (the last character ends no sentence), else null;
    * ``before``: the initial of the turn before it in the conversation, null for the first;
    * ``edits``: K keep, R give the other role, D delete, I insert an empty turn, in their order;
    * ``left``: the turns that this leaves, as structs of a role (null: its own) and whether they have its text.

    Blank and duplicate turns must go. K costs 0, R and I cost 2, D costs 3, a truncated turn that stays 1 more.
    """
    folder = run_folder(ordered.sparkSession, "judged_turns")
    _judged(ordered).write.parquet(folder)
    judged = ordered.sparkSession.read.parquet(folder)
    facts = judged.select("conv", "place", "fault", "initial", "block")
    states = facts.groupBy("block").applyInArrow(_links, from_arrow_schema(LINKS))
    states = states.groupBy("conv").applyInArrow(_states, from_arrow_schema(STATES))
    edits = facts.join(states, ["conv", "block"], "left").groupBy("block").applyInArrow(_edits, from_arrow_schema(EDITS))
    return judged.drop("block").join(edits, "place")


def repaired_turns(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv``, ``place`` and ``at``, which order the turns, ``role`` and ``text``.

    Each is an optional system turn and then pairs of user and assistant turns; inserted turns are empty. A
    conversation of which no turn is worth keeping has no rows.
    """
    left = edits.select("place", F.posexplode("left").alias("at", "new"))
    return ordered.join(left, "place").select(
        "conv", "place", "at", F.coalesce("new.role", "role").alias("role"),
        F.when(F.col("new.own_text"), F.col("text")).otherwise("").alias("text"))


def _conversations(block: pa.Table) -> Iterator[tuple[list[dict], str]]:
    """The turns of each conversation in this block, and their symbols for the grammar."""
    rows = block.sort_by("place").to_pylist()
    for _, turns in groupby(rows, key=lambda row: row["conv"]):
        turns = list(turns)
        yield turns, "".join(grammar.symbol(t["initial"], t["fault"] in ("blank", "duplicate"), t["fault"] == "truncated")
                             for t in turns)


def _links(block: pa.Table) -> pa.Table:
    """Costs from and to every state for the conversations that may reach beyond the block: its first and its last."""
    found = list(_conversations(block))
    out = []
    for turns, symbols in found[:1] + found[1:][-1:]:
        ways = [grammar.forward(symbols, state) for state in grammar.STATES]
        out.append({"conv": turns[0]["conv"], "block": turns[0]["block"], "costs": [list(costs) for costs, _ in ways],
                    "ranks": [list(ranks) for _, ranks in ways], "last": turns[-1]["initial"]})
    return pa.Table.from_pylist(out, LINKS)


def _states(blocks: pa.Table) -> pa.Table:
    """The states in which a conversation enters and leaves each of its blocks."""
    rows = blocks.sort_by("block").to_pylist()
    after = [grammar.ENDING_COSTS]
    for row in reversed(rows[1:]):
        after.append(tuple(min(c + a for c, a in zip(costs, after[-1], strict=True)) for costs in row["costs"]))
    state, before, out = grammar.NONE, None, []
    for row, rest in zip(rows, reversed(after), strict=True):
        end = grammar.crossing(row["costs"][state], row["ranks"][state], rest)
        out.append({"conv": row["conv"], "block": row["block"], "start": state, "end": end, "before": before,
                    "closes": row is rows[-1]})
        state, before = end, row["last"]
    return pa.Table.from_pylist(out, STATES)


def _edits(block: pa.Table) -> pa.Table:
    out = []
    for turns, symbols in _conversations(block):
        state, end, before = turns[0]["start"], turns[0]["end"], turns[0]["before"]
        if state is None:  # it lies in this block as a whole
            state = grammar.NONE
            end = grammar.crossing(*grammar.forward(symbols, state), grammar.ENDING_COSTS)
        edits = grammar.cheapest_edits(symbols, state, end)
        if turns[0]["closes"] is not False:
            edits[-1] += grammar.ENDING[end]
        for turn, symbol, edit in zip(turns, symbols, edits, strict=True):
            left, state = grammar.turns_left(edit, state, symbol)
            out.append({"place": turn["place"], "before": before, "edits": edit,
                        "left": [{"role": role, "own_text": own} for role, own in left]})
            before = turn["initial"]
    return pa.Table.from_pylist(out, EDITS)


def digests(lines: DataFrame, *order: str) -> DataFrame:
    """``conv`` and ``sha256`` of its ``line`` texts in ``order``, joined by line feeds.

    A conversation's lines pass through one task, but are never held together: each is hashed as it comes.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            ids, found = [], []
            for next_conv, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if next_conv != conv:
                    if digest:
                        ids.append(conv)
                        found.append(digest.hexdigest())
                    conv, digest = next_conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], names=["conv", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([digest.hexdigest()])], names=["conv", "sha256"])

    together = lines.repartition("conv").sortWithinPartitions("conv", *order)
    return together.select("conv", "line").mapInArrow(hashed, "conv long, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong in each conversation, and what its repair cost.

    One row for each distinct ``conv_id`` of ``conversations``: ``gaps`` (numbers missing between its first and
    last turn), turns that are ``blank``, ``duplicate`` or ``truncated``, ``illegal`` neighbours (initials other
    than su, ua and au), the ``cost`` of the cheapest edits, those edits as text (``audit``), and a digest of the
    repaired turns, written ``role:text`` and joined by line feeds. One without turns has zeros and empty texts.
    """
    ordered = ordered_turns(turns)
    folder = run_folder(turns.sparkSession, "planned_edits")
    planned_edits(ordered).write.parquet(folder)
    edits = turns.sparkSession.read.parquet(folder)

    def letters(of: str) -> Column:
        return F.length(F.regexp_replace("edits", f"[^{of}]", F.lit("")))

    cost = (2 * letters("IR") + 3 * letters("D")
            + F.when((F.col("fault") == "truncated") & ~F.contains("edits", F.lit("D")), 1).otherwise(0))
    illegal = ~F.concat("before", "initial").isin("su", "ua", "au")
    # edits are first joined block by block, so that no more than a letter or two a turn meet at the end
    parts = (edits.groupBy("conv", F.shiftright("place", BLOCK_BITS).alias("block"))
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "edits"))), lambda e: e["edits"]), "")
                  .alias("edits"),
                  F.min("turn").alias("low"), F.max("turn").alias("high"), F.sum(cost).alias("cost"), F.count_if(illegal).alias("illegal"),
                  *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated"))))
    sums = ("blank", "duplicate", "truncated", "illegal", "cost")
    found = parts.groupBy("conv").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "edits"))), lambda e: e["edits"]), "").alias("audit"),
        (F.max("high") - F.min("low") + 1).alias("span"), *(F.sum(c).alias(c) for c in sums))
    numbers = edits.groupBy("conv").agg(F.count_distinct("turn").alias("numbers"))
    lines = repaired_turns(ordered, edits).select("conv", "place", "at", F.concat_ws(":", "role", "text").alias("line"))
    zero = F.lit(0).cast("long")
    return (conversations.select(F.col("conv_id").cast("long").alias("conv")).distinct()
            .join(found, "conv", "left").join(numbers, "conv", "left").join(digests(lines, "place", "at"), "conv", "left")
            .select(F.col("conv").alias("conv_id"), F.coalesce(F.col("span") - F.col("numbers"), zero).alias("gaps"),
                    *(F.coalesce(c, zero).alias(c) for c in sums), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")))
