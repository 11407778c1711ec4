"""Shards by a tree of regions, racks and shards, descended by weighted hash draws.

At every node each child draws a number from the row's key and its own name, and the least draw wins. Draws are
exponential with the child's weight as their rate, so a child wins in proportion to its weight, which is the
sum of the weights below it. A child's draw depends on no sibling. When a weight changes, rows therefore move
only into or out of the nodes above it, and all others stay where they are. A shard that opens a region of its
own takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallradar.llm.ordering import numbered
from recallradar.llm.rows import carried

RACKS = 2
SHARDS_PER_RACK = 2


@dataclass(frozen=True)
class Node:
    """A shard (with its number) or an inner node (with children); a shard's weight is its share of the rows."""

    name: str
    shard: int | None = None
    own_weight: float = 1.0
    children: Sequence[Node] = ()

    @property
    def weight(self) -> float:
        return sum(child.weight for child in self.children) if self.children else self.own_weight


def shard_tree(shards: int, weights: Mapping[int, float] | None = None) -> Node:
    """Shards 0 to ``shards`` - 1, two to a rack and two racks to a region, with weight 1 unless ``weights`` says otherwise.

    Names depend on the place in the tree alone, so that a tree with more shards draws alike for those it shares.
    """
    if shards < 1 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("a tree needs at least one shard and no negative weight")
    leaves = [Node(f"shard {n}", n, (weights or {}).get(n, 1.0)) for n in range(shards)]
    racks = _joined(leaves, SHARDS_PER_RACK, "rack")
    return Node("root", children=_joined(racks, RACKS, "region"))


def _joined(nodes: list[Node], size: int, level: str) -> list[Node]:
    return [Node(f"{level} {i // size}", children=nodes[i:i + size]) for i in range(0, len(nodes), size)]


def shard_of(key: Column, tree: Node) -> Column:
    """The shard (int) of each key. A null key counts as one key of its own."""
    children = [child for child in tree.children if child.weight > 0]
    if not tree.children:
        return F.lit(tree.shard)
    if not children:
        raise ValueError(f"no shard under {tree.name} has a weight")
    if len(children) == 1:
        return shard_of(key, children[0])
    draws = [_draw(key, child) for child in children]
    least = F.least(*draws)
    chosen = F.when(draws[0] == least, shard_of(key, children[0]))
    for draw, child in zip(draws[1:-1], children[1:-1], strict=True):
        chosen = chosen.when(draw == least, shard_of(key, child))
    return chosen.otherwise(shard_of(key, children[-1]))


def _draw(key: Column, node: Node) -> Column:
    """An exponential draw: minus the logarithm of a number in (0, 1] that the key and the node's name decide."""
    number = (F.shiftrightunsigned(F.xxhash64(F.lit(node.name), key), 11) + 1) * F.lit(2.0 ** -53)
    return -F.ln(number) / F.lit(node.weight)


def shard_documents(docs: DataFrame, tree: Node, grown: Node | None = None, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Where each row of ``docs`` goes: ``key``, ``size`` (bytes of the text and one for its end), ``text_crc32``,
    ``shard``, ``slot`` (its number in the shard from 0, by key) and ``grown_shard``, the shard under the tree ``grown``.

    The key alone decides the shard, so rows that repeat a key go together, as do those without one. A null text
    has no bytes. Texts are measured where they are read and never move.
    """
    whole = carried(docs, key, text).withColumn("text", F.coalesce("text", F.lit("")))
    own = F.col("key")
    placed = whole.select(
        "key", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        shard_of(own, tree).alias("shard"), (shard_of(own, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    return (numbered(placed, "shard", "key")
            .select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard"))
