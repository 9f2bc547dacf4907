"""Place rows in shards by weighted hash draws down a tree of regions, racks and shards.

Every shard draws a number from the row's key and its own name, scaled by its
weight, and the smallest wins.  A rack's draw is the smallest of its shards', a
region's the smallest of its racks', which is distributed like a draw scaled by
the branch's whole weight.  So a row descends to the region, the rack and the
shard with the smallest draw, and when a weight changes, or a shard is added,
rows move only into or out of that shard, from any number of shards to the next.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A shard (with its number) or a branch; a branch weighs what its children weigh."""

    name: str
    own_weight: float = 0.0
    shard: int | None = None
    children: tuple["Node", ...] = field(default=())

    @property
    def weight(self) -> float:
        return self.own_weight + sum(c.weight for c in self.children)


def tree(shards: int, per_rack: int = 4, racks: int = 2, weights: dict[int, float] | None = None) -> Node:
    """Regions of `racks` racks with `per_rack` shards each, filled in order; shards weigh 1 unless given."""
    leaf = lambda i: Node(f"shard {i}", (weights or {}).get(i, 1.0), i)
    rack = lambda r: Node(f"rack {r}", children=tuple(leaf(i) for i in range(r * per_rack, min(shards, (r + 1) * per_rack))))
    all_racks = [rack(r) for r in range(-(-shards // per_rack))]
    return Node("root", children=tuple(Node(f"region {g}", children=tuple(all_racks[g * racks : (g + 1) * racks]))
                                       for g in range(-(-len(all_racks) // racks))))


def shard_of(key: Column, node: Node) -> Column:
    """The number of the shard that a key descends to; a null key is a key like any other."""
    text = F.coalesce(key.cast("string"), F.lit("\0"))

    def drawn(branch: Node) -> Column:
        if branch.shard is not None:
            bits = F.shiftrightunsigned(F.xxhash64(text, F.lit(branch.name)), 11)
            uniform = (bits + 0.5) / float(1 << 53)
            return F.struct((-F.log(uniform) / branch.weight).alias("draw"), F.lit(branch.shard).alias("shard"))
        draws = [drawn(c) for c in branch.children if c.weight > 0]
        return F.least(*draws) if len(draws) > 1 else draws[0]

    return drawn(node)["shard"]


def with_slots(rows: DataFrame, shard: str, key: str, *, rows_per_block: int = 500_000, to: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in blocks of bounded size.

    Blocks are cut by a hash of the key and ordered by it; the rows before a
    block come from the blocks' counts.
    """
    total = rows.count()
    blocks = max(1, -(-total // rows_per_block))
    cut = rows.withColumn("slot block", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("slot block").rowsBetween(Window.unboundedPreceding, -1)
    counts = cut.groupBy(shard, "slot block").count().select(
        F.col(shard).alias("of shard"), F.col("slot block").alias("of block"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slots before"))
    within = F.row_number().over(Window.partitionBy(shard, "slot block").orderBy(key))
    joined = cut.withColumn("in block", within).join(counts, (F.col(shard) == F.col("of shard")) & (F.col("slot block") == F.col("of block")))
    return joined.select(*rows.columns, (F.col("slots before") + F.col("in block") - 1).cast("long").alias(to))


def placement(docs: DataFrame, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, and its shard once there is one more.

    Only doc_id and the tree decide.  A null text has no bytes; repeated rows
    go to the same shard and take a slot each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree(shards)).alias("shard"),
        shard_of(F.col("doc_id"), tree(shards + 1)).alias("grown_shard"))
    return with_slots(rows, "shard", "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
