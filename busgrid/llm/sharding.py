"""Sharding by a hierarchical weighted hash tree.

The tree has regions, racks and shards; a branch weighs as much as the shards below
it. At each level a row draws, for every branch, an exponential number with the
branch's weight as its rate, from a hash of its key and the branch, and goes down where
it is smallest. So branches get rows in proportion to their weights, and if one weight
grows, rows move only into that branch: all other draws stay as they were.

To add a shard without moving rows between the others, add it as a region of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busgrid.llm.places import numbered
from busgrid.plans.storage import new_run_id, stage

BUCKETS = 1024


@dataclass(frozen=True)
class ShardTree:
    """Weights of shards by region and rack: regions[i][j] maps shard numbers to weights."""

    regions: tuple[tuple[dict[int, float], ...], ...]

    @staticmethod
    def even(shards: int, per_rack: int = 4, racks: int = 2) -> ShardTree:
        """Equal shards 0 to shards - 1, per_rack in a rack and racks in a region."""
        groups = [range(i, min(i + per_rack, shards)) for i in range(0, shards, per_rack)]
        filled = [{s: 1.0 for s in g} for g in groups]
        return ShardTree(tuple(tuple(filled[i:i + racks]) for i in range(0, len(filled), racks)))

    def with_region(self, shard: int, weight: float = 1.0) -> ShardTree:
        """The tree with one more shard, in a new region."""
        return ShardTree((*self.regions, ({shard: weight},)))

    def branches(self) -> dict[str, dict[str, float]]:
        """The weighted branches below each inner node; shards are named by their numbers."""
        below: dict[str, dict[str, float]] = {"": {}}
        for i, racks in enumerate(self.regions):
            below[""][f"r{i}"] = sum(sum(rack.values()) for rack in racks)
            below[f"r{i}"] = {f"r{i}k{j}": sum(rack.values()) for j, rack in enumerate(racks)}
            for j, rack in enumerate(racks):
                below[f"r{i}k{j}"] = {str(shard): weight for shard, weight in rack.items()}
        return below


def shard_of(key: Column, tree: ShardTree) -> Column:
    """Shard of a key. Null is a key like any other."""
    options = F.create_map(*(x for node, below in tree.branches().items() for x in (F.lit(node), F.array(*(
        F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight")) for name, weight in below.items() if weight > 0)))))

    def draw(branch: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, branch["name"]), 12) + 0.5) / float(1 << 52)
        return F.struct((-F.ln(uniform) / branch["weight"]).alias("draw"), branch["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.element_at(options, node), draw))["name"]
    return node.cast("int")


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard for each row of docs.

    The shard follows from doc_id and the number of shards (law "key"); grown_shard is
    the one with a shard more: either the same or the new one. size is the text's UTF-8
    bytes plus 1, so a null or empty text has 1 (and checksum 0). slot numbers a shard's
    rows from 0 without gaps, by a hash of doc_id. Repeated rows, and rows without a
    doc_id, share a shard and have slots of their own. Further columns are ignored.
    """
    tree = ShardTree.even(shards)
    text = F.coalesce("text", F.lit(""))
    placed = (docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
              .select("*", F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"),
                      shard_of(F.col("doc_id"), tree.with_region(shards)).alias("grown_shard"),
                      F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(BUCKETS)).cast("int").alias("bucket")))
    placed = stage(placed, "shards", new_run_id())  # texts are read once
    return (numbered(placed, ["shard"], ["bucket"], ["doc_id", "text_crc32", "size"], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"))
