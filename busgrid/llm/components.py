"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busgrid.plans.storage import stage


def smallest_reachable(edges: DataFrame, run_id: str) -> DataFrame:
    """node and label: for every node of edges (a, b), the smallest node that edges lead to.

    Alternates two steps until nothing changes: each node's larger neighbours are tied
    to its smallest neighbour, then its smaller ones and itself. Both keep the
    components, and turn each into a star in about as many rounds as the logarithm of
    its size. A node's neighbours are never gathered in one place: their minimum comes
    from a partial aggregation and goes back by a join. Each round is written as a table.
    """
    star = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).where("node != label").distinct()
    mark, turn = None, 0
    while True:
        both = star.unionByName(star.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = both.groupBy("node").agg(F.min("label").alias("near")).select("node", F.least("near", "node").alias("least"))
        large = (both.join(least, "node").where("label > node")
                 .select(F.col("label").alias("node"), F.col("least").alias("label")).distinct())
        least = large.groupBy("node").agg(F.min("label").alias("least"))
        small = (large.join(least, "node").select(F.explode(F.array(
            F.struct(F.col("label").alias("node"), F.col("least").alias("label")),
            F.struct("node", F.col("least").alias("label")))).alias("e")).select("e.*").where("node != label").distinct())
        star = stage(small, f"components_{turn}", run_id)
        # equal sums of a hash of every edge: the same edges as a round ago
        now = star.agg(F.count("*"), F.sum(F.xxhash64("node", "label") % (1 << 40))).first()
        if now == mark:
            return star
        mark, turn = now, turn + 1
