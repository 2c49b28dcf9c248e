"""Approximate nearest neighbours on a robust-pruned directed graph.

Different vectors are dealt to shards of about `shard_rows`, and each shard links its
vectors in a directed graph. Greedy searches of the growing graph propose neighbours
for a vector. Of these the nearest is kept, then the next one that is not much closer to
a kept one than to the vector itself (by the factor `ALPHA`), and so on: the edges stay
few and lead in all directions. The graphs are stored. Blocks of queries then follow the
edges by beam search in each shard; the shards' results are merged. Distances are Euclidean.

Copies of a vector are one node of the graph, which knows their smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busgrid.plans.storage import new_run_id, stage

DEGREE, BEAM, ALPHA = 24, 48, 1.2
#: Nearest proposals that pruning looks at.
OPTIONS = 64
#: Queries that search a shard in one task.
QUERY_BLOCK = 16384
#: A node of a shard's graph: its vector, the ids that have it, its neighbours, and the node where searches start.
NODE = "length int, shard long, node int, v array<double>, ids array<long>, near array<int>, start int"


def _squares(points: np.ndarray, rows: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances from to[i] to points[rows[i, j]]; infinite where the row is -1."""
    away = points[rows] - to[:, None]
    return np.where(rows < 0, np.inf, np.einsum("ijk,ijk->ij", away, away))


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, to: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The up to `beam` nodes nearest to each row of `to` that a search from start meets, nearest first, with squared distances.

    -1 fills rows with fewer. All searches advance together: each step opens the nearest
    node that isn't open yet and takes its neighbours in.
    """
    n = len(to)
    nodes = np.full((n, beam), -1)
    nodes[:, 0] = start
    far = _squares(points, nodes, to)
    opened = nodes < 0
    active = np.arange(n)
    while len(active):
        pick = np.argmin(np.where(opened[active], np.inf, far[active]), axis=1)
        opened[active, pick] = True
        more = edges[nodes[active, pick]]
        more = np.where((more[:, :, None] == nodes[active][:, None, :]).any(2), -1, more)
        both = np.concatenate([nodes[active], more], axis=1)
        away = np.concatenate([far[active], _squares(points, more, to[active])], axis=1)
        seen = np.concatenate([opened[active], more < 0], axis=1)
        order = np.argsort(away, axis=1, kind="stable")[:, :beam]
        nodes[active], far[active], opened[active] = (np.take_along_axis(x, order, 1) for x in (both, away, seen))
        active = active[~opened[active].all(1)]
    return nodes, far


def prune(points: np.ndarray, own: np.ndarray, options: np.ndarray) -> np.ndarray:
    """Up to DEGREE of each row's options as neighbours of the node own[i]: near ones in different directions."""
    options = np.sort(np.where(options == own[:, None], -1, options), axis=1)
    options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
    far = _squares(points, options, points[own])
    order = np.argsort(far, axis=1, kind="stable")[:, :OPTIONS]
    options, far = np.take_along_axis(options, order, 1), np.take_along_axis(far, order, 1)
    there = points[options]
    norm = np.einsum("ijk,ijk->ij", there, there)
    between = ALPHA ** 2 * (norm[:, :, None] + norm[:, None, :] - 2 * there @ there.transpose(0, 2, 1))
    kept, rows = np.full((len(own), DEGREE), -1), np.arange(len(own))
    for i in range(DEGREE):
        best = np.argmin(far, axis=1)
        left = np.isfinite(far[rows, best])
        if not left.any():
            break
        kept[left, i] = options[rows, best][left]
        far[rows, best] = np.inf
        far[left[:, None] & (between[rows, best] <= far)] = np.inf
    return kept


def build_graph(points: np.ndarray, batch: int = 512, seed: int = 3) -> tuple[np.ndarray, int]:
    """Edges (DEGREE a node, -1 for none) and the start node of a graph over points."""
    n, rng = len(points), np.random.default_rng(seed)
    start = int(np.argmin(((points - points.mean(0)) ** 2).sum(1)))
    edges = np.full((n, DEGREE), -1)
    edges[:, :min(4, n)] = rng.integers(0, n, (n, min(4, n)))
    order = rng.permutation(n)
    for own in (x for _ in range(2) for x in np.array_split(order, -(-n // batch))):
        near, _ = beam_search(points, edges, start, points[own])
        edges[own] = prune(points, own, np.concatenate([near, edges[own]], axis=1))
        # the way back: each new neighbour considers its node too
        back, source = edges[own].ravel(), np.repeat(own, DEGREE)
        source, back = source[back >= 0], back[back >= 0]
        by = np.argsort(back, kind="stable")
        nodes, first, count = np.unique(back[by], return_index=True, return_counts=True)
        for lo in range(0, count.max(initial=0), BEAM):
            some = count > lo
            place = first[some][:, None] + lo + np.arange(BEAM)
            new = np.where(np.arange(lo, lo + BEAM) < count[some][:, None], source[by][np.minimum(place, len(by) - 1)], -1)
            edges[nodes[some]] = prune(points, nodes[some], np.concatenate([edges[nodes[some]], new], axis=1))
    return edges, start


def _walked(exact: np.ndarray) -> np.ndarray:
    """The vectors as graph searches see them: scaled, in single precision unless some are much larger than others."""
    sizes = np.abs(exact).max(axis=1)
    scaled = exact / sizes.max()
    return scaled if sizes.max() > 1e4 * sizes.min() else scaled.astype(np.float32)


def _link(stored: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard with their edges."""
    stored = stored.sort_values("ids", key=lambda x: x.map(lambda i: i[0]))
    edges, start = build_graph(_walked(np.stack(stored["v"].to_numpy())))
    return stored.assign(node=np.arange(len(stored)), near=list(edges), start=start)


def nearest(vectors: DataFrame, k: int = 10, every: int = 100, shard_rows: int = 4096) -> DataFrame:
    """query_id, rank, vec_id and score: the k nearest vectors found for each vector whose vec_id is divisible by `every`.

    score is the Euclidean distance in double precision; ties go to the smaller vec_id,
    and a query is no neighbour of itself. Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows without a vec_id; vectors of
    different lengths never meet. Rows that repeat a vec_id and vector count once.
    With fewer than k candidates all are returned; an empty table gives no rows. Further
    columns are ignored.
    """
    run = new_run_id()
    parts = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    rows = vectors.select("vec_id", parts.alias("v")).where(F.col("vec_id").isNotNull() & usable).withColumn("same", F.xxhash64("v"))
    # of equal vectors only the k + 1 smallest ids can be results; the limit applies before the shuffle
    first = F.dense_rank().over(Window.partitionBy("same", "v").orderBy("vec_id"))
    nodes = (rows.withColumn("nth", first).where(F.col("nth") <= k + 1)
             .groupBy("same", "v").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))
    nodes = stage(nodes, "vectors", run)
    queries = rows.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "v").dropDuplicates()
    shards = max(1, -(-nodes.count() // shard_rows))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    dealt = nodes.select(F.size("v").alias("length"), F.pmod("same", F.lit(shards)).alias("shard"), "v", "ids")
    graphs = stage(dealt.groupBy("length", "shard").applyInPandas(_link, NODE), "graphs", run)
    # a block of queries meets each shard in one task; larger inputs have more tasks, not larger ones
    left = graphs.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = queries.select("query_id", "v", F.size("v").alias("length"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))

    def search(stored: pd.DataFrame, sought: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or sought.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stored = stored.sort_values("node")
        exact, to = np.stack(stored["v"].to_numpy()), np.stack(sought["v"].to_numpy())
        points, scale = _walked(exact), np.abs(exact).max()
        edges, start, ids = np.stack(stored["near"].to_numpy()), int(stored["start"].iloc[0]), stored["ids"].to_numpy()
        out = []
        for i in range(0, len(to), 512):
            found, _ = beam_search(points, edges, start, (to[i:i + 512] / scale).astype(points.dtype))
            for query, target, own in zip(sought["query_id"].to_numpy()[i:i + 512], to[i:i + 512], found, strict=True):
                own = own[own >= 0]
                score = np.sqrt(((exact[own] - target) ** 2).sum(1))
                near = sorted((s, v) for s, node in zip(score.tolist(), own.tolist(), strict=True) for v in ids[node] if v != query)
                out += [(query, v, s) for s, v in near[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["length", "shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
