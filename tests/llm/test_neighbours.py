"""Nearest vectors: recall against brute force, ties, and odd vectors."""

import math
from collections import defaultdict

import numpy as np

from busgrid.llm import neighbours


def brute(rows, k=10, every=100):
    usable = {(i, tuple(v)) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q, v in usable:
        if q % every == 0:
            a = np.array(v)
            out[q] = sorted((float(np.sqrt(((np.array(w) - a) ** 2).sum())), i) for i, w in usable if i != q and len(w) == len(v))[:k]
    return out


def found(vectors, **options):
    out = defaultdict(list)
    for r in sorted(neighbours.nearest(vectors, **options).collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out[r.query_id]) + 1
        out[r.query_id].append((r.score, r.vec_id))
    return out


def test_recall_on_stored_vectors(table):
    vectors = table("embeddings", "sf0.1")
    want = brute([(r.vec_id, r.embedding) for r in vectors.collect()])
    got = found(vectors, shard_rows=1000)
    assert set(got) == set(want) and all(len(got[q]) == 10 and got[q] == sorted(got[q]) for q in got)
    near = [len({i for _, i in got[q]} & {i for _, i in want[q]}) / 10 for q in want]
    assert np.mean(near) >= 0.95
    exact = {(q, i): s for q in want for s, i in want[q]}
    assert all(abs(exact.get((q, i), s) - s) < 1e-12 for q in got for s, i in got[q])


def test_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(i, [float(i % 5), 1.0]) for i in range(40, 60)]
    rows += [(100, [1.0, 2.0]), (100, [1.0, 2.0]), (200, None), (300, [0.0, 0.0]), (400, [1.0, None]), (500, [nan, 1.0]), (600, [inf, 1.0]),
             (700, [1.0, 2.0, 3.0]), (701, [1.0, 2.0, 4.0]), (None, [1.0, 2.0]), (800, [])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, score string, rank int")
    got = found(vectors)
    assert dict(got) == brute(rows)
    assert [i for _, i in got[100]] == list(range(10)) and [i for _, i in got[700]] == [701]
    assert neighbours.nearest(vectors.limit(0)).count() == 0


def test_blocks_of_queries_read_the_same_graphs(table, monkeypatch):
    vectors = table("embeddings")
    whole = found(vectors, every=7)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    assert found(vectors, every=7) == whole and len(whole) > 40


def test_one_huge_vector_hides_no_others(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(1, 1500)] + [(5000, [1e25] * 8)]
    got, want = found(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), brute(rows)
    assert set(got) == set(want)
    assert np.mean([len({i for _, i in got[q]} & {i for _, i in want[q]}) / 10 for q in want]) >= 0.9
