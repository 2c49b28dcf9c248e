"""Mixing, sharding and places within groups."""

import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from busgrid.llm import mixing, sharding


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share by weight, cut at the cap, and share the rest again until nothing is cut."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return out | {s: level * weight[s] for s in free}
        for s in over:
            out[s] = most * sizes[s]
            left -= out[s]
        free -= over
    return out


def check_mix(docs):
    rows = docs.select("doc_id", "text", "source").collect()
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows}
    source = {r.doc_id: r.source for r in rows}
    sizes = Counter()
    for r in rows:
        sizes[r.source] += size[r.doc_id]
    want = targets(sizes)
    got = mixing.mix_copies(docs).collect()
    assert len(got) == len(rows)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in got:
        s = source[r.doc_id]
        assert r["size"] == size[r.doc_id] and r.source_size == sizes[s] and abs(r.target - want[s]) < 1e-6 * (1 + want[s])
        assert 0 <= r.taken <= 2 * r["size"] and r.taken == r.copies * r["size"]
        taken[s] += r.taken
        largest[s] = max(largest[s], r["size"])
    for s, words in taken.items():
        assert abs(words - want[s]) <= 2 * largest[s] + 0.02 * want[s]
    again = mixing.mix_copies(docs.repartition(5, F.rand(3))).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_mix_of_stored_documents(table):
    check_mix(table("documents"))
    check_mix(table("documents", "sf0.1"))


def test_mix_of_odd_rows(spark):
    rows = [(i, "w " * (i % 7), ["b", "a", None, "", "Z", "é"][i % 6], 1) for i in range(300)] + [(900, None, "none", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    check_mix(docs)
    assert mixing.mix_copies(docs.limit(0)).count() == 0
    mixed = mixing.mix(docs)
    copies = {r.doc_id: r.copies for r in mixing.mix_copies(docs).collect()}
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({d: n for d, n in copies.items() if n})


def check_shards(docs, n):
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.select("doc_id", "text").collect())
    got = sharding.assign_shards(docs).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == texts
    slots = defaultdict(list)
    for r in got:
        assert 0 <= r.shard < 16 and r.grown_shard in (r.shard, 16)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return got


def test_shards_of_stored_documents(table):
    got = check_shards(table("documents", "sf0.1"), 16)
    assert max(Counter(r.shard for r in got).values()) < 1.25 * len(got) / 16
    assert 0.7 < sum(r.grown_shard == 16 for r in got) / (len(got) / 17) < 1.3
    check_shards(table("documents"), 16)


def test_shards_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, None, 1), (2, "", 1), (None, "é", 1), (None, "x", 1)], "doc_id long, text string, shard int")
    check_shards(docs, 16)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_only_changed_branches_gain_rows(spark):
    even = sharding.ShardTree.even(8, per_rack=2)
    heavier = sharding.ShardTree(((even.regions[0][0], {2: 1.0, 3: 3.0}), even.regions[1]))
    key = F.col("id")
    moved = (spark.range(20_000).select(sharding.shard_of(key, even).alias("a"), sharding.shard_of(key, heavier).alias("b"))
             .where("a != b").groupBy("a", "b").count().collect())
    # the other region only loses rows, and the rack without a change loses none to it
    assert moved and all(r.b < 4 for r in moved)
    assert all(r.b in (2, 3) for r in moved if r.a < 4) and all(r.b == 3 for r in moved if r.a in (2, 3))
