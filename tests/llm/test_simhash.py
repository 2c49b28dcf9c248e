"""Fingerprints and near copies against a plain version."""

import re

import xxhash

from busgrid.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    """Smallest id reachable, by comparing all pairs."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= bits and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def check(docs):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.select("doc_id", "text").collect()]
    label = plain_components(rows, 3)
    got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_copies(docs).collect())
    assert got == sorted((i, f"{p:016x}", label[i]) for i, p in rows)


def test_near_copies_of_stored_documents(table):
    check(table("documents"))


def test_chains_copies_and_odd_texts(spark):
    # the texts are made up: a base with single words changed, some in a row
    words = [f"w{i}" for i in range(400)]
    rows, text = [], list(words)
    for i in range(30):
        text[(i * 37) % 400] = f"new{i}"
        rows.append((100 - i, " ".join(text), "f", 1))
    rows += [(7, None, "f", 1), (3, "", "f", 1), (5, "  \n", "f", 1), (1, "ONE two", "f", 1), (2, "one TWO", "f", 1), (2, "one TWO", "f", 1), (9, "É one", "f", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n int")
    check(docs)
    assert simhash.near_copies(docs.limit(0)).count() == 0
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in simhash.near_copies(docs).collect()})


def test_unlike_texts_stay_whatever_their_id(spark):
    # made-up texts: four without an id, three that share one, and copies of some
    unlike = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcdefg"]
    rows = [(None, t) for t in unlike[:4]] + [(8, t) for t in unlike[4:]] + [(None, unlike[0]), (8, unlike[4]), (None, unlike[5]), (9, unlike[6]), (3, unlike[1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string")
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    want = [(None, unlike[0]), (3, unlike[1]), (None, unlike[2]), (None, unlike[3]), *((8, t) for t in unlike[4:])]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=lambda r: r[1]) == want


def test_links_find_all_close_pairs(spark):
    import random
    rng = random.Random(4)  # made-up fingerprints around a few centres
    values = {0, -1}
    for _ in range(40):
        centre = rng.getrandbits(64)
        for _ in range(12):
            x = centre
            for _ in range(rng.randrange(4)):
                x ^= 1 << rng.randrange(64)
            values.add(x - (1 << 64) if x >> 63 else x)
    found = {(r.a, r.b) for r in simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()}
    assert found == {(a, b) for a in values for b in values if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}
