"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from busgrid.llm import phrases

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_version(rows, top, least):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(SMALL)):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        inside = {(part, c) for p, c in f.items() if len(p) > 2 and c >= least for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}}
        for p, a in f.items():
            if len(p) > 1 and a >= least and (p, a) not in inside:
                value, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-value, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -value) for i, (value, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up_texts():
    """Invented words with some fixed phrases among them."""
    rng = random.Random(11)
    common = ["De", "la", "été", "no", "x", "big", "red", "fox", "中文", "a b"]
    fixed = ["no zig zag", "new york city", "New  York\tCity hall", "x x x", "red fox jumps over it", "fox jumps over it now then"]
    for i in range(600):
        words = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(common) if rng.random() < 0.7 else f"w{rng.randrange(300)}" for _ in range(rng.randrange(60))]
        yield rng.choice(["en", "fr", None]), "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for w in words)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    rows = [*made_up_texts(), ("en", ""), ("de", "word " * 500), ("de", "end, " * 900), ("fr", "x" * 5000 + " y.")]
    part = pa.RecordBatch.from_pydict({"lang": [lang or "und" for lang, _ in rows], "text": [text for _, text in rows]}).slice(3)

    def pairs():
        found, chunks = Counter(), 0
        for words in phrases._chunks(part):
            chunks += 1
            at = words.whole(2).nonzero()[0]
            found.update((words.langs[o], p) for o, p in zip(words.owner[at], words.phrases(at, 2).to_pylist(), strict=True))
        return found, chunks

    whole, one = pairs()
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 700)
    cut, many = pairs()
    assert cut == whole and one == 1 and many > 50


@pytest.mark.parametrize(("top", "least", "batch"), [(2000, 5, 1 << 18), (12, 5, 200)])
def test_like_a_plain_count(spark, top, least, batch):
    rows = [*made_up_texts(), ("en", None), ("en", ""), ("en", " ,. "), ("de", "word " * 5000), ("de", "end, " * 3000)]
    docs = spark.createDataFrame([(lang, text, i) for i, (lang, text) in enumerate(rows)], "lang string, text string, n int").coalesce(2)
    got = sorted(map(tuple, phrases.collocations(docs, top, least, batch).collect()))
    assert got == plain_version(rows, top, least) and len({r[0] for r in got}) >= 3


def test_stored_documents_and_an_empty_table(spark, table):
    docs = table("documents", "sf0.001")
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    assert sorted(map(tuple, phrases.collocations(docs, 50, 20).collect())) == plain_version(rows, 50, 20)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_past_64_bits(spark):
    a, n, left, right = 900_000_000_007, 10**15 - 1, 1_000_000_000_039, 950_000_000_021
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long").select(phrases.score("a", "n", "l", "r")).first()
    assert row[0] == 1000 * a * n // (left * right)
