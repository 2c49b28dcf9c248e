"""Quality and toxicity scores: held-out accuracy, and odd rows."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from busgrid.llm import quality, textscan, toxicity


def test_words_and_hashes_of_a_block():
    texts = ["one  two\x0bone", None, "", "  two one\n", "x" * 50]
    seen = {}
    for block in textscan.blocks(texts, limit=20):
        begin, end = block.words()
        for b, e, h in zip(begin, end, block.hashes(begin, end), strict=True):
            seen.setdefault("".join(map(chr, block.codes[b:e])), set()).add(int(h))
    assert set(seen) == {"one", "two", "x" * 50} and all(len(h) == 1 for h in seen.values())
    assert len(set.union(*seen.values())) == 3


def test_equal_one_word_texts_score_alike():
    labelled = [(f"{'awful' if i % 2 else 'lovely'} word{i % 7}", i % 2) for i in range(60)]
    texts = ["awful", "awful", None, "awful", "awful awful", "awful", "lovely"]
    for scores in (quality.score_texts(texts, *quality.train(labelled)),
                   toxicity.score_texts(texts, toxicity.train(labelled, turns=(30, 10, 10)))):
        assert np.ptp(scores[[0, 1, 3, 5]]) < 1e-6 and scores[0] > scores[6]


def test_long_texts_teach_too(spark):
    """Only invented texts of over 20,000 characters carry the signal."""
    rows = [(i, f"{'lorem' if i % 2 else 'ipsum'} word{i % 7} " * 2500, i % 2) for i in range(60)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([r[::2] for r in rows], "doc_id long, quality int")
    assert min(len(r[1]) for r in rows) > 20_000
    assert all((r.score > 0.5) == r.doc_id % 2 for r in quality.score_quality(docs, labels).collect())


def _accuracy(scored, labels, label):
    rows = scored.where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id").select("predicted", label).collect()
    assert len(rows) > 300
    good, bad = ([r.predicted == r[label] for r in rows if r[label] == y] for y in (1, 0))
    return np.mean(good), np.mean(bad)


def test_quality_on_held_out_documents(table):
    docs, labels = table("documents", "sf0.1"), table("labels", "sf0.1")
    good, bad = _accuracy(quality.score_quality(docs, labels), labels, "quality")
    assert good > 0.97 and bad > 0.95


def test_toxicity_on_held_out_documents(table):
    docs, labels = table("documents", "sf0.1"), table("labels", "sf0.1")
    toxic, clean = _accuracy(toxicity.score_toxicity(docs, labels), labels, "toxic")
    assert toxic > 0.85 and clean > 0.95


@pytest.mark.parametrize("score,label", [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_odd_rows_get_a_score(spark, score, label):
    rows = [(i, f"word{i} and more", i % 2) for i in range(40)]
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None)], f"doc_id long, {label} int")
    docs = spark.createDataFrame([(i, t, "x", 1.5) for i, t, _ in rows] + [(90, None, None, None), (91, "", "", 0.0), (91, "", "", 0.0), (92, "long " * 60_000, "", 0.0), (None, "lost", "", 0.0)],
                                 "doc_id long, text string, label string, score double")
    got = score(docs, labels).collect()
    assert len(got) == 45 and all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    by_id = {r.doc_id: r.score for r in got}
    assert abs(by_id[90] - by_id[91]) < 1e-6
    assert score(docs.limit(0), labels).count() == 0
    assert {round(r.score, 6) for r in score(docs, labels.limit(0)).collect()} == {0.5}
