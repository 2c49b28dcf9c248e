"""Ids from the table of prefixes against the SentencePiece library."""

import hashlib
import random

import numpy as np
import pytest

from busgrid.llm import pieces

TEXTS = [None, "", " ", "  two  spaces  ", "\n\n a\tb\r\n", "▁x▁ y", " " * 40 + "x", "x" + " " * 37, " " * 17 + "\n", "\U0001f600\U0001f600 é 中文字",
         "<s> </s><unk> <0x0A>", "a\0b", "﻿x �", "it's (fine), 12,345.67!", "x" * 50_000, "the" * 20_000, "long text " * 30_000]


@pytest.fixture(scope="module")
def encoder():
    return pieces.PieceEncoder(pieces.piece_model())


def ids(encoder, text):
    return np.frombuffer(encoder.encode(text), "<i4").tolist()


def test_random_texts(encoder):
    rng, known = random.Random(5), list(encoder.ids)
    texts = ["".join(rng.choice("aabcdeehinorst  \n.,THE1290éü中") for _ in range(rng.randrange(60))) for _ in range(5000)]
    texts += ["".join(rng.choice(known[:5000]) for _ in range(8)).replace("▁", rng.choice(["", " "])) for _ in range(5000)]
    assert [ids(encoder, t) for t in texts] == encoder.model.encode(texts)


def check(encoder, docs):
    found = pieces.piece_digests(pieces.encode_pieces(docs, pieces.piece_model(), decoded=True)).collect()
    sha, want = lambda text: hashlib.sha256(text.encode()).hexdigest(), []
    for r in docs.select("doc_id", "text").collect():
        row = encoder.model.encode(r.text or "", add_eos=True)
        want.append((r.doc_id, len(row), sha(" ".join(map(str, row))), sha(encoder.model.decode(row))))
    key = lambda r: (r[0] is not None, r[0], r[2])
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)


def test_odd_rows(spark, encoder):
    rows = [(i, t, i, "x") for i, t in enumerate(TEXTS)] + [(None, "lost", 0, ""), (3, "again", 0, ""), (3, "again", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, n_tokens string")
    check(encoder, docs)
    check(encoder, docs.limit(0))


def test_stored_documents(encoder, table):
    check(encoder, table("documents"))
