"""Token files: an exact round trip, and how they are stored."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from tokenizers import Tokenizer

from busgrid.llm import token_files

TEXTS = [None, "", " \n", "Plain words, it's 42!", "tab\tand\x0bvertical\x1cfile mark\u00a0space\u2003wide", "e\u0301 combining \u0301alone",
         "ΣΑΣ ΟΔΟΣ", "<|endoftext|> a<|startoftext|>b", "<|ENDOFTEXT|> x<|StartOfText|>, (<|EndOfText|>). <|endoftext|>!",
         "\U0001f600 \U0001f600", "It's IT'S. x'. A|B | c|| (d), 5. a5% ''", "J\u030c, \u0130, \u00c9. \u1e9e!!", "\u0958!! x\u0958?",
         "x" * 50_000, "long text " * 30_000]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return token_files.tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def check(spark, docs, tokenizer, path):
    token_files.write_tokens(docs, path, tokenizer)
    model, start = Tokenizer.from_str(tokenizer), 0
    want = []
    for r in sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text or "")):
        ids = [*model.encode(r.text or "", add_special_tokens=False).ids, 2]
        want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = sorted(map(tuple, token_files.token_index(spark, path).collect()), key=lambda r: r[1])
    assert got == want


def test_round_trip_of_odd_texts(spark, tokenizer, tmp_path):
    rows = [(i * 7 % 11, t, i, "x") for i, t in enumerate(TEXTS)] + [(None, "lost", 0, ""), (3, "again", 0, ""), (3, "again", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int, ids string")
    check(spark, docs, tokenizer, str(tmp_path / "odd"))
    check(spark, docs.limit(0), tokenizer, str(tmp_path / "none"))


def test_spellings_of_a_word_are_remembered_as_one():
    encoder = token_files.WordEncoder(token_files.tokenizer_json())
    encoder.encode(pa.array(["Bus bus, BUS.", "", "bUs, stop."]))
    assert set(encoder.known.to_pylist()) == {"", "bus", "stop", ",", "."}


def test_memory_does_not_grow_with_a_batch():
    encoder, usual = token_files.WordEncoder(token_files.tokenizer_json()), pa.default_memory_pool()
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(1000)) for i in range(1, 3001)])
    pool = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(pool)
    try:
        for part in token_files._slices(texts):
            encoder.encode(part)
    finally:
        pa.set_memory_pool(usual)
    assert texts.nbytes > 16 << 20 and pool.max_memory() < 20 << 20, pool.max_memory()


def test_round_trip_of_stored_documents(spark, table, tmp_path):
    path = str(tmp_path / "tokens")
    check(spark, table("documents"), token_files.tokenizer_json(), path)
    files = [os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".orc")]
    ranges = []
    for f in files:
        ids = pyarrow.orc.ORCFile(f).read(["doc_id"])["doc_id"].to_pylist()
        assert ids == sorted(ids)
        ranges += ids[:1] + ids[-1:]
    assert len(files) > 1 and ranges == sorted(ranges)
