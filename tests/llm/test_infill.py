"""Fill-in-the-middle examples against a plain-Python version."""

import hashlib
import re

from busgrid.llm import infill

TEXTS = [None, "", "\n", "one line", "one line\n", "a\nb\n\nc", "\r\n tab\t\n", "$1 \\ $2\n{3}+\n<P", "has <M> inside\nx", "\U0001f600\né\n中\n" * 50,
         "line\n" * 60_000 + "end", "x" * 300_000, "<S\n><P\n>S>\n", "\n" * 20_000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(doc_id, text, percent=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{'' if doc_id is None else doc_id}")
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(lines), "plain", None, None, sha(text), sha(text)
    form = "spm" if h[3] % 100 < 50 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(lines), form, len(prefix), len(middle), sha(out), sha(text)


def check(docs, percent=100):
    got = infill.infill_digests(infill.to_infill(docs, percent=percent)).collect()
    want = [plain_version(r.doc_id, r.text, percent) for r in docs.select("doc_id", "text").collect()]
    key = lambda r: (r[0] is not None, r[0], r[5])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    return {r.form for r in got}


def test_odd_texts(spark):
    rows = [(i + 20 * k, t, k, "n") for k in range(6) for i, t in enumerate(TEXTS)] + [(None, "a\nb\nc", 0, ""), (5, "a\nb\nc", 0, ""), (5, "a\nb\nc", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, output string")
    assert check(docs) == {"plain", "psm", "spm"} == check(docs, percent=40)
    assert infill.to_infill(docs.limit(0)).count() == 0


def test_stored_documents(table):
    assert check(table("documents")) >= {"psm", "spm"}
