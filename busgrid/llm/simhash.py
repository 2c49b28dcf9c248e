"""SimHash fingerprints, and near copies by multi-index hashing.

A fingerprint has 64 bits: a bit is set if it is set in over half the hashes of the
text's word shingles. Two texts are linked if their fingerprints differ in at most
`max_bits` bits; links join documents into components.

To find all links without comparing all pairs, a fingerprint is cut into segments. Of
two linked ones at least one segment differs in no more than max_bits // segments
bits. So each fingerprint is stored under each of its segments, and looked up under
every value in that small Hamming ball; matches are checked on all 64 bits. Equal
fingerprints are one entry, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busgrid.llm.components import smallest_reachable
from busgrid.plans.storage import new_run_id, stage

SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of a whole text. Capitals A to Z count as small; words end at space and the controls 9 to 13.

    A text of fewer words than a shingle is one shingle; one without words (null too) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, *further: Column) -> DataFrame:
    """doc_id, fingerprint (its 64 bits as a signed long) and further columns of each row of docs."""

    @F.pandas_udf("long")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", of("text").alias("fingerprint"), *further)


def _entries(segment: int, own: Column) -> Callable[[list[int]], Column]:
    """Table keys of a segment's value with each of some sets of bits flipped."""
    return lambda flips: F.transform(F.lit(flips).cast("array<long>"), lambda x: F.struct(
        F.lit(segment).alias("segment"), own.bitwiseXOR(x).alias("value")))


def links(prints: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs a, b (a < b) of the different fingerprints in prints that differ in at most max_bits bits."""
    known = prints.select(F.col("fingerprint").alias("a")).where("a is not null").distinct()
    stored, sought = [], []
    for i in range(segments):
        low, high = i * 64 // segments, (i + 1) * 64 // segments
        own = F.shiftrightunsigned("a", low).bitwiseAND(F.lit((1 << high - low) - 1))
        ball = [sum(1 << b for b in bits) for r in range(max_bits // segments + 1) for bits in combinations(range(high - low), r)]
        entry = _entries(i, own)
        stored.append(entry([0]))
        sought.append(entry(ball))
    stored = known.select(F.col("a").alias("b"), F.inline(F.flatten(F.array(*stored))))
    sought = known.select("a", F.inline(F.flatten(F.array(*sought))))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return sought.join(stored, ["segment", "value"]).where(near).select("a", "b").distinct()


def _labelled(classes: DataFrame, max_bits: int, run: str) -> DataFrame:
    """classes, which has a row for each fingerprint, with a label that linked fingerprints share."""
    pairs = stage(links(classes, max_bits), "fingerprint_links", run)
    reached = smallest_reachable(pairs, run)
    return (classes.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("label", F.coalesce("label", "fingerprint")))


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for each row of docs.

    component_id is the smallest doc_id that links lead to, the document's own included.
    Texts without words (null, empty) share fingerprint 0 and link like any other; a
    repeated row gets equal values; rows without a doc_id are linked, but name no
    component (null if no other row does). An empty table stays empty, and further
    columns of docs are ignored. All work beyond the fingerprints is on distinct ones.
    """
    run = new_run_id()
    prints = stage(fingerprints(docs, shingle_words), "fingerprints", run)
    classes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint_classes", run)
    labelled = _labelled(classes, max_bits, run)
    least = labelled.groupBy("label").agg(F.min("id").alias("component_id"))
    named = labelled.join(least, "label").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of docs, with their columns, that stand for their component: one for each.

    It is the row with the smallest doc_id, and of different texts with that doc_id the
    one with the smallest hash. Rows without a doc_id stay only where a component has no
    other. Unlike texts all stay, whatever their doc_id.
    """
    run = new_run_id()
    text_hash = lambda text: F.md5(F.coalesce(text, F.lit("")).cast("binary"))
    prints = fingerprints(docs, shingle_words, text_hash(F.col("text")).alias("text_hash"))
    texts = prints.groupBy("fingerprint", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("kept_id"), "text_hash", "n"))
    classes = stage(texts.groupBy("fingerprint").agg(first.alias("first")), "fingerprint_classes", run)
    kept = _labelled(classes, max_bits, run).groupBy("label").agg(F.min("first").alias("first")).select("first.*")
    rows = docs.select(F.struct("*").alias("row"))
    both = rows.join(kept, F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (text_hash(F.col("row.text")) == F.col("text_hash")))
    single = both.where("n = 1").select("row.*")
    repeated = both.where("n > 1").groupBy("kept_id", "text_hash").agg(F.first("row").alias("row")).select("row.*")
    return single.unionByName(repeated)
