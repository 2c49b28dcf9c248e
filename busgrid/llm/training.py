"""Labelled rows for the classifiers, and the split that keeps some of them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no classifier learns from. False for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, rare_rows: int = 0) -> list[tuple[str, int]]:
    """A bounded sample of labelled texts outside the held-out fifth, in a fixed order.

    At most `rows` rows of label 0 or 1 are taken, by a hash of the document id, and
    up to `rare_rows` more of label 1, each with its whole text. Null labels and null texts
    are left out.
    """
    known = (labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("id").isNotNull() & ~held_out(F.col("id"))))
    order = [F.xxhash64("id"), "id", "label"]
    picked = known.orderBy(*order).limit(rows)
    if rare_rows:
        picked = picked.union(known.where("label = 1").orderBy(*order).limit(rare_rows))
    picked = F.broadcast(picked.groupBy("id").agg(F.max("label").alias("label")))  # rows + rare_rows at most
    texts = (docs.select(F.col("doc_id").alias("id"), "text").join(picked, "id")
             .where(F.col("text").isNotNull()).select("id", "text", "label"))
    return [(r.text, r.label) for r in sorted(texts.collect(), key=lambda r: (r.id, r.text))]
