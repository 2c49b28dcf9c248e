"""Quality classifier on supervised subword embeddings.

Every word and every character n-gram inside a word (with its borders) is hashed
to a learned vector. A document is the mean of its vectors, and a softmax layer
turns the mean into the probability of each label. A word that repeats the one
before it counts as one shared "again" word, so that stuttering text looks alike
whatever it repeats. Vectors and output layer are learned by stochastic gradient
descent in numpy, one document a step, on a bounded sample of labelled texts.

Since the output layer is linear, the score of a document is the mean of one number
per hashed n-gram; scoring needs only that table of numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busgrid.llm import textscan
from busgrid.llm.training import held_out, labelled_texts

BITS = 18
GRAMS = (3, 5)
AGAIN = 0


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32)


def _features(block: textscan.Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (position, slot) of the block's n-grams and words."""
    spaces = np.zeros(len(block.codes) + 1, np.int32)
    np.cumsum(textscan.is_space(block.codes), out=spaces[1:])
    for n in GRAMS:
        if len(block.codes) >= n:
            last = len(block.codes) - n
            at = np.flatnonzero(spaces[n - 1:n + last] == spaces[1:last + 2])  # no space but at its ends
            yield at, _slots(block.hashes(at, at + n))
    begin, end = block.words()
    if len(begin):
        words = block.hashes(begin, end)
        slots = _slots(words)
        slots[block.repeats(begin, words)] = AGAIN
        yield begin, slots


def train(texts: list[tuple[str, int]], dims: int = 8, epochs: int = 8, rate: float = 0.5,
          seed: int = 7) -> tuple[np.ndarray, float]:
    """One number per slot and a constant: a document's logit is the constant plus the mean of its numbers.

    Without texts, or with one label only, all slots are 0 and the constant follows the labels.
    """
    labels = np.array([y for _, y in texts], int)
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return np.zeros(1 << BITS, np.float32), prior
    rng = np.random.default_rng(seed)
    bags = []
    for block in textscan.blocks((t for t, _ in texts), limit=1):  # one text a block
        found = [s for _, s in _features(block)]
        slots, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.int32), return_counts=True)
        bags.append((slots, (counts / max(1, counts.sum())).astype(np.float32)))
    vectors = rng.uniform(-1 / dims, 1 / dims, (1 << BITS, dims)).astype(np.float32)
    out = rng.normal(0, 0.5, (dims, 2)).astype(np.float32)
    bias = np.log(np.array([1 - share, share], np.float32))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            slots, weights = bags[i]
            mean = weights @ vectors[slots]
            z = mean @ out + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[labels[i]] -= 1
            pull = out @ p
            out -= step * 0.1 * np.outer(mean, p)
            vectors[slots] -= (step * 20) * np.outer(weights, pull)
    return (vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def score_texts(texts: Iterable[str | None], table: np.ndarray, constant: float) -> np.ndarray:
    """Probability of label 1 for each whole text."""
    scores = [np.zeros(0)]
    for block in textscan.blocks(texts):
        total, count = np.zeros(len(block.starts)), np.zeros(len(block.starts))
        for at, slots in _features(block):
            # positions ascend, so each text's share is a slice
            edge = np.searchsorted(at, np.append(block.starts, len(block.codes)))
            sums = np.concatenate([[0.0], np.cumsum(table[slots], dtype=np.float64)])
            total += sums[edge[1:]] - sums[edge[:-1]]
            count += np.diff(edge)
        scores.append(1 / (1 + np.exp(-(constant + total / np.maximum(count, 1)))))
    return np.concatenate(scores)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, train_rows: int = 6000) -> DataFrame:
    """doc_id, held_out, score and predicted (score >= threshold) for each row of docs.

    docs has doc_id and text, labels doc_id and quality (0 or 1); further columns are
    ignored. Only text enters the score. A null or empty text gets the share of label 1
    among the training rows, repeated rows get equal scores, an empty table stays empty.
    train_rows bounds the labelled sample; every document is scored whole.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_texts(docs, labels, "quality", train_rows)))

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(score_texts(texts, *model.value))

    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, train_rows: int = 6000) -> DataFrame:
    """The rows of docs, with their columns, whose score reaches the threshold."""
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_texts(docs, labels, "quality", train_rows)))

    @F.pandas_udf("boolean")
    def good(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(score_texts(texts, *model.value) >= threshold)

    return docs.where(good("text"))
