"""Toxicity classifier: a bidirectional gated recurrent network with attention pooling.

A word enters as the sum of its own hashed vector and the mean vector of its hashed
character n-grams, in lower case and without ASCII signs. The network reads windows of `WINDOW` words, each overlapping the
next by half; attention over its states gives one score a window, and a document
scores as its most toxic window. So a few words count in a text of any length.

Trained in numpy by gradient descent on a bounded sample of labelled texts. Labels
belong to documents, not windows: the first turn takes windows at random, later ones
mostly the window that scores highest in its document. At the end the scores are
scaled to fit the labels of whole documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busgrid.llm import textscan
from busgrid.llm.training import held_out, labelled_texts

WINDOW = 32
GRAMS = (3, 5)
BITS = 16
INPUTS, STATES = 8, 8


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class Windows:
    """Windows of word numbers, and what the different words are made of.

    tokens  a row of word numbers for each window; 0 stands for a word that repeats
            the one before it, and fills windows of short texts
    text    the text of each window
    word    slot of each word's own vector; word number i + 1 has slot i
    grams   for each n-gram length: where each word's n-grams begin, how many it
            has, and the slots of all
    """

    tokens: np.ndarray
    text: np.ndarray
    word: np.ndarray
    grams: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def part(self, rows: np.ndarray) -> Windows:
        """Some windows, with their own words only."""
        used, local = np.unique(np.append(0, self.tokens[rows]), return_inverse=True)
        own, grams = used[1:] - 1, []
        for first, count, slots in self.grams:
            c = count[own]
            begin = np.cumsum(c) - c
            grams.append((begin, c, slots[np.repeat(first[own] - begin, c) + np.arange(c.sum())]))
        return Windows(local[1:].reshape(len(rows), WINDOW), self.text[rows], self.word[own], grams)


def _read(block: textscan.Block) -> Windows:
    begin, end = block.words()
    _, one, number = np.unique(block.hashes(begin, end), return_index=True, return_inverse=True)
    b, e = begin[one], end[one]
    grams = []
    for n in GRAMS:
        count = np.maximum(e - b + 3 - n, 0)  # with the space on either side
        first = np.cumsum(count) - count
        at = np.repeat(b - 1 - first, count) + np.arange(count.sum())
        grams.append((first, count, _slots(block.hashes(at, at + n))))
    number += 1
    number[block.repeats(begin, number)] = 0
    edge = np.searchsorted(begin, np.append(block.starts, len(block.codes)))
    words, half = np.diff(edge), WINDOW // 2
    windows = np.maximum(1, -(-(words - half) // half))
    text = np.repeat(np.arange(len(words)), windows)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = np.minimum(nth * half, np.maximum(words[text] - WINDOW, 0))  # the last one ends with the text
    place = start[:, None] + np.arange(WINDOW)
    filled = place < words[text][:, None]
    tokens = np.zeros(place.shape, np.int32)
    tokens[filled] = number[(edge[text][:, None] + place)[filled]]
    return Windows(tokens, text, _slots(block.hashes(b, e)), grams)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):  # exp may reach infinity, which gives 0
        return 1 / (1 + np.exp(-x))


def _inputs(m: dict, w: Windows) -> np.ndarray:
    """Input vector of each word number; that of 0 is zero."""
    x = np.zeros((len(w.word) + 1, INPUTS), np.float32)
    x[1:] = m["words"][w.word]
    for first, count, slots in w.grams:
        some = np.flatnonzero(count)
        if len(some):
            x[some + 1] += np.add.reduceat(m["chars"][slots], first[some]) / count[some, None].astype(np.float32)
    return x


def _run(m: dict, x: np.ndarray, tokens: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Logit of each window. `keep` gets what the backward pass needs."""
    size, h2 = len(tokens), 2 * STATES
    states = np.zeros((2, WINDOW, size, STATES), np.float32)
    for way in (0, 1):
        inputs = x @ m["in"][way] + m["bias"][way]
        h = np.zeros((size, STATES), np.float32)
        for t in (range(WINDOW), range(WINDOW - 1, -1, -1))[way]:
            a, u = inputs.take(tokens[:, t], axis=0), h @ m["rec"][way]
            gate = _sigmoid(a[:, :h2] + u[:, :h2])
            z, r = gate[:, :STATES], gate[:, STATES:]
            n = 2 * _sigmoid(2 * (a[:, h2:] + r * u[:, h2:])) - 1  # the hyperbolic tangent, in less time
            if keep is not None:
                keep.append((way, t, h, z, r, n, u[:, h2:]))
            h = n + z * (h - n)
            states[way, t] = h
    look = states[0] @ m["look"][0] + states[1] @ m["look"][1]
    heed = np.exp(look - look.max(0))
    heed /= heed.sum(0)
    if keep is not None:
        keep += [states, heed]
    return (heed * (states[0] @ m["out"][0] + states[1] @ m["out"][1])).sum(0) + m["base"][0]


def _gradients(m: dict, x: np.ndarray, tokens: np.ndarray, y: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the mean cross-entropy: of the network's arrays and of the word inputs."""
    keep: list = []
    d = (_sigmoid(_run(m, x, tokens, keep)) - y) / len(y)
    heed, states = keep.pop(), keep.pop()
    g = {k: np.zeros_like(m[k]) for k in ("in", "rec", "bias", "look", "out", "base")}
    worth = states[0] @ m["out"][0] + states[1] @ m["out"][1]
    d_worth = heed * d
    d_look = d_worth * (worth - (heed * worth).sum(0))
    g["base"][0], dx = d.sum(), np.zeros_like(x)
    g["out"], g["look"] = np.einsum("wtbs,tb->ws", states, d_worth), np.einsum("wtbs,tb->ws", states, d_look)
    carried = np.zeros((2, len(y), STATES), np.float32)
    d_inputs = np.zeros((2, WINDOW, len(y), 3 * STATES), np.float32)
    for way, t, h, z, r, n, un in reversed(keep):
        dh = carried[way] + d_worth[t][:, None] * m["out"][way] + d_look[t][:, None] * m["look"][way]
        dn = dh * (1 - z) * (1 - n * n)
        dz, dr = dh * (h - n) * z * (1 - z), dn * un * r * (1 - r)
        d_inputs[way, t] = np.concatenate([dz, dr, dn], axis=1)
        du = np.concatenate([dz, dr, dn * r], axis=1)
        g["rec"][way] += h.T @ du
        carried[way] = dh * z + du @ m["rec"][way].T
    for way in (0, 1):
        flat = d_inputs[way].reshape(-1, 3 * STATES)
        by_word = np.argsort(tokens.T.ravel(), kind="stable")
        seen, first = np.unique(tokens.T.ravel()[by_word], return_index=True)
        total = np.add.reduceat(flat[by_word], first)
        g["in"][way], g["bias"][way] = x[seen].T @ total, total.sum(0)
        dx[seen] += total @ m["in"][way].T
    return g, dx


def _lower(table: np.ndarray, rows: np.ndarray, by: np.ndarray) -> None:
    """Subtract from rows of a table, a row as often as it is named."""
    cells = (rows[:, None] * INPUTS + np.arange(INPUTS)).ravel()
    table -= np.bincount(cells, by.ravel(), table.size).reshape(table.shape).astype(np.float32)


def train(texts: list[tuple[str, int]], turns: tuple[int, ...] = (300, 150, 150), batch: int = 128,
          rate: float = 0.01, vector_rate: float = 20.0, seed: int = 5) -> dict:
    """The network's arrays. Without texts or with one label only, every text scores as the share of label 1."""
    rng = np.random.default_rng(seed)
    labels = np.array([y for _, y in texts], np.float32)
    small = lambda *shape: rng.normal(0, 0.4, shape).astype(np.float32)
    m = {"words": np.zeros((1 << BITS, INPUTS), np.float32), "chars": np.zeros((1 << BITS, INPUTS), np.float32),
         "in": small(2, INPUTS, 3 * STATES), "rec": small(2, STATES, 3 * STATES),
         "bias": np.zeros((2, 3 * STATES), np.float32), "look": small(2, STATES), "out": small(2, STATES),
         "base": np.zeros(1, np.float32), "scale": np.array([1.0, 0.0])}
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return m | {"scale": np.array([0.0, np.log(share / (1 - share))])}
    read, known = [], 0
    for block in textscan.blocks((t for t, _ in texts), plain=True):
        w = _read(block)
        read.append((np.where(w.tokens > 0, w.tokens + known, 0), w.text + block.first, w.word, w.grams))
        known += len(w.word)
    tokens, text, word = (np.concatenate([r[i] for r in read]) for i in range(3))
    grams = []
    for i in range(len(GRAMS)):
        count, slots = (np.concatenate([r[3][i][j] for r in read]) for j in (1, 2))
        grams.append((np.cumsum(count) - count, count, slots))
    everything = Windows(tokens, text, word, grams)
    y, moved, steps = labels[text], {}, 0
    first = np.searchsorted(text, np.arange(len(labels)))
    for turn, count in enumerate((*turns, 0)):
        pools = [np.flatnonzero(y == label) for label in (0, 1)]
        if turn:
            parts = (everything.part(np.arange(i, min(i + 1024, len(tokens)))) for i in range(0, len(tokens), 1024))
            score = np.concatenate([_run(m, _inputs(m, w), w.tokens) for w in parts])
            top = np.lexsort((score, text))[np.append(first[1:], len(text)) - 1]
            hard = top[labels == 0]
            hard = hard[np.argsort(-score[hard])][:max(200, len(hard) // 4)]
            pools = [pools[0], top[labels == 1], hard]
        for _ in range(count):
            rows = np.concatenate([rng.choice(p, batch // 2 if i == 1 or not turn else batch // 4) for i, p in enumerate(pools)])
            w = everything.part(rows)
            x = _inputs(m, w)
            g, dx = _gradients(m, x, w.tokens, y[rows])
            _lower(m["words"], w.word, vector_rate * dx[1:])
            for _, n, slots in w.grams:
                who = np.repeat(np.arange(len(n)), n)
                _lower(m["chars"], slots, (vector_rate * dx[1:] / np.maximum(n, 1)[:, None])[who])
            steps += 1
            for k, grad in g.items():
                mean, square = moved.setdefault(k, (np.zeros_like(grad), np.zeros_like(grad)))
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                m[k] -= rate / (1 - 0.9 ** steps) * mean / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-6)
    m["scale"] = _scaled(score[top].astype(float), labels)
    return m


def _scaled(score: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slope and constant of a logistic fit of the labels, held back a little, by Newton's method."""
    x, at = np.stack([score, np.ones_like(score)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = _sigmoid(x @ at)
        at -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([1.0, 0.1]),
                              x.T @ (p - labels) + [at[0] - 1, 0.1 * at[1]])
    return at


def score_texts(texts: Iterable[str | None], m: dict) -> np.ndarray:
    """For each whole text the probability of label 1: that of its most toxic window."""
    scores = [np.zeros(0)]
    for block in textscan.blocks(texts, plain=True):
        w = _read(block)
        x = _inputs(m, w)
        logits = np.concatenate([_run(m, x, w.tokens[i:i + 1024]) for i in range(0, len(w.tokens), 1024)])
        top = np.maximum.reduceat(logits.astype(float), np.searchsorted(w.text, np.arange(len(block.starts))))
        scores.append(_sigmoid(m["scale"][0] * top + m["scale"][1]))
    return np.concatenate(scores)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, train_rows: int = 2500,
                   toxic_rows: int = 1500) -> DataFrame:
    """doc_id, held_out, score and predicted (score >= threshold) for each row of docs.

    docs has doc_id and text, labels doc_id and toxic (0 or 1); further columns are
    ignored. Only text enters the score. Null and empty texts are one window without
    words and get its score; repeated rows get equal scores, but for rounding; an empty table stays empty.
    train_rows and toxic_rows bound the labelled sample; every document is scored whole.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_texts(docs, labels, "toxic", train_rows, toxic_rows)))

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(score_texts(texts, model.value))

    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
