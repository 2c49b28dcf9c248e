"""Benchmark passages in documents, found by q-gram lemma filtering.

Texts are compared by their letters and digits alone, in lower case. Each benchmark
text is cut into overlapping pieces; a piece occurs in a document if it aligns with
some region in at most `edit_rate` edits a letter. Long pieces allow edits that lie
close together. Short ones start every few letters, so any part of `SHORTEST_PART`
letters copied word for word holds a whole one, wherever it begins.

An edit destroys at most q q-grams. So a region within k edits of a piece of m
letters shares at least m + 1 - q (k + 1) of its q-grams, all within k diagonals
(position in the document less position in the piece). Shared q-grams are counted in
bands of 2 k diagonals that overlap by half, so one band holds them all. Bands that
reach the bound are verified by an alignment limited to their diagonals.

A text of fewer than `SHORT` letters is one piece with at most one edit. As its letters
may also occur by chance inside other words, it has to begin and end where words do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busgrid.llm import textscan

Q = 8
#: Letters of a piece, and from the start of one to the next.
PIECES = ((90, 45), (60, 15))
PIECE = max(size for size, _ in PIECES)
#: A part of a benchmark text with so many letters is always found if it is copied exactly.
SHORTEST_PART = min(size + step - 1 for size, step in PIECES)
#: Texts with fewer letters are searched for as whole words.
SHORT = 40
#: Benchmark letters searched for in one pass over the documents.
PASS_LETTERS = 2_000_000


def letters(codes: np.ndarray) -> np.ndarray:
    """Positions of letters and digits; beyond ASCII anything but punctuation and symbols blocks counts as a letter."""
    low = codes < 128
    return np.flatnonzero(np.where(low, textscan.PLAIN[np.where(low, codes, 0)] != 32,
                                   (codes >= 0xC0) & ~((codes >= 0x2000) & (codes < 0x2C00)) & ~((codes >= 0x3000) & (codes < 0x3005))))


def _borders(place: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Whether a word may begin or end before each letter, and after the last.

    place has the letters' positions in the text. Scripts written without spaces (Thai to
    Myanmar, Khmer, Chinese, Japanese) have a border at every letter; Korean has spaces.
    """
    free = (((own >= 0xE00) & (own < 0x10A0)) | ((own >= 0x1780) & (own < 0x1800))
            | ((own >= 0x2E80) & ~((own >= 0xAC00) & (own < 0xD800))))
    edge = np.ones(len(own) + 1, bool)
    edge[1:-1] = (np.diff(place) > 1) | free[1:] | free[:-1]
    return edge


class Pieces:
    """The pieces of some benchmark texts, with an index of their q-grams.

    short: of the texts with Q to SHORT - 1 letters, otherwise of the longer ones.
    """

    def __init__(self, items: list[tuple[int, str]], edit_rate: float = 0.08, short: bool = False):
        self.short, self.item, self.text = short, [], []
        for item, text in items:
            codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
            own = codes[letters(codes)]
            if (Q <= len(own) < SHORT) if short else len(own) >= SHORT:
                spans = {(max(0, min(at, len(own) - size)), size) for size, step in PIECES
                         for at in range(0, max(len(own) - size + step, 1), step)}
                for begin, end in sorted({(begin, min(begin + size, len(own))) for begin, size in spans}):
                    self.item.append(item)
                    self.text.append(own[begin:end])
        self.size = np.array([len(t) for t in self.text], np.int64)
        self.edits = (self.size * edit_rate).astype(np.int64)
        if short:  # an edit must leave a q-gram whole
            self.edits = np.minimum(self.edits, self.size >= 2 * Q)
        self.bound = np.maximum(self.size + 1 - Q * (self.edits + 1), 1)
        grams = [_grams(t) for t in self.text]
        piece = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, np.int64)
        hashes = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.first, self.piece, self.place = first, piece[order], place[order]
        self.seen = np.zeros(1 << 24, bool)  # by the first bits of the hash: most document q-grams end here
        self.seen[self.hashes >> np.uint64(40)] = True

    def find(self, own: np.ndarray, place: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(piece, begin, end, edits) for each piece that occurs in these letters, at its best alignment.

        place has the letters' positions in the text.
        """
        if len(own) < Q or not self.text:
            return []
        grams = _grams(own)
        at = np.flatnonzero(self.seen[grams >> np.uint64(40)])
        slot = np.minimum(np.searchsorted(self.hashes, grams[at]), len(self.hashes) - 1)
        same = self.hashes[slot] == grams[at]
        at, slot = at[same], slot[same]
        # a region with a piece has its q-grams close together, whatever the diagonal
        need, span = int(self.bound.min()), PIECE + int(self.edits.max())
        close = np.searchsorted(at, at + span) - np.arange(len(at)) >= need
        wide = np.zeros(len(at) + 1, np.int64)
        last = np.searchsorted(at, at + span)
        np.add.at(wide, np.flatnonzero(close), 1)
        np.add.at(wide, last[close], -1)
        inside = np.cumsum(wide[:-1]) > 0
        at, slot = at[inside], slot[inside]
        if not len(at):
            return []
        n = self.count[slot]
        entry = np.repeat(self.first[slot] - np.cumsum(n) + n, n) + np.arange(n.sum())
        piece, diagonal = self.piece[entry], np.repeat(at, n) - self.place[entry] + PIECE
        step = np.maximum(self.edits[piece], 1)
        band = diagonal // step
        key = np.concatenate([piece * (len(own) + 2 * PIECE) + band, piece * (len(own) + 2 * PIECE) + band - 1])
        key, hits = np.unique(key, return_counts=True)
        piece, band = np.divmod(key, len(own) + 2 * PIECE)
        good = hits >= self.bound[piece]
        found: dict[int, tuple[int, int, int]] = {}
        edge = _borders(place, own) if self.short else None
        for p, b in zip(piece[good].tolist(), band[good].tolist(), strict=True):
            if p in found and found[p][0] == 0:
                continue
            k = int(self.edits[p])
            low = b * max(k, 1) - PIECE
            edits, begin, end = _align(self.text[p], own, low - k, low + 2 * max(k, 1) + k, edge)
            if edits <= k and (p not in found or edits < found[p][0]):
                found[p] = (edits, begin, end)
        return [(p, begin, end, edits) for p, (edits, begin, end) in sorted(found.items())]


def _grams(own: np.ndarray) -> np.ndarray:
    """Hashes of the q-grams of letters."""
    h = np.zeros(max(len(own) - Q + 1, 0), np.uint64)
    for i in range(Q):
        h = h * np.uint64(textscan.BASE) + own[i:len(own) - Q + 1 + i]
    return textscan.mix(h)


def _align(piece: np.ndarray, own: np.ndarray, low: int, high: int, edge: np.ndarray | None = None) -> tuple[int, int, int]:
    """Fewest edits between the whole piece and a region on the diagonals low to high, with its begin and end.

    Row i holds the costs of the first i letters of the piece against regions that end
    at i + low + j. The region's begin is carried along with each cost: both are in one
    number, of which the smallest has the least cost and then the latest begin. Beyond
    its ends the text goes on with letters that match nothing. With edge, the region
    begins and ends only where edge is true; the cost is out of reach if none does.
    """
    width, one = high - low + 1, 1 << 40
    shift = np.arange(width)
    around = np.full(len(piece) + width, -1, np.int64)
    begin, end = max(low, 0), min(low + len(around), len(own))
    if begin < end:
        around[begin - low:end - low] = own[begin:end]
    state = np.full(width + 1, 1 << 60)  # the last place stays out of reach
    state[:-1] = -(low + shift)
    if edge is not None:
        state[:-1][~_at(edge, low + shift)] = 1 << 60
    by_place = shift * one
    for i, letter in enumerate(piece.tolist()):
        best = np.minimum(state[:-1] + (around[i:i + width] != letter) * one, state[1:] + one)
        # a letter of the region that the piece lacks costs one more: a running minimum of cost less place
        state[:-1] = np.minimum.accumulate(best - by_place) + by_place
    if edge is not None:
        state[:-1][~_at(edge, len(piece) + low + shift)] = 1 << 60
    j = int(np.argmin(state[:-1]))
    cost = -(-int(state[j]) // one) if state[j] > 0 else 0
    return cost, max(cost * one - int(state[j]), 0), min(len(piece) + low + j, len(own))


def _at(edge: np.ndarray, places: np.ndarray) -> np.ndarray:
    """edge at some places, false beyond its ends."""
    return (places >= 0) & (places < len(edge)) & edge[np.clip(places, 0, len(edge) - 1)]


def search_texts(texts: Iterable[str | None], indexes: list[Pieces]) -> Iterator[tuple[int, int, int, int, int]]:
    """(number of the text, item, begin, end, edits) for each benchmark text found; spans count code points of the text.

    Pieces of one item that occur in a text count as one region, from the first to the last.
    """
    for n, text in enumerate(texts):
        if not text:
            continue
        low = text.lower()
        if len(low) != len(text):  # a few capitals have longer small forms
            low = "".join(c.lower()[0] for c in text)
        codes = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32)
        place = letters(codes)
        regions: dict[int, list[int]] = {}
        for pieces in indexes:
            for p, begin, end, edits in pieces.find(codes[place], place):
                if end > begin:
                    r = regions.setdefault(pieces.item[p], [1 << 62, 0, 0])
                    r[:] = min(r[0], int(place[begin])), max(r[1], int(place[end - 1]) + 1), max(r[2], edits)
        for item, (begin, end, edits) in sorted(regions.items()):
            yield n, item, begin, end, edits


def _indexes(items: list[tuple[int, str]], edit_rate: float) -> list[Pieces]:
    both = (Pieces(sorted(items), edit_rate, short) for short in (False, True))
    return [pieces for pieces in both if pieces.text]


def _passes(benchmark: DataFrame, edit_rate: float) -> Iterator[list[Pieces]]:
    """Indexes of the benchmark's texts, for about PASS_LETTERS characters at a time."""
    held, chars = [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct().toLocalIterator():
        held.append((row.item_id, row.text))
        chars += len(row.text)
        if chars >= PASS_LETTERS:
            yield _indexes(held, edit_rate)
            held, chars = [], 0
    yield _indexes(held, edit_rate)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.08) -> DataFrame:
    """doc_id, item_id, begin, end and edits of each benchmark text that occurs in a row of docs, whole or in part.

    Any part of SHORTEST_PART letters and digits is found if it is copied exactly.
    Texts of fewer than SHORT are found as whole words with at most one edit, and none in
    those of fewer than 2 Q. Texts of fewer than Q (8) are too short to be searched for. begin and end are code points of the text, edits the most that a piece needed. A
    document without such passages has no row. Null and empty texts hold none, and as
    benchmark texts are never found; repeated rows give repeated results; further
    columns are ignored. The benchmark is searched for in passes of bounded size, each
    one scan of the documents without a shuffle.
    """
    spark, found = docs.sparkSession, None
    for indexes in _passes(benchmark, edit_rate):
        shared = spark.sparkContext.broadcast(indexes)

        def search(parts: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for part in parts:
                rows = list(search_texts(part["text"], shared.value))
                ids = part["doc_id"].to_numpy()
                yield pd.DataFrame([(ids[n], *rest) for n, *rest in rows], columns=["doc_id", "item_id", "begin", "end", "edits"])

        more = docs.select("doc_id", "text").where("text is not null").mapInPandas(
            search, "doc_id long, item_id long, begin long, end long, edits int")
        found = more if found is None else found.unionByName(more)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.08) -> DataFrame:
    """The rows of docs, with their columns, whose text holds no benchmark text, nor a part of one that find_leaks finds.

    Benchmark texts of fewer than Q (8) letters and digits are too short to be searched for.
    """
    spark = docs.sparkSession
    for indexes in _passes(benchmark, edit_rate):
        docs = docs.where(_is_clean(spark.sparkContext.broadcast(indexes))("text"))
    return docs


def _is_clean(shared: Broadcast) -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def clean(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            leaky = {n for n, *_ in search_texts(texts, shared.value)}
            yield pd.Series([n not in leaky for n in range(len(texts))], dtype=bool)

    return clean
