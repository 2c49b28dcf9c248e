"""Collocations: phrases whose words keep together more than chance would have them.

Phrases grow word by word from the empty one. A phrase scores at most what its first word
allows: cut after that word, occurrences * words / (left * right) cannot exceed
words / left. So the most promising prefixes are extended first, a bounded batch in each
pass over the texts, and a language is settled once no prefix left can reach the score of
its last wanted phrase, ties included.

Each pass counts all extensions of its batch by a word on either side. A word in front
is never needed to grow, but shows whether a phrase is but a part of a longer one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from busgrid.llm.textscan import mix, powers
from busgrid.plans.storage import new_run_id, stage

LONGEST = 5
CHUNK_BYTES = 1 << 19
SALTS = 64
OFTEN = 1 << 23
#: What a byte is: 0 part of a word, 1 a gap between words, 2 the end of a piece, which no phrase crosses.
KIND = np.zeros(256, np.uint8)
KIND[[9, 32]] = 1
KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32

_powers = lru_cache(1)(powers)


class Words:
    """The words of several texts, given as the UTF-8 bytes of all, where each text begins, and its language."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, langs: list[str]):
        self.langs = langs
        kind, first = KIND[data], np.zeros(len(data), bool)
        first[starts[starts < len(data)]] = True
        inside = kind == 0
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | first[1:]
        closes[:-1] &= ~inside[1:] | first[1:]
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
        self.piece = np.cumsum(first | (kind == 2))[begin]
        self.owner = np.searchsorted(starts, begin, "right") - 1
        # one blank in front of each word, and nothing else between them
        blank = np.zeros(len(data), bool)
        blank[begin[begin > 0] - 1] = True
        blank &= ~inside
        place = np.cumsum(inside | blank)
        self.text = np.where(blank, 32, SMALL[data])[inside | blank].astype(np.uint8)
        self.begin, self.end = place[begin] - 1, place[end]
        power, inverse = _powers(max(CHUNK_BYTES, len(self.text)) + 1)
        sums = np.zeros(len(self.text) + 1, np.uint64)
        np.cumsum((self.text + np.uint64(1)) * power[:len(self.text)], out=sums[1:])
        seeds = np.array([zlib.crc32(lang.encode()) for lang in langs], np.uint64)
        self.words = mix((sums[self.end] - sums[self.begin]) * inverse[self.begin] ^ mix(seeds)[self.owner])

    def keys(self, size: int) -> np.ndarray:
        """A hash of the phrase of `size` words that begins at each word, whether in one piece or not."""
        n = max(len(self.words) - size + 1, 0)
        found = self.words[:n]
        for i in range(1, size):
            found = mix(found * np.uint64(0x9E3779B97F4A7C15) + self.words[i:i + n])
        return found

    def whole(self, size: int) -> np.ndarray:
        """Whether the phrase that begins at each word ends in the same piece."""
        return self.piece[:max(len(self.piece) - size + 1, 0)] == self.piece[size - 1:]

    def phrases(self, at: np.ndarray, size: int) -> pa.StringArray:
        """The phrases of `size` words that begin at some words."""
        begin, end = self.begin[at], self.end[at + size - 1]
        edges = np.concatenate([[0], np.cumsum(end - begin)])
        chars = self.text[np.repeat(begin - edges[:-1], end - begin) + np.arange(edges[-1])]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(chars))


class Keys:
    """A bounded set of phrase hashes."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.maybe = np.unique(keys), np.zeros(1 << 22, bool)
        self.maybe[self.keys & np.uint64(len(self.maybe) - 1)] = True

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = self.maybe[keys & np.uint64(len(self.maybe) - 1)]
        at = np.flatnonzero(found)  # few need the search
        found[at] = self.keys[np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)] == keys[at]
        return found


def _chunks(part: pa.RecordBatch) -> Iterator[Words]:
    """The words of all texts of a batch, about CHUNK_BYTES at a time. Long texts are cut between pieces."""
    text, langs = part.column("text"), part.column("lang").to_pylist()
    edges = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1]
    data, done, last = np.frombuffer(text.buffers()[2] or b"", np.uint8), int(edges[0]), int(edges[-1])
    while done < last:
        end = int(edges[np.searchsorted(edges, done + CHUNK_BYTES, "right") - 1])
        if end <= done:  # one long text
            limit = done + CHUNK_BYTES
            stop = int(edges[np.searchsorted(edges, done, "right")])
            breaks = np.flatnonzero(KIND[data[done:limit]] == 2)
            while not len(breaks) and limit < stop:
                breaks = limit - done + np.flatnonzero(KIND[data[limit:min(limit + CHUNK_BYTES, stop)]] == 2)[:1]
                limit += CHUNK_BYTES
            end = done + int(breaks[-1]) + 1 if len(breaks) else stop
        a, b = np.searchsorted(edges, done, "right") - 1, np.searchsorted(edges, end, "left")
        yield Words(data[done:end], np.maximum(edges[a:b] - done, 0), langs[a:b])
        done = end


def _keys(part: pa.RecordBatch) -> dict[int, np.ndarray]:
    """The hashes of phrases (lang, text, size) by size."""
    found = {}
    for size in np.unique(part.column("size")).tolist():
        rows = part.filter(pc.equal(part.column("size"), size))
        found[size] = np.concatenate([words.keys(size)[np.flatnonzero(np.diff(words.owner, prepend=-1))] for words in _chunks(rows)])
    return found


def _sets(rows: list[Row]) -> dict[int, Keys]:
    """The hashes of chosen phrases as sets."""
    part = pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in (("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()))], ["lang", "text", "size"])
    return {size: Keys(keys) for size, keys in _keys(part).items()}


def _often(known: DataFrame) -> np.ndarray:
    """A table of fixed size that is true at the hash of every known phrase.

    What it has false cannot be part of a frequent phrase. The more phrases are known, the
    fewer it rules out; counts are the same in any case.
    """
    def places(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for keys in _keys(part).values():
                at = np.unique(keys & np.uint64(OFTEN - 1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array((at & 63).astype(np.int32))], ["slot", "bit"])

    slots = (known.where(F.col("size").between(1, LONGEST - 1)).select("lang", F.col("phrase").alias("text"), "size")
             .mapInArrow(places, "slot long, bit int").groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).collect())
    table = np.zeros(OFTEN >> 6, "<i8")
    table[[r.slot for r in slots]] = [r.bits for r in slots]
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def _count(texts: DataFrame, known: DataFrame | None = None, extend: list[Row] | None = None, also: list[Row] | None = None) -> DataFrame:
    """lang, phrase, size and n: how often each extension of some known phrases occurs, and each phrase of `also`.

    Up to the size of the shortest phrase not extended yet, all frequent phrases are known;
    extensions with an unknown part of that size are left out. Without known phrases, words
    are counted, and all of a language's words as the empty phrase.
    """
    full = extend and known.where(~F.col("done") & F.col("size").between(1, LONGEST - 1)).agg(F.min("size")).first()[0]
    shared = texts.sparkSession.sparkContext.broadcast((_sets(extend or []), _sets(also or []), _often(known) if extend else None))
    start = known is None

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grown, asked, often = shared.value
        for words in (w for part in parts for w in _chunks(part) if len(w.words)):
            for size in range(1, LONGEST + 1):
                mark = np.full(max(len(words.words) - size + 1, 0), start and size == 1)
                if size - 1 in grown and len(mark):
                    hit = grown[size - 1].has(words.keys(size - 1))
                    mark |= hit[:-1] | hit[1:] if size > 2 else hit[:-1]
                    part = min(size - 1, full)
                    frequent = often[words.keys(part) & np.uint64(OFTEN - 1)]
                    for i in range(size - part + 1):
                        mark &= frequent[i:i + len(mark)]
                if size in asked and len(mark):
                    mark |= asked[size].has(words.keys(size))
                at = np.flatnonzero(mark & words.whole(size))
                if len(at):
                    _, one, n = np.unique(words.keys(size)[at], return_index=True, return_counts=True)
                    yield rows(words, words.owner[at[one]], words.phrases(at[one], size), size, n)
            if start:
                owners, n = np.unique(words.owner, return_counts=True)
                yield rows(words, owners, pa.array([""] * len(owners)), 0, n)

    def rows(words: Words, owners: np.ndarray, phrases: pa.Array, size: int, n: np.ndarray) -> pa.RecordBatch:
        langs = pa.array(words.langs, pa.string()).take(pa.array(owners))
        return pa.RecordBatch.from_arrays([langs, phrases, pa.array(np.full(len(n), size, np.int32)), pa.array(n.astype(np.int64))], ["lang", "phrase", "size", "n"])

    return texts.mapInArrow(count, "lang string, phrase string, size int, n long").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def score(n: str, total: str, left: str, right: str):
    """1000 * n * total / (left * right), rounded down; exact for counts up to 10**15."""
    big = lambda x: f"cast({x} as decimal(18,0))"
    return F.expr(f"({big(f'1000 * {n}')} * {big(total)}) div ({big(left)} * {big(right)})")


def _scored(known: DataFrame) -> DataFrame:
    """Every known phrase of two or more words that is no mere part of a longer one, by its weakest cut.

    lang, phrase, size, n, done, total, cut (score, k, left, right) and missing: parts not counted yet.
    """
    words, size = F.split("phrase", " "), F.col("size")
    cuts = (known.where("size > 1").select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left_part"),
                    F.array_join(F.slice(words, F.col("k") + 1, size - F.col("k")), " ").alias("right_part")))
    for side in ("left", "right"):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("n").alias(side)), ["lang", f"{side}_part"], "left")
    cuts = cuts.join(known.where("size = 0").select("lang", F.col("n").alias("total")), "lang")
    both = F.col("left").isNotNull() & F.col("right").isNotNull()
    unknown = F.array_compact(F.array(*(F.when(F.col(side).isNull(), F.col(f"{side}_part")) for side in ("left", "right"))))
    longer = (known.where("size > 2").select("lang", "n", F.explode(F.array(F.array_join(F.slice(words, F.lit(1), size - 1), " "), F.array_join(F.slice(words, F.lit(2), size - 1), " "))).alias("phrase")))
    return (cuts.groupBy("lang", "phrase", "size", "n", "done", "total")
            .agg(F.min(F.when(both, F.struct(score("n", "total", "left", "right").alias("score"), "k", "left", "right"))).alias("cut"),
                 F.array_distinct(F.flatten(F.collect_list(unknown))).alias("missing"))
            .join(longer, ["lang", "phrase", "n"], "left_anti"))


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The best `top` phrases of each language with their rank. A language's phrases first meet in salted parts."""
    order = [F.col("cut.score").desc(), F.col("n").desc(), F.col("phrase")]
    salted = scored.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    best = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def collocations(docs: DataFrame, top: int = 2000, least: int = 100, batch: int = 1 << 18) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: the `top` phrases of each language.

    A phrase has two to five words of one piece of text and occurs at least `least` times
    (a). It is cut where it scores lowest: l and r count its parts, n all words of its
    language. Phrases that occur only within one longer phrase are left out. Null texts are
    empty, a null language is `und`, repeated rows count each, an empty table gives no rows,
    and further columns are ignored. `batch` bounds the phrases extended in one pass.
    """
    run = new_run_id()
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    often = (F.col("n") >= least) | (F.col("size") == 0)
    known, passes = stage(_count(texts).where(often).withColumn("done", F.lit(False)), "phrases_0", run), 0
    while True:
        passes += 1
        scored = stage(_scored(known), f"scored_{passes}", run)
        settled = scored.where((F.col("done") | (F.col("size") == LONGEST)) & (F.size("missing") == 0))
        ranked = _ranked(settled, top)
        # the score to reach: none while a language has fewer phrases than wanted
        bar = stage(ranked.where(F.col("rank") == top).select("lang", F.col("cut.score").alias("bar")), f"bar_{passes}", run)
        reach = lambda rows, value: rows.join(F.broadcast(bar), "lang", "left").where(value >= F.coalesce("bar", F.lit(0)))  # a row a language
        first = known.where("size = 1").select("lang", F.col("phrase").alias("first"), F.col("n").alias("first_n"))
        total = known.where("size = 0").select("lang", F.col("n").alias("total"))
        prefixes = (known.where(~F.col("done") & F.col("size").between(1, LONGEST - 1)).withColumn("first", F.substring_index("phrase", " ", 1))
                    .join(first, ["lang", "first"]).join(total, "lang").withColumn("bound", F.expr("1000 * total div first_n")))
        chosen = stage(reach(prefixes, F.col("bound")).orderBy(F.col("bound").desc(), "lang", "phrase").limit(batch).select("lang", "phrase", "size", "n"), f"chosen_{passes}", run)
        extend, also = chosen.collect(), []
        if not extend:
            parts = reach(scored.where(F.size("missing") > 0), F.coalesce(F.col("cut.score"), F.col("total") * 1000)).select("lang", F.explode("missing").alias("phrase"))
            also = parts.distinct().limit(batch).select("lang", "phrase", (F.size(F.split("phrase", " "))).alias("size")).collect()
        if not extend and not also:
            return ranked.select("lang", "rank", "phrase", F.col("n").alias("a"), F.col("cut.left").alias("l"), F.col("cut.right").alias("r"), F.col("total").alias("n"), F.col("cut.score").alias("score"))
        found = _count(texts, known, extend, also).where(often).withColumn("done", F.lit(False))
        known = stage(known.unionByName(found).unionByName(chosen.withColumn("done", F.lit(True)))
                      .groupBy("lang", "phrase", "size").agg(F.max("n").alias("n"), F.max("done").alias("done")), f"phrases_{passes}", run)
