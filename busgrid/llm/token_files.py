"""Token ids in ORC files.

Documents are written in ascending order of doc_id, in files that each hold a range of
them. A row has doc_id, block (number of its file), offset (tokens before it in the
block), length (its own tokens) and ids. ORC stores the ids by integer run-length encoding, with row indexes, and
Bloom filters on doc_id: a reader can split files by stripe, and a lookup of a document
skips the stripes and row groups without it.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCHEMA = "doc_id long, block int, offset long, length int, ids array<int>"
SLICE_BYTES = 1 << 20
KNOWN_WORDS = 200_000
GROUP = 200
BAR = "|"
SIGNS = ".,;:!?%&$#*()\""
LAST_SIGNS = rf"(?P<signs>[{re.escape(SIGNS)}]+)$"


def tokenizer_json(path: str | None = None) -> str:
    """Text of a tokenizer file; without a path that of word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts by their different words, and each word once while it is remembered.

    For tokenizers that split at white space and drop it, the ids of a text are those of
    its words in a row; `exact` says whether a tokenizer does. If it also ignores case
    and parts letters from the signs after them, as `plain` says, a word is made up
    from its small letters and its signs, which are mostly known. Added tokens such as
    <|endoftext|> are matched before case is dropped, so a word that holds one in any
    spelling is encoded as it stands. New words are encoded
    in groups. When more than KNOWN_WORDS are known, the half not met for longest is forgotten.
    """

    last: tuple[str, WordEncoder] | None = None

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.model = Tokenizer.from_str(tokenizer)
        self.known, self.ids, self.met, self.slices = pa.array([], pa.string()), _lists([]), np.array([], np.int64), 0
        self.exact = self._ids([" a\n b\t\tb "]) == [b"".join(self._ids(["a", "b", "b"]))]
        marks = [t.content for t in self.model.get_added_tokens_decoder().values()]
        self.marks = "|".join(map(re.escape, marks))
        self.plain, self.bar = self.exact and self._is_plain(), self._ids([BAR])[0]
        self.letters = self.plain and not any(map(str.isalpha, marks)) and all(
            [piece for piece, _ in self.model.pre_tokenizer.pre_tokenize_str(w)] == [w] for w in (ascii_lowercase, ascii_lowercase[::-1]))

    @classmethod
    def of(cls, tokenizer: str) -> WordEncoder:
        """The encoder of this Python process, which serves task after task."""
        if cls.last is None or cls.last[0] != tokenizer:
            cls.last = tokenizer, cls(tokenizer)
        return cls.last[1]

    def _is_plain(self) -> bool:
        fold, split = self.model.normalizer, self.model.pre_tokenizer
        return (fold is not None and split is not None and fold.normalize_str(ascii_uppercase) == ascii_lowercase
                and all(any(begin == 2 for _, (begin, _) in split.pre_tokenize_str("ab" + chr(sign) * 2)) for sign in SIGNS.encode()))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<i4").tobytes() for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Small plain letters need no normalizing and splitting, so they go straight to the tokenizer's model."""
        if not self.letters:
            return self._grouped_ids(words)
        pieces = self.model.model.tokenize
        found = [array("i", [piece.id for piece in pieces(w)]).tobytes() if w.isascii() and w.isalpha() and w.islower() else None for w in words]
        others = iter(self._grouped_ids([w for w, ids in zip(words, found, strict=True) if ids is None]))
        return [next(others) if ids is None else ids for ids in found]

    def _grouped_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Words are encoded in groups with bars between them; a group that has bars of its own, one by one."""
        groups, found = [words[i:i + GROUP] for i in range(0, len(words), GROUP)], []
        for group, ids in zip(groups, self._ids([f" {BAR} ".join(g) for g in groups]), strict=True):
            bars = 4 * np.flatnonzero(np.frombuffer(ids, "<i4") == np.frombuffer(self.bar, "<i4")[0])
            if len(self.bar) == 4 and len(bars) == len(group) - 1:
                found += [ids[a:b] for a, b in zip([0, *(bars + 4).tolist()], [*bars.tolist(), len(ids)], strict=True)]
            else:
                found += self._ids(group)
        return found

    def _parts(self, words: pa.StringArray) -> tuple[pa.StringArray, pa.StringArray]:
        """For each word two others, the second maybe empty, whose ids in a row are those of the word."""
        none = pa.array([""], words.type)[0]
        if not self.plain:
            return words, pa.repeat(none, len(words))
        stems = pc.ascii_rtrim(words, characters=SIGNS)
        # beyond ASCII, a capital or a letter without case may end in a mark once normalized
        whole = pc.invert(pc.match_substring_regex(stems, r"[A-Za-z\p{Ll}]$"))
        signs = pc.coalesce(pc.struct_field(pc.extract_regex(words, LAST_SIGNS), "signs"), none)
        if self.marks:
            marked = pc.match_substring_regex(words, self.marks, ignore_case=True)
            whole = pc.or_(whole, marked)
        stems, signs = pc.if_else(whole, words, stems), pc.if_else(whole, none, signs)
        # beyond ASCII, marks may join small letters but not capitals
        small = pc.string_is_ascii(stems)
        if self.marks:
            small = pc.and_not(small, marked)
        return pc.if_else(small, pc.ascii_lower(stems), stems), signs

    def _known_ids(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of different words, from memory where they are remembered."""
        if len(self.known) > KNOWN_WORDS:
            recent = pa.array(self.met > np.median(self.met))
            self.known, self.ids, self.met = self.known.filter(recent), self.ids.filter(recent), self.met[recent.to_numpy(zero_copy_only=False)]
        at = pc.index_in(words, value_set=self.known)
        new, at = words.filter(at.is_null()), at.fill_null(-1).to_numpy().copy()
        at[at < 0] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new.cast(pa.string())])
        self.ids = pa.concat_arrays([self.ids, _lists(self._word_ids(new.to_pylist()))])
        self.met, self.slices = np.append(self.met, np.zeros(len(new), np.int64)), self.slices + 1
        self.met[at] = self.slices
        return self.ids.take(pa.array(at))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many there are up to each text's end."""
        if not self.exact:
            found = self._ids(texts.to_pylist())
            return np.frombuffer(b"".join(found), "<i4"), np.cumsum([len(x) // 4 for x in found], dtype=np.int64)
        words = pc.ascii_split_whitespace(texts)
        places = words.flatten().dictionary_encode()
        parts = pa.concat_arrays(self._parts(places.dictionary)).dictionary_encode()
        stems, signs = np.split(parts.indices.to_numpy(), 2)
        part_ids = self._known_ids(parts.dictionary)
        pairs = part_ids.take(pa.array(np.column_stack([stems, signs]).ravel()))
        word_ids = pa.ListArray.from_arrays(pairs.offsets[::2], pairs.values)
        ids = word_ids.take(places.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()[1:] - words.offsets[0].as_py()]


def _lists(ids: list[bytes]) -> pa.ListArray:
    edges = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _slices(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """The texts of a batch, about SLICE_BYTES at a time."""
    done, size = 0, 0
    for i, n in enumerate(pc.binary_length(texts).to_numpy()):
        if size and size + n > SLICE_BYTES:
            yield texts.slice(done, i - done)
            done, size = i, 0
        size += n
    yield texts.slice(done)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, text_bytes_per_file: int = 256 << 20) -> None:
    """Encode every whole text of docs and write the files to a new folder.

    tokenizer is the text of a tokenizers file. Each document ends with end_id, so null
    and empty texts are that id alone. Repeated rows are written each; rows without a
    doc_id come first. An empty table gives files without rows. Further columns are
    ignored. The rows of a file are sorted in one task, whose size text_bytes_per_file
    bounds.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(2 * spark.sparkContext.defaultParallelism, size // text_bytes_per_file + 1)
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, offset = WordEncoder.of(shared.value), TaskContext.get().partitionId(), 0
        for part in parts:
            done = 0
            for texts in _slices(part.column("text")):
                ids, ends = encoder.encode(texts)
                ids, n = np.insert(ids, ends, end_id), len(ends)
                edges = np.array([0, *(ends + np.arange(1, n + 1))])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").slice(done, n), pa.array(np.full(n, block, np.int32)), pa.array(offset + edges[:-1]),
                    pa.array(np.diff(edges).astype(np.int32)), pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids))], ["doc_id", "block", "offset", "length", "ids"])
                offset, done = offset + int(edges[-1]), done + n
                pa.default_memory_pool().release_unused()  # Arrow would keep it beside the memory of the executor's other tasks
            del part, texts  # before the next batch is read

    (rows.repartitionByRange(int(files), F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .mapInArrow(encode, SCHEMA).write.option("orc.compress", "ZSTD").option("orc.create.index", "true")
     .option("orc.bloom.filter.columns", "doc_id").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, block, offset, length and ids as stored."""
    return spark.read.schema(SCHEMA).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of each stored document.

    start counts the tokens of all documents before it, ids_crc32 is the checksum of the
    ids as little-endian 32-bit integers.
    """
    stored = read_tokens(spark, path)

    def sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = part.column("ids")
            edges, values = ids.offsets.to_numpy(), np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")
            crc = [zlib.crc32(values[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("block"), part.column("offset"), pa.array(np.diff(edges).astype(np.int64)),
                                              pa.array(crc, pa.int64())], ["doc_id", "block", "offset", "n_tokens", "ids_crc32"])

    documents = stored.drop("length").mapInArrow(sums, "doc_id long, block int, offset long, n_tokens long, ids_crc32 long")
    # one row for each file: its tokens are the last document's offset and length
    blocks = stored.groupBy("block").agg(F.max(F.col("offset") + F.col("length")).alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (documents.join(F.broadcast(blocks.select("block", before.alias("before"))), "block")
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))
