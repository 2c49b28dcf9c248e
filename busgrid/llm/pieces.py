"""SentencePiece ids of texts from a table of prefixes, and texts back from ids.

Byte-pair encoding joins neighbouring symbols, the best-scored pair first. Its result can
be found without any merging: a row of pieces is the encoding of its text exactly if each
two neighbours are, taken alone, the encoding of theirs. So every prefix of a text has one
last piece. It is the piece ending there that fits the last piece of the prefix before it.
An automaton gives the pieces that end at each place, the table keeps the one that fits,
and the ids are read from the table backwards.

Only models of that kind serve whose pieces hold white space in front alone: then texts
fall into short units, and each is encoded once while it is remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Units remembered by each Python worker; longer ones are encoded anew each time.
KNOWN_UNITS, UNIT_CHARS = 150_000, 32
KNOWN_PAIRS = 250_000
SLICE_BYTES = 2 << 20


def piece_model(path: str | None = None) -> bytes:
    """A model file's content; without a path that of piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class PieceEncoder:
    """Encodes texts with the pieces of a model."""

    last: tuple[bytes, PieceEncoder] | None = None

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        reserved = {i for i in range(len(self.model)) if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)}
        self.ids = {self.model.id_to_piece(i): i for i in range(len(self.model)) if i not in reserved}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.ids) or not all(map(self.model.is_byte, self.bytes)):
            raise ValueError("the model's pieces join words, or it has no bytes to fall back to")
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.matches.add_word(piece, (piece, len(piece)))
        self.matches.make_automaton()
        # where no piece joins a Latin letter with another sign, words are units without the signs around them
        mixed = any(re.search(f"[{LATIN}][^{LATIN}]|[^{LATIN}{SPACE}][{LATIN}]", piece) for piece in self.ids)
        self.unit = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if mixed else f"{SPACE}*[{LATIN}]+|\n|{SPACE}*[^{SPACE}\n{LATIN}]+|{SPACE}+")
        self.merges = lru_cache(None)(self._merged)
        self.fits = lru_cache(KNOWN_PAIRS)(self._fits)
        self.known = lru_cache(KNOWN_UNITS)(self._unit_ids)

    @classmethod
    def of(cls, model: bytes) -> PieceEncoder:
        """The encoder of this Python process, which serves task after task."""
        if cls.last is None or cls.last[0] != model:
            cls.last = model, cls(model)
        return cls.last[1]

    def _merged(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The merges that build a piece from its characters, in order: cost, and the first and last symbol after it.

        None if merging does not end with the piece.
        """
        parts, steps = [*piece], []
        while joins := [(-self.scores[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.scores]:
            cost, i = min(joins)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            steps.append((cost, parts[0], parts[-1]))
        return steps if len(parts) < 2 else None

    def _fits(self, before: str, piece: str) -> bool:
        """Whether two neighbouring pieces stay apart: each is merged in its own order, and no pair across them is due before."""
        left, right = self.merges(before), self.merges(piece)
        if left is None or right is None:
            return False
        i, j, last, first = 0, 0, before[-1:], piece[0]
        while True:
            across = -self.scores.get(last + first, -inf) if last else inf
            left_cost, right_cost = left[i][0] if i < len(left) else inf, right[j][0] if j < len(right) else inf
            if across < left_cost and across <= right_cost:  # of equals, the leftmost pair is due
                return False
            if left_cost == right_cost == inf:
                return True
            if left_cost <= right_cost:
                last, i = left[i][2], i + 1
            else:
                first, j = right[j][1], j + 1

    def _unit_ids(self, unit: str) -> bytes:
        table, done, fits = ["", *unit], -1, self.fits  # the last piece of each prefix: a character, unless a longer piece fits
        for end, (piece, size) in self.matches.iter(unit):
            if end != done and fits(table[end + 1 - size], piece):
                table[end + 1], done = piece, end
        ids, end = [], len(unit)
        while end:
            piece = table[end]
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return np.array(ids[::-1], "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        units = self.unit.findall(self.model.normalize(text))
        return b"".join([self.known(u) if len(u) <= UNIT_CHARS else self._unit_ids(u) for u in units])


def encode_pieces(docs: DataFrame, model: bytes, end_id: int | None = 2, decoded: bool = False) -> DataFrame:
    """doc_id and ids: every whole text of docs in the model's pieces, followed by end_id.

    With `decoded`, also text: what the model's library makes of the ids. Null texts are
    empty. Repeated rows and rows without a doc_id are encoded each, an empty table gives
    no rows, and further columns are ignored. A task holds about SLICE_BYTES of ids at a
    time besides the batch that Spark hands it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    end = b"" if end_id is None else np.array([end_id], "<i4").tobytes()

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(shared.value)
        for part in parts:
            found, size, done = [], 0, 0
            for i, text in enumerate(part.column("text"), 1):
                found.append(encoder.encode(text.as_py() or "") + end)
                size += len(found[-1])
                if size > SLICE_BYTES or i == len(part):
                    yield batch(encoder, part.column("doc_id").slice(done, len(found)), found)
                    found, size, done = [], 0, i

    def batch(encoder: PieceEncoder, doc_ids: pa.Array, found: list[bytes]) -> pa.RecordBatch:
        edges = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
        columns = [doc_ids, pa.ListArray.from_arrays(pa.array(edges), pa.array(np.frombuffer(b"".join(found), "<i4")))]
        if decoded:
            columns.append(pa.array([encoder.model.decode(np.frombuffer(ids, "<i4").tolist()) for ids in found], pa.string()))
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"][:len(columns)])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>" + ", text string" * decoded)


def piece_digests(decoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (decimal ids, joined by spaces) and decoded_sha256, to compare encodings by."""
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
