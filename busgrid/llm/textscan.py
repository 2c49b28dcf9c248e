"""Vectorized scanning of text inside Spark tasks: words and hashed n-grams.

Texts are joined into blocks of code points, so one numpy pass covers many short
documents. A prefix sum of code points times powers of an odd base gives the hash
of any span with one subtraction and one multiplication, modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BASE = 0x9E3779B97F4A7C15
BLOCK_CHARS = 1 << 19


@dataclass
class Block:
    """Several whole texts as code points, each between spaces.

    first    index of the block's first text
    codes    code points
    starts   where each text begins in codes
    prefix   prefix sums behind span hashes
    inverse  inverse powers of the base
    """

    first: int
    codes: np.ndarray
    starts: np.ndarray
    prefix: np.ndarray
    inverse: np.ndarray

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans [begin, end)."""
        return mix((self.prefix[end] - self.prefix[begin]) * self.inverse[begin])

    def grams(self, n: int) -> np.ndarray:
        """Hashes of all n-grams, by first position."""
        return mix((self.prefix[n:] - self.prefix[:-n]) * self.inverse[:len(self.codes) - n + 1])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of every word: runs of anything but space and the controls 9 to 13."""
        inside = ~is_space(self.codes)
        edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1  # texts lie between spaces
        return edge[::2], edge[1::2]

    def repeats(self, begin: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Whether each word, given by where it begins and its hash or number, equals the one before it in its text."""
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        first = np.searchsorted(begin, self.starts)
        again[first[first < len(words)]] = False
        return again


def is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    return h


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for b in (BASE, inverse):
        p = np.full(n, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


#: ASCII code points with capitals lowered and everything but letters and digits as space.
PLAIN = np.array([ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)], np.uint32)


def blocks(texts: Iterable[str | None], limit: int = BLOCK_CHARS, plain: bool = False) -> Iterator[Block]:
    """Whole texts in order, about `limit` code points at a time; a longer text is a block of its own. Null is empty.

    plain: in lower case, with ASCII signs and controls as spaces.
    """
    power, inverse = powers(limit + 2)
    first, held, chars = 0, [], 0

    def made() -> Block:
        nonlocal power, inverse
        codes = np.frombuffer((" " + "  ".join(held) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
        if plain:
            codes = np.where(codes < 128, PLAIN[np.minimum(codes, 127)], codes)
        if len(codes) + 1 > len(power):
            power, inverse = powers(len(codes) + 1)
        starts = np.cumsum([0] + [len(t) + 2 for t in held[:-1]])
        prefix = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[:len(codes)], out=prefix[1:])
        return Block(first, codes, starts, prefix, inverse)

    for text in texts:
        text = (text.lower() if plain else text) if text else ""
        if held and chars + len(text) + 2 > limit:
            yield made()
            first, held, chars = first + len(held), [], 0
        held.append(text)
        chars += len(text) + 2
    if held:
        yield made()
