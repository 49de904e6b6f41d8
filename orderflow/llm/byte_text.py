"""Vectorised reading of whole texts as UTF-8 bytes inside Arrow tasks.

Texts arrive as Arrow columns and are worked on in blocks of about a megabyte,
so a task's memory does not grow with the size of its partition. A text longer
than a block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACE_BYTES = b" \t\n\x0b\x0c\r"


def as_bytes(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts that hold about ``limit`` bytes each."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that all their bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


BASE = 0xD6E8FEB86659FD93
BASE_INVERSE = pow(BASE, -1, 1 << 64)


@cache
def _powers(base: int, log2: int) -> np.ndarray:
    out = np.full(1 << log2, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a block of texts; ``bounds[i]:bounds[i + 1]`` are the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        log2 = max(20, int(len(self.data)).bit_length())
        terms = _byte_values()[self.data] * _powers(BASE, log2)[: len(self.data)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        return mix((sums[self.ends] - sums[self.starts]) * _powers(BASE_INVERSE, log2)[self.starts])


def word_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def split_words(texts: list[bytes], is_word: np.ndarray) -> Words:
    """Maximal runs of word bytes; no word spans two texts. Newline must be a separator."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return Words(data, starts, ends, np.concatenate([[0], np.searchsorted(starts, text_ends)]))


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words of one text, and their first words' numbers."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + hashes[k : k + n]
    room = np.repeat(bounds[1:], np.diff(bounds))[:n]
    first = np.flatnonzero(np.arange(n) + size <= room)
    return mix(total[first]), first


def covered(first: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n items lie in a run of ``size`` items that starts at one of ``first``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + size, -1)
    return np.cumsum(change[:-1]) > 0


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the words' values for each text."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
