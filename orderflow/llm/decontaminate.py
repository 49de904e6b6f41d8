"""Benchmark passages in training documents, found by Wu-Manber search over words.

The patterns are all windows of ten consecutive words of the benchmark items; an
item with fewer words is one pattern. Texts are compared by their words, after
A-Z are lower-cased, so punctuation and spacing make no difference.

Patterns of one length are searched together. A shift table says, for the block
of two words at the end of the current window, how far the window can move
without missing a pattern. Where it says zero, the patterns that end in this
block are compared with the text word by word. Long texts are searched from many
starting points at once, so a task steps through thousands of windows together.

Words are held as 64-bit hashes. Patterns are sent to the tasks in parts of at
most ``MAX_PATTERNS``; with more parts, documents pass through one search after
another. Null texts and texts without words contain nothing and are not hit.
Items without words are never found. Repeated items count once, by their id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm import byte_text as bt

WINDOW_WORDS = 10
MAX_PATTERNS = 500_000
SHIFT_BITS = 20
STRIDE = 128

_LETTERS_AND_DIGITS = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


@dataclass
class Patterns:
    """Patterns of one length: their words, sorted by the hash of their last block, and the items they are from."""

    words: np.ndarray
    blocks: np.ndarray
    shifts: np.ndarray
    items: list[set]


def item_words(texts: list[bytes]) -> bt.Words:
    return bt.split_words([t.lower() for t in texts], _LETTERS_AND_DIGITS)


def _blocks(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the block of one or two words that ends at each column."""
    if size == 1:
        return words
    return bt.mix(words[..., :-1] * np.uint64(bt.BASE) + words[..., 1:])


def _slots(blocks: np.ndarray) -> np.ndarray:
    return (blocks >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


def build_patterns(items: list[tuple[object, bytes]], window_words: int = WINDOW_WORDS) -> list[Patterns]:
    """Shift tables and sorted patterns for each pattern length that occurs."""
    by_length: dict[int, dict[bytes, set]] = {}
    words = item_words([text for _, text in items])
    hashes = words.hashes()
    for (item, _), a, b in zip(items, words.bounds[:-1], words.bounds[1:], strict=True):
        size = min(window_words, b - a)
        for i in range(a, b - size + 1) if size else ():
            by_length.setdefault(int(size), {}).setdefault(hashes[i : i + size].tobytes(), set()).add(item)
    out = []
    for size, found in by_length.items():
        table = np.frombuffer(b"".join(found), np.uint64).reshape(-1, size)
        block = min(2, size)
        ends = _blocks(table, block)
        shifts = np.full(1 << SHIFT_BITS, size - block + 1, np.uint8)
        for distance in range(ends.shape[1] - 1, -1, -1):
            shifts[_slots(ends[:, ends.shape[1] - 1 - distance])] = distance
        order = np.argsort(ends[:, -1])
        sources = list(found.values())
        out.append(Patterns(table[order], ends[order, -1], shifts, [sources[i] for i in order]))
    return out


def search(hashes: np.ndarray, bounds: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First words of all occurrences, and the patterns that occur there."""
    size = patterns.words.shape[1]
    block = min(2, size)
    starts = np.concatenate([np.arange(a, b - size + 1, STRIDE) for a, b in zip(bounds[:-1], bounds[1:], strict=True)] or [[]])
    at = starts.astype(np.int64)
    if not len(at):
        return at, at
    owner_end = bounds[np.searchsorted(bounds, at, "right")]
    stop = np.minimum(at + STRIDE, owner_end - size + 1)
    hits, found = [], []
    while len(at):
        last = hashes[at + size - 1]
        ends = last if block == 1 else bt.mix(hashes[at + size - 2] * np.uint64(bt.BASE) + last)
        shift = patterns.shifts[_slots(ends)]
        stopped = shift == 0
        if stopped.any():
            place, block_hash = at[stopped], ends[stopped]
            low = np.searchsorted(patterns.blocks, block_hash)
            n = np.searchsorted(patterns.blocks, block_hash, "right") - low
            which = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            place = np.repeat(place, n)
            same = np.ones(len(place), bool)
            for k in range(size):
                same[same] = hashes[place[same] + k] == patterns.words[which[same], k]
            hits.append(place[same])
            found.append(which[same])
        at = at + np.maximum(shift, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    return (np.concatenate(hits), np.concatenate(found)) if hits else (at, at)


def _pattern_parts(benchmark: DataFrame, id_col: str, text_col: str, max_patterns: int) -> Iterator[list]:
    """The benchmark's items in parts of at most about ``max_patterns`` patterns; at least one part."""
    part, size = [], 0
    rows = benchmark.select(id_col, text_col).filter(F.col(text_col).isNotNull()).toLocalIterator()
    for item, text in rows:
        part.append((item, text.encode()))
        size += 1 + len(text) // 2
        if size > max_patterns * 3:
            yield part
            part, size = [], 0
    yield part


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    max_patterns: int = MAX_PATTERNS,
) -> DataFrame:
    """Per document: ``n_words``, ``spans`` and ``items``.

    ``spans`` are the ranges of words inside any occurrence, as [first, end)
    pairs in one flat array; ``items`` are the ids, as text, that occur.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = f"id {found.schema['id'].dataType.simpleString()}, text string, n_words long, spans array<long>, items array<string>"
    parts = _pattern_parts(benchmark, item_id_col, item_text_col, max_patterns)
    part = next(parts)
    while part is not None:
        tables, part = spark.sparkContext.broadcast(build_patterns(part, window_words)), next(parts, None)
        found = found.mapInArrow(_search_task(tables, keep_text=part is not None), schema)
    return found.select(F.col("id").alias(id_col), "n_words", "spans", "items")


def _search_task(tables, keep_text: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = bt.as_bytes(batch.column(1))
            n_words, spans, items = [], batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for a, b in bt.blocks(texts):
                words = item_words(texts[a:b])
                hashes, bounds = words.hashes(), words.bounds
                n_words += np.diff(bounds).tolist()
                inside = np.zeros(len(hashes), bool)
                for patterns in tables.value:
                    first, which = search(hashes, bounds, patterns)
                    inside |= bt.covered(first, patterns.words.shape[1], len(hashes))
                    for i, p in zip(np.searchsorted(bounds, first, "right") - 1 + a, which, strict=True):
                        items[i] = sorted({*items[i], *map(str, patterns.items[p])})
                for i in np.unique(np.searchsorted(bounds, np.flatnonzero(inside), "right")) - 1:
                    part = inside[bounds[i] : bounds[i + 1]]
                    for x, y in np.array(spans[a + i], np.int64).reshape(-1, 2):
                        part[x:y] = True
                    edges = np.flatnonzero(np.diff(part, prepend=False, append=False))
                    spans[a + i] = edges.tolist()
            text = batch.column(1) if keep_text else pa.nulls(len(texts), pa.string())
            columns = [batch.column(0), text, pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "n_words", "spans", "items"])

    return find


def hit_words() -> F.Column:
    """Number of words inside ``spans``."""
    return F.aggregate(
        F.transform("spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, x: a + x
    )
