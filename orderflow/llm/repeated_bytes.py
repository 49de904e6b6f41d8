"""Exact removal of long byte strings that occur more than once, by induced suffix sorting.

Sorting all suffixes of a corpus would move many times its size. As in induced
sorting, only sampled suffixes are sorted, and the others follow from them:

1. *Sample.* Every window of ``length`` bytes samples the start of its smallest
   hashed gram. Equal windows sample the same place, and neighbouring windows
   share theirs, so about one suffix in 170 is sampled.
2. *Reduce.* Samples whose gram occurs once drop out. Samples whose windows all
   occur again as a whole are settled by counting. What is left is a small
   sorting problem over different texts around equal grams.
3. *Sort.* Spark sorts these suffixes, spilling to disk, and each gets the length
   of the prefix that it shares with the one before.
4. *Induce.* One byte at a time to the left, the order and common prefixes of the
   earlier suffixes are derived from those of their successors. A window is
   repeated if its suffix shares ``length`` bytes with a neighbour in that order.

A gram with more than ``GROUP_TEXTS`` different surroundings is not sorted in one
task; its windows are hashed one by one and counted across all tasks.

Repeats are judged on the input, may overlap, and never span documents. Null,
empty and short texts lose nothing. An identical copy of a row is a repeat.
Rows with equal ids must have equal texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm import byte_text as bt
from orderflow.llm.links import whole_groups
from orderflow.llm.storage import stored

LENGTH = 400
GRAM = 64
GROUP_TEXTS = 5_000
_SLICE = 1 << 17


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes (a power of two) from every position on."""
    hashes, n = bt.mix(data.astype(np.uint64) + np.uint64(1)), 1
    while n < size:
        hashes = hashes[:-n] * np.uint64(pow(bt.BASE, n, 1 << 64)) + hashes[n:]
        n *= 2
    return bt.mix(hashes)


def _window_minima(values: np.ndarray, size: int) -> np.ndarray:
    n = 1
    while 2 * n <= size:
        values = np.minimum(values[:-n], values[n:])
        n *= 2
    return np.minimum(values[: len(values) - (size - n)], values[size - n :])


def sample_windows(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same sample: text number, first window, number of windows, sample, gram hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    inside = np.zeros(len(data) + 1, bool)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= length:
            inside[a : b - length + 1] = True
    at, samples, hashes, last = [], [], [], -1
    place = np.uint64(2 * _SLICE - 1)
    for a in range(0, len(data) - length + 1, _SLICE):
        part = data[a : a + _SLICE + length - 1]
        full = _gram_hashes(part, gram)
        # The low bits hold the place, so that of equal hashes the first is taken.
        lowest = (_window_minima((full & ~place) | np.arange(len(full), dtype=np.uint64), length - gram + 1) & place).astype(np.int64)
        sample = np.where(inside[a : a + len(lowest)], lowest + a, -1)
        change = np.flatnonzero(np.diff(sample, prepend=last))
        at.append(change + a)
        samples.append(sample[change])
        hashes.append(full[lowest[change]])
        last = sample[-1]
    if not at:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    first, sample, gram_hash = map(np.concatenate, (at, samples, hashes))
    end = np.append(first[1:], len(data) - length + 1)
    used = sample >= 0
    first, sample, end = first[used], sample[used], end[used]
    owner = np.searchsorted(bounds, first, "right") - 1
    return owner, first - bounds[owner], end - first, sample - bounds[owner], gram_hash[used]


def _samples(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """All samples; ``content`` is the hash of the text that the run's windows cover together."""
    import xxhash

    names = ["id", "start", "windows", "sample", "gram", "content"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = bt.as_bytes(batch.column(1))
            for a, b in bt.blocks(texts):
                owner, start, windows, sample, hashes = sample_windows(texts[a:b], length, gram)
                covers = zip((owner + a).tolist(), start.tolist(), (start + windows + length - 1).tolist(), strict=True)
                content = np.fromiter((xxhash.xxh3_64_intdigest(texts[i][x:y]) for i, x, y in covers), np.uint64, len(owner))
                columns = [start.astype(np.int32), windows.astype(np.int32), sample.astype(np.int32), hashes.view(np.int64), content.view(np.int64)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + a)), *map(pa.array, columns)], names=names)

    schema = f"id {docs.schema['id'].dataType.simpleString()}, start int, windows int, sample int, gram long, content long"
    return docs.mapInArrow(read, schema)


def _surroundings(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Text before and from each wanted sample on, as far as its windows reach."""
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, gram long, heavy boolean, start int, windows int, sample int, before binary, suffix binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, samples) in enumerate(zip(bt.as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True)):
                columns = [[s[k] for s in samples] for k in ("gram", "heavy", "start", "windows", "sample")]
                columns.append([text[s["start"] : s["sample"]] for s in samples])
                columns.append([text[s["sample"] : s["start"] + s["windows"] + length - 1] for s in samples])
                kinds = pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                owner = batch.column(0).take(pa.array([i] * len(samples)))
                yield pa.RecordBatch.from_arrays([owner, *arrays], names=names)

    names = ["id", "gram", "heavy", "start", "windows", "sample", "before", "suffix"]
    return docs.join(wanted, "id").select("id", "text", "samples").mapInArrow(cut, schema)


def _matrix(texts: list[bytes], width: int) -> np.ndarray:
    """The texts as rows of values from 1 to 256, filled up with 0."""
    out = np.zeros((len(texts), width), np.int16)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    out[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + 1
    return out


def induce_repeats(groups: np.ndarray, before: list[bytes], suffixes: list[bytes], length: int) -> np.ndarray:
    """For each sorted suffix, how far to the left windows start that also occur around another suffix of its group.

    ``suffixes`` are sorted within ``groups``. The result has a row for each and a
    column for each distance, from 0 on.
    """
    left = _matrix([b[::-1] for b in before], max(map(len, before), default=0) + 1)
    right = _matrix(suffixes, length)
    repeated = np.zeros(left.shape, bool)
    same = (right[1:] == right[:-1]) & (right[1:] > 0)
    common = np.where(same.all(axis=1), length, same.argmin(axis=1))
    rows = np.arange(len(groups))
    # shared[k]: bytes that suffix k shares with the one before; -1 where a new class begins.
    shared = np.concatenate([[-1], np.where(groups[1:] == groups[:-1], common, -1)])
    for distance in range(left.shape[1]):
        with_next = np.append(shared[1:], -1)
        alone = (shared < 0) & (with_next < 0)
        if alone.any():
            rows, shared, with_next = rows[~alone], shared[~alone], with_next[~alone]
        if not len(rows):
            break
        repeated[rows, distance] = np.maximum(shared, with_next) >= length - distance
        letters = left[rows, distance]
        starts = shared < 0
        if (letters > 0).all() and (starts[1:] | (letters[1:] == letters[:-1])).all():
            continue
        # Suffixes one byte longer are sorted by that byte, then as their successors were.
        classes = np.cumsum(starts) * 257 + letters
        order = np.argsort(classes, kind="stable")
        order = order[letters[order] > 0]
        if not len(order):
            break
        a, b = order[:-1], order[1:]
        together = classes[a] == classes[b]
        lowest = np.full(len(a), -1)
        if together.any():
            ranges = np.stack([a[together] + 1, b[together] + 1], axis=1).ravel()
            lowest[together] = np.minimum.reduceat(np.append(shared, -1), ranges)[::2]
        rows, shared = rows[order], np.concatenate([[-1], lowest])
    return repeated


def _spans(owners: pa.Array, sample: np.ndarray, repeated: np.ndarray, length: int) -> pa.RecordBatch:
    """Byte ranges covered by repeated windows; column d of ``repeated`` is the window d bytes before the sample."""
    edges = np.diff(np.pad(repeated.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, first = np.nonzero(edges == 1)
    last = np.nonzero(edges == -1)[1] - 1
    columns = [(sample[row] - last).astype(np.int32), (sample[row] - first + length).astype(np.int32)]
    return pa.RecordBatch.from_arrays([owners.take(pa.array(row)), *map(pa.array, columns)], names=["id", "first", "end"])


def _sorted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Repeated ranges around samples, by sorting the suffixes of each gram."""

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            gram, owner, windows, start, sample, before, suffix = table.columns
            start, windows, sample = (c.to_numpy() for c in (start, windows, sample))
            found = induce_repeats(gram.to_numpy(), before.to_pylist(), suffix.to_pylist(), length)
            nearest = sample - start - windows + 1
            found &= np.arange(found.shape[1]) >= nearest[:, None]
            yield _spans(owner.combine_chunks(), sample, found, length)

    columns = "gram", "id", "windows", "start", "sample", "before", "suffix"
    schema = f"id {texts.schema['id'].dataType.simpleString()}, first int, end int"
    ordered = texts.select(*columns).repartition("gram").sortWithinPartitions("gram", "suffix")
    return ordered.mapInArrow(induce, schema)


def _counted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Repeated ranges around samples, by counting each window's hash."""
    import xxhash

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (start, n, before, suffix) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)):
                text = before + suffix
                hashes = np.array([xxhash.xxh3_64_intdigest(text[k : k + length]) for k in range(n)], np.uint64).view(np.int64)
                at = np.arange(start, start + n, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([i] * n)), pa.array(at), pa.array(hashes)], names=["id", "first", "window"])

    schema = f"id {texts.schema['id'].dataType.simpleString()}, first int, window long"
    found = texts.select("id", "start", "windows", "before", "suffix").mapInArrow(windows, schema)
    again = found.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window")
    return found.join(again, "window").select("id", "first", (F.col("first") + length).alias("end"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, group_texts: int = GROUP_TEXTS) -> DataFrame:
    """(id, first, end) byte ranges that repeated windows cover; ranges of a document may overlap.

    ``docs`` has the columns id and text. ``gram`` is a power of two below ``length``.
    """
    samples = stored(_samples(docs, length, gram), "byte-samples")
    grams = (
        samples.groupBy("gram")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("differs"))
        .filter("n > 1")
        .drop("n")
    )
    repeated = stored(samples.join(grams, "gram"), "repeated-samples")
    contents = repeated.groupBy("gram", "content").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("differs").alias("differs"),
        F.min(F.struct("id", "start", "windows", "sample")).alias("at"),
    )
    copies = contents.filter("n > 1").select("gram", "content")
    whole = repeated.join(copies, ["gram", "content"]).select(
        "id", F.col("start").alias("first"), (F.col("start") + F.col("windows") + length - 1).alias("end")
    )
    different = contents.filter("differs")
    heavy = different.groupBy("gram").agg((F.count(F.lit(1)) > group_texts).alias("heavy"))
    sample = F.struct("gram", "heavy", "at.start", "at.windows", "at.sample").alias("sample")
    wanted = different.join(heavy, "gram").select("at.id", sample).groupBy("id").agg(F.collect_list("sample").alias("samples"))
    texts = stored(_surroundings(docs, wanted, length), "sample-texts")
    return whole.unionByName(_sorted_repeats(texts.filter("not heavy"), length)).unionByName(
        _counted_repeats(texts.filter("heavy"), length)
    )


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = LENGTH,
    gram: int = GRAM,
    group_texts: int = GROUP_TEXTS,
) -> DataFrame:
    """Per document: ``n_bytes``, ``spans`` (removed [first, end) pairs in one flat array) and ``kept``, the other bytes."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ranges = repeated_ranges(source, length, gram, group_texts)
    per_doc = ranges.distinct().groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = bt.as_bytes(batch.column(1))
            spans, kept = [], []
            for text, found in zip(texts, batch.column(2).to_pylist(), strict=True):
                merged: list[int] = []
                for r in found or ():
                    if merged and r["first"] <= merged[-1]:
                        merged[-1] = max(merged[-1], r["end"])
                    else:
                        merged += r["first"], r["end"]
                edges = [0, *merged, len(text)]
                spans.append(merged)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            sizes = pa.array(list(map(len, texts)), pa.int64())
            columns = [batch.column(0), sizes, pa.array(spans, pa.list_(pa.int64())), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "spans", "kept"])

    schema = f"id {source.schema['id'].dataType.simpleString()}, n_bytes long, spans array<long>, kept binary"
    marked = source.join(per_doc, "id", "left").select("id", "text", "ranges")
    return marked.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
