"""Exact duplicates by an extendible-hash index.

Only texts whose 64-bit hash occurs more than once can have copies; all others
keep their row at once. Of the former, each task first joins equal texts among
its own rows, so that a text with very many copies goes into the index once for
every block of rows, not once for every copy. These entries are written to the
shared folder.

The index has a directory of hash prefixes. Where a bucket would hold more than
``BUCKET_ENTRIES``, the directory doubles and the bucket is split by its next hash
bit. Every bucket, a range of hashes, has one owner task. It reads the bucket in
hash order, compares the bytes of texts with equal hashes, and chains different
texts that share one.

A null text counts as empty. Of equal texts the row with the largest id stays; a
null id is smaller than any other, and of rows with equal ids one stays. Repeated
rows are copies of each other. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.membership import with_possible_partner
from orderflow.llm.storage import stored

BUCKET_ENTRIES = 100_000
MAX_DEPTH = 20
BLOCK_BYTES = 32 << 20
HASH_BITS = 64


def _hash(text: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - bits) if bits < 64 else F.xxhash64(text)


def plan_directory(counts: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket number of each hash prefix; ``counts`` are the entries under the longest prefixes allowed.

    The directory starts with one bucket and doubles while one holds over ``capacity``
    and can still be split.
    """
    max_depth = int(len(counts)).bit_length() - 1
    directory, depths = np.zeros(1, np.int64), np.zeros(1, np.int64)  # bucket of each prefix, and each bucket's own depth
    for depth in range(max_depth + 1):
        sizes = np.bincount(directory, counts.reshape(len(directory), -1).sum(axis=1), len(depths))
        over = np.flatnonzero((sizes > capacity) & (depths == depth))
        if depth == max_depth or not len(over):
            break
        directory = np.repeat(directory, 2)
        new = np.zeros(len(depths), np.int64)
        new[over] = len(depths) + np.arange(len(over))
        second_half = (np.arange(len(directory)) % 2 == 1) & np.isin(directory, over)
        directory[second_half] = new[directory[second_half]]
        depths[over] += 1
        depths = np.concatenate([depths, depths[over]])
    return directory


def _with_bucket(entries: DataFrame, hash_bits: int, capacity: int) -> DataFrame:
    """``entries`` with the number of their ``bucket``; the directory has at most 2 ** MAX_DEPTH prefixes."""
    depth = min(MAX_DEPTH, hash_bits, max(1, (8 * entries.count() // capacity).bit_length()))
    prefix = F.shiftrightunsigned("key", hash_bits - depth).cast("int")
    sizes = entries.groupBy(prefix.alias("prefix")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    counts = np.zeros(1 << depth, np.int64)
    counts[sizes["prefix"].to_numpy(np.int64)] = sizes["n"].to_numpy(np.int64)
    directory = np.repeat(buckets := plan_directory(counts, capacity), len(counts) // len(buckets))
    table = pd.DataFrame({"prefix": np.arange(len(counts), dtype=np.int32), "bucket": directory})
    lookup = entries.sparkSession.createDataFrame(table, "prefix int, bucket long")
    return entries.withColumn("prefix", prefix).join(F.broadcast(lookup), "prefix").drop("prefix")


def _local_groups(batches: Iterator[pa.RecordBatch], names: list[str], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows with the row that stands for their text in this block; only such a row keeps its text, and its number of copies."""
    number = TaskContext.get().partitionId() << 40

    def grouped(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        nonlocal number
        table = pa.Table.from_batches(held).combine_chunks()
        ids, texts = table.column("id").to_pylist(), table.column("text").cast(pa.binary()).to_pylist()
        best: dict[bytes, int] = {}
        for i, text in enumerate(texts):
            j = best.setdefault(text, i)
            if ids[i] is not None and (ids[j] is None or ids[i] > ids[j]):
                best[text] = i
        stands = np.fromiter(map(best.__getitem__, texts), np.int64, len(texts))
        copies = np.bincount(stands, minlength=len(texts))
        text = pc.if_else(pa.array(copies > 0), table.column("text"), None)
        rows = number + np.arange(len(texts))
        number += len(texts)
        columns = [table.column(n) for n in names] + [text, pa.array(rows), pa.array(rows[stands]), pa.array(copies)]
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
        return pa.RecordBatch.from_arrays(columns, names=[*names, "text", "row", "stands", "copies"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > block_bytes:
            yield grouped(held)
            held = []
    if held:
        yield grouped(held)


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each entry of a bucket in hash order: the row that stays, its id, and the size of its group."""
    chain: dict[bytes, list] = {}  # different texts under one hash: [entry rows, id that stays, its row, copies]
    key, out, kind = None, [], None

    def close() -> None:
        out.extend((row, keep_row, keep_id, size) for rows, keep_id, keep_row, size in chain.values() for row in rows)
        chain.clear()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), kind, pa.int64()
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["entry", "keep_row", "keep_id", "group_size"])

    for batch in batches:
        kind = batch.column(1).type
        keys, *rest = (c.to_pylist() for c in (*batch.columns[:2], batch.column(2).cast(pa.binary()), *batch.columns[3:]))
        for k, id_, text, row, copies in zip(keys, *rest, strict=True):
            if k != key:
                close()
                key = k
            group = chain.setdefault(text, [[], id_, row, 0])
            group[0].append(row)
            group[3] += copies
            if id_ is not None and (group[1] is None or id_ > group[1]):
                group[1:3] = id_, row
        if out:
            yield batch_of(out)
            out = []
    close()
    if out:
        yield batch_of(out)


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: dict[str, Column] | None = None,
    hash_bits: int = HASH_BITS,
    bucket_entries: int = BUCKET_ENTRIES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Every row's id, ``keep_id`` (the id of the row that stays of its equal texts), ``group_size`` and ``kept``.

    ``carry`` adds columns worked out from the rows of ``docs``, with a null text read as empty.
    """
    named = {f"carried_{i}": column for i, column in enumerate((carry or {}).values())}
    filled = docs.withColumn(text_col, F.coalesce(F.col(text_col), F.lit("")))
    source = filled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), _hash(F.col(text_col), hash_bits).alias("key"),
        *(column.alias(name) for name, column in named.items()),
    )
    repeated = stored(source.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key"), "repeated-keys")
    marked = with_possible_partner(source, "key", repeated.withColumnRenamed("key", "other"), "other", "possible")

    names = ["key", "id", *named]
    possible = marked.filter("possible").select(*names, "text")
    kinds = ", ".join(f"{n} {possible.schema[n].dataType.simpleString()}" for n in names)
    schema = f"{kinds}, text string, row long, stands long, copies long"
    rows = stored(possible.mapInArrow(lambda b: _local_groups(b, names, block_bytes), schema), "copy-index")

    entries = rows.filter("copies > 0").select("key", "id", "text", "row", "copies")
    owned = _with_bucket(entries, hash_bits, bucket_entries).repartition("bucket").sortWithinPartitions("key", "row")
    id_kind = possible.schema["id"].dataType.simpleString()
    groups = owned.select("key", "id", "text", "row", "copies").mapInArrow(
        _owned, f"entry long, keep_row long, keep_id {id_kind}, group_size long"
    )
    copies = rows.join(groups, F.col("stands") == F.col("entry")).select(
        "id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), *named
    )
    single = marked.filter("not possible").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), *named
    )
    return single.unionByName(copies).toDF(id_col, "keep_id", "group_size", "kept", *(carry or {}))
