"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits. Two documents are linked if theirs differ in at most
four bits; a document's component is all that links reach.

The binary Golay code places every 23-bit word within three bits of exactly one
codeword. Words that differ in two bits have a common neighbour one bit from
both, whose codeword is within four bits of either. So the codewords within
four bits, one or six of them, are keys that words up to two bits apart share.

A fingerprint is cut into two 23-bit segments and 18 other bits. Of four
differing bits, either both segments have at most two, and share a pair of
codewords, or one segment has at least three, and the rest differs in at most
one bit. Either way the two fingerprints meet under a key, about 43 for each.
Under every key the fingerprints are compared bit by bit.

Copies with equal fingerprints are one node throughout. Keys are read in order,
and of each key only a spanning forest of links is passed on, never all pairs.
A key with over ``MAX_BUCKET`` fingerprints is linked by ``_midpoint_links``,
whose work grows in proportion to the fingerprints.

Null and empty texts have fingerprint zero and are linked like any other.
Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm import byte_text as bt
from orderflow.llm.links import link_groups, spanning_links
from orderflow.llm.storage import stored
from orderflow.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
MAX_BUCKET = 20_000
GOLAY_POLYNOMIAL = 0b110001110101
SEGMENT = 23


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles: a bit is set if over half of their hashes have it."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    k = min(shingle_words, len(words))
    shingles = [joined[a:b] for a, b in zip(starts, ends[k - 1 :].tolist(), strict=False)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles))
    # Sums of up to 255 bits fit a byte, which keeps long texts small in memory.
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i : i + (1 << 14)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``print``: the fingerprint of every whole text as a signed long."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in bt.as_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "print"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, print long"
    return source.mapInArrow(hash_texts, schema).withColumnRenamed("id", id_col)


def _syndromes(words: np.ndarray) -> np.ndarray:
    rest = words.astype(np.int64)
    for bit in range(SEGMENT - 1, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - 11))
    return rest


@cache
def _near_errors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the patterns of up to four bits that lead to a codeword, and how many there are."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(SEGMENT), n)])
    table, count = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for pattern, syndrome in zip(patterns, _syndromes(patterns), strict=True):
        table[syndrome, count[syndrome]] = pattern
        count[syndrome] += 1
    return table, count


def _codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords within four bits of each segment (six columns), and which columns count."""
    table, count = _near_errors()
    syndromes = _syndromes(segments)
    return (segments[:, None] ^ table[syndromes]) >> 11, np.arange(6) < count[syndromes][:, None]


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints, and the position of each key's fingerprint."""
    p = prints.view(np.uint64)
    mask = np.uint64((1 << SEGMENT) - 1)
    a, b = ((p >> np.uint64(s) & mask).astype(np.int64) for s in (0, SEGMENT))
    rest = (p >> np.uint64(2 * SEGMENT)).astype(np.int64)
    (code_a, is_a), (code_b, is_b) = _codewords(a), _codewords(b)
    found = [(0, (code_a[:, :, None] << 12 | code_b[:, None, :]).reshape(-1, 36), (is_a[:, :, None] & is_b[:, None, :]).reshape(-1, 36))]
    for kind, segment, code, is_code in ((1, b, code_b, is_b), (4, a, code_a, is_a)):
        found.append((kind, code << 18 | rest[:, None], is_code))
        for half in (0, 1):
            exact = (segment << 9 | (rest >> 9 * half & 511))[:, None]
            found.append((kind + 1 + half, exact, np.ones_like(exact, bool)))
    keys = np.concatenate([(kind << 40 | values)[used] for kind, values, used in found])
    return keys, np.concatenate([np.nonzero(used)[0] for _, _, used in found])


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between fingerprints under the same key; equal keys stand together."""
    bits = prints.view(np.uint64)  # of a signed number numpy would count the bits of its absolute value
    first, second = spanning_links(keys, lambda i, j: np.bitwise_count(bits[i] ^ bits[j]) <= max_bits)
    return prints[first], prints[second]


def _bucket_links(prints: DataFrame, max_bits: int, max_bucket: int) -> DataFrame:
    """Links under shared keys; a fingerprint of a bucket over ``max_bucket`` comes back with a null partner."""

    def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for i in range(0, len(values), 1 << 13):
                part = values[i : i + (1 << 13)]
                keys, at = golay_keys(part)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[at])], names=["key", "print"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
            partner = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)
            return pa.RecordBatch.from_arrays([pa.array(a), partner], names=["a", "b"])

        keys, prints, large = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            if large is not None:
                end = np.searchsorted(keys, large, "right")
                yield found(prints[:end], None)
                keys, prints = keys[end:], prints[end:]
                if not len(keys):
                    continue
                large = None
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield found(*_links(keys[:last], prints[:last], max_bits))
            keys, prints = keys[last:], prints[last:]
            if len(keys) > max_bucket:
                large = keys[0]
                yield found(prints, None)
                keys, prints = keys[:0], prints[:0]
        yield found(*_links(keys, prints, max_bits))

    keyed = prints.mapInArrow(emit_keys, "key long, print long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def _midpoint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints up to ``max_bits`` apart, found at the points halfway between them.

    A point has at most 2,081 fingerprints within two bits, so no group is large.
    """
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    signed = [x - (1 << 64) if x >> 63 else x for x in flips]
    points = prints.select("print", F.explode(F.lit(signed)).alias("flip"))
    near = points.groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("point")).agg(F.collect_set("print").alias("near"))
    return near.filter(F.size("near") > 1).select(
        F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, F.size("near"))).alias("b")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Every document with its ``print`` and ``component_id``, the smallest id of its component.

    The keys find all fingerprints up to ``MAX_BITS`` apart; ``max_bits`` may be a smaller even number.
    """
    if max_bits not in range(0, MAX_BITS + 1, 2):
        raise ValueError(f"max_bits must be an even number up to {MAX_BITS}")
    ensure_checkpoint_dir(docs.sparkSession)
    printed = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    links = _bucket_links(printed.select("print").distinct(), max_bits, max_bucket).distinct().checkpoint()
    large = links.filter(F.col("b").isNull()).select(F.col("a").alias("print"))
    found = links.filter(F.col("b").isNotNull())
    if not large.isEmpty():
        found = found.unionByName(_midpoint_links(large, max_bits))
    labels = link_groups(found).select(F.col("node").alias("print"), "label")
    labelled = printed.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print"))
    smallest = labelled.groupBy("label").agg(F.min(id_col).alias("component_id"))
    return labelled.join(smallest, "label").select(id_col, "print", "component_id")
