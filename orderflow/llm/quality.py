"""Quality rules for training text: fixed base rules, then a likelihood ratio.

The likelihood ratio compares two multinomials over hashed word n-grams (one
and two words): one counted over trusted documents, one over the whole corpus.
A document's score is the mean log ratio of its n-grams, so long and short
texts are judged alike. Documents under a fixed threshold are rejected.

Both multinomials are tables of ``BUCKETS`` counts, whatever the corpus size.
The corpus side is counted over every document. The trusted side uses up to
``max_trusted`` labelled documents, chosen by a hash of their id.

Null and empty texts have no words and fail the base rules. Documents without
labels are scored like all others. Repeated rows each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm import byte_text as bt

BUCKETS = 1 << 16
THRESHOLD = -0.12
SMOOTHING = 1.0
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_SCORES = (
    "id {id}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " score double, base_failed boolean, kept boolean"
)


def _ngram_buckets(words: bt.Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of each one-word and two-word n-gram."""
    hashes, owners = words.hashes(), words.owners()
    pairs, first = bt.window_hashes(hashes, words.bounds, 2)
    found = np.concatenate([hashes, pairs]) >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return found.astype(np.int64), np.concatenate([owners, owners[first]])


def ngram_counts(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Counts per bucket: row 0 over all documents, row 1 over the trusted ones."""
    is_word = bt.word_table(bt.SPACE_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            texts, trusted = bt.as_bytes(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
            for a, b in bt.blocks(texts):
                buckets, owners = _ngram_buckets(bt.split_words(texts[a:b], is_word))
                totals[0] += np.bincount(buckets, minlength=BUCKETS)
                totals[1] += np.bincount(buckets[trusted[a:b][owners]], minlength=BUCKETS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], names=["bucket", "corpus", "trusted"]
        )

    ids = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("trusted_id")).distinct()
    marked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(ids), F.col("id") == F.col("trusted_id"), "left"
    )
    rows = (
        marked.select("text", F.col("trusted_id").isNotNull().alias("trusted"))
        .mapInArrow(count, "bucket long, corpus long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
        .toPandas()
    )
    counts = np.zeros((2, BUCKETS), np.int64)
    counts[:, rows["bucket"].to_numpy(np.int64)] = rows[["corpus", "trusted"]].to_numpy(np.int64).T
    return counts


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log of trusted over corpus probability per bucket. Without trusted text every ratio is 0."""
    if not counts[1].any():
        return np.zeros(BUCKETS, np.float32)
    # The corpus distribution is the prior of the trusted one: a bucket without evidence stays near 0.
    corpus = (counts[0] + SMOOTHING) / (counts[0].sum() + SMOOTHING * BUCKETS)
    strength = SMOOTHING * np.count_nonzero(counts[0])
    trusted = (counts[1] + strength * corpus) / (counts[1].sum() + strength)
    return np.log(trusted / corpus).astype(np.float32)


def _repeated_words(hashes: np.ndarray, words: bt.Words, size: int = 8) -> np.ndarray:
    """Words per text that lie in windows found at least twice in their text."""
    found, first = bt.window_hashes(hashes, words.bounds, size)
    keys = found ^ bt.mix(words.owners()[first].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return bt.per_text(bt.covered(first[again], size, len(hashes)), words.bounds)


def _duplicate_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(bt.SPACE_BYTES)]
    return len(lines) - len(set(lines))


def score_documents(
    docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Base measures, score and verdict of every document."""
    is_word, is_symbol = bt.word_table(bt.SPACE_BYTES), ~bt.word_table(SYMBOLS)
    starts_char = (np.arange(256) & 0xC0) != 0x80

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = bt.as_bytes(batch.column(1))
            for a, b in bt.blocks(texts):
                part, n = texts[a:b], b - a
                words = bt.split_words(part, is_word)
                n_words = np.diff(words.bounds)
                edges = np.concatenate([[0], np.cumsum([len(t) + 1 for t in part])])
                buckets, owners = _ngram_buckets(words)
                total = np.bincount(owners, ratios[buckets], minlength=n)
                mean = total / np.maximum(1, np.bincount(owners, minlength=n))
                repeated = _repeated_words(words.hashes(), words)
                failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
                columns = [
                    n_words,
                    bt.per_text((is_word & starts_char)[words.data], edges),
                    bt.per_text(is_symbol[words.data], edges),
                    np.array([_duplicate_lines(t) for t in part], np.int64),
                    repeated,
                    mean,
                    failed,
                    ~failed & (mean >= threshold),
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, n), *map(pa.array, columns)],
                    names=["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept"],
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(score, _SCORES.format(id=source.schema["id"].dataType.simpleString())).withColumnRenamed("id", id_col)


def trusted_sample(labels: DataFrame, max_trusted: int = 20_000) -> DataFrame:
    """Ids of documents labelled good and not toxic, at most ``max_trusted``, chosen by a hash of the id."""
    good = labels.filter((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)).select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)


def quality_rules(docs: DataFrame, labels: DataFrame, max_trusted: int = 20_000) -> DataFrame:
    """Judge every document by the base rules and by its likelihood ratio against trusted text."""
    return score_documents(docs, log_ratios(ngram_counts(docs, trusted_sample(labels, max_trusted))))
