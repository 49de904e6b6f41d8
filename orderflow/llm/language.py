"""Language identification with sparse logistic regression on character n-grams.

Features are the TF-IDF weights of hashed n-grams of one to three characters,
after lower-casing and with everything but letters read as a word break. The
multinomial model is trained by follow-the-regularised-leader with an L1 and an
L2 penalty, so most weights are exactly zero. A temperature, fitted on labelled
documents that the training did not see, turns its scores into probabilities.

Document frequencies are counted over all labelled documents. The weights are
learned from a sample of about ``per_language`` documents of each language,
chosen by a hash of the id. Every document is predicted from its whole text.

A null text or one without letters is ``und`` with score 0. Documents without a
label are predicted like all others. Repeated rows each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm import byte_text as bt

BUCKET_BITS = 16
ORDERS = (1, 2, 3)
PER_LANGUAGE = 1_000
CALIBRATION_SHARE = 5
UNKNOWN = "und"

_BREAKS = np.array([not (65 <= b <= 90 or 97 <= b <= 122) for b in range(128)])
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass
class Model:
    """``weights`` has a row for each language and already holds the inverse document frequencies."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points with breaks as 0 and runs of breaks as one, and each text's bounds among them."""
    joined = np.frombuffer("".join(f" {t.lower()} " for t in texts).encode("utf-32-le", "surrogatepass"), "<u4")
    points = joined.copy()
    points[joined < 128] *= ~_BREAKS[joined[joined < 128]]
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] != 0) | (points[:-1] != 0)
    # Lower-casing can lengthen a text, so its length is taken afterwards.
    ends = np.cumsum([len(t.lower()) + 2 for t in texts])
    bounds = np.concatenate([[0], np.cumsum(keep)[ends - 1]])
    return points[keep], bounds


def ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: buckets of all its n-grams, and each text's bounds among them."""
    points, bounds = _characters(texts)
    total = np.zeros(len(points), np.uint32)
    for order in ORDERS:
        total = total[: len(points) - order + 1] + points[order - 1 :] * _FACTORS[order - 1]
        # The last n-grams of a text reach into the next one; it ends with a break, so little is lost.
        inside = np.repeat(np.minimum(bounds[1:], len(points)), np.diff(bounds))[: len(total)] - np.arange(len(total)) >= order
        buckets = ((total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKET_BITS)
        sums = np.concatenate([[0], np.cumsum(inside)])
        yield buckets[inside], sums[np.minimum(bounds, len(total))]


def _document_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of one text and their relative frequencies within their order."""
    total = np.zeros(1 << BUCKET_BITS)
    for buckets, _ in ngram_buckets([text]):
        if len(buckets):
            total += np.bincount(buckets, minlength=len(total)) / len(buckets)
    used = np.flatnonzero(total)
    return used, total[used]


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the texts (one column) each bucket occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, n = np.zeros((1 << BUCKET_BITS) + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen = np.zeros(1 << BUCKET_BITS, bool)
                for buckets, _ in ngram_buckets([text]):
                    seen[buckets] = True
                totals[:-1] += seen
                n += 1
        totals[-1] = n
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out[:-1], int(out[-1])


def _sample(labelled: DataFrame, per_language: int) -> list[tuple[str, int, np.ndarray, np.ndarray]]:
    """Language, order number, buckets and frequencies of about ``per_language`` documents of each language."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_document_counts(t) for t in batch.column(2).to_pylist()]
            columns = [batch.column(0), batch.column(1), pa.array([a.astype(np.int32).tobytes() for a, _ in found], pa.binary())]
            columns.append(pa.array([b.astype(np.float32).tobytes() for _, b in found], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "number", "buckets", "shares"])

    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("lang_rows"))
    number = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    chosen = (
        labelled.join(F.broadcast(sizes), "lang")
        .filter(number * F.col("lang_rows") < F.lit(per_language) * F.lit(1 << 40).cast("double"))
        .select("lang", number.alias("number"), "text")
    )
    rows = chosen.mapInArrow(counts, "lang string, number long, buckets binary, shares binary").collect()
    return sorted(
        ((r[0], r[1], np.frombuffer(r[2], np.int32), np.frombuffer(r[3], np.float32)) for r in rows), key=lambda x: (x[1], x[0])
    )


def _probabilities(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    n_languages: int,
    rate: float = 0.5,
    smooth: float = 1.0,
    l1: float = 0.002,
    l2: float = 0.01,
    passes: int = 4,
) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader on (language, buckets, values) rows; returns weights and bias.

    The bias is kept as a last feature of constant value 1.
    """
    size = (1 << BUCKET_BITS) + 1
    z, n = np.zeros((n_languages, size)), np.zeros((n_languages, size))

    def weights(at: np.ndarray) -> np.ndarray:
        za = z[:, at]
        return np.where(np.abs(za) <= l1, 0, -(za - np.sign(za) * l1) / ((smooth + np.sqrt(n[:, at])) / rate + l2))

    for _ in range(passes):
        for language, buckets, values in rows:
            at, x = np.append(buckets, size - 1), np.append(values, 1)
            w = weights(at)
            error = _probabilities(w @ x)
            error[language] -= 1
            gradient = error[:, None] * x
            squares = n[:, at] + gradient**2
            z[:, at] += gradient - (np.sqrt(squares) - np.sqrt(n[:, at])) / rate * w
            n[:, at] = squares
    w = weights(np.arange(size))
    return w[:, :-1], w[:, -1]


def fit_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The temperature with the highest likelihood of the true languages; 1 without documents."""
    if not len(languages):
        return 1.0
    tried = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_probabilities(scores / t)[np.arange(len(languages)), languages] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def fit(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = PER_LANGUAGE
) -> Model:
    """Learn from all documents that have a text with letters and a language."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    frequencies, n_docs = document_frequencies(labelled.select("text"))
    idf = np.log((1 + n_docs) / (1 + frequencies)) + 1
    sample = _sample(labelled, per_language)
    languages = sorted({lang for lang, *_ in sample})
    rows = [(languages.index(lang), buckets, shares * idf[buckets] * 10) for lang, _, buckets, shares in sample]
    held = rows[::CALIBRATION_SHARE] if len(rows) >= 10 * CALIBRATION_SHARE else []
    weights, bias = train([r for i, r in enumerate(rows) if not held or i % CALIBRATION_SHARE], max(1, len(languages)))
    scores = np.array([weights[:, buckets] @ x + bias for _, buckets, x in held]).reshape(len(held), len(bias))
    temperature = fit_temperature(scores, np.array([r[0] for r in held], int))
    return Model(languages, (weights * idf * 10).astype(np.float32), bias, temperature)


def _has_letters(text: str) -> bool:
    return any(map(str.isalpha, text))


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and its probability ``score`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts: list[str]) -> tuple[list[str], np.ndarray]:
        m = shared.value
        known = np.array([_has_letters(t) for t in texts]) & bool(m.languages)
        scores = np.tile(m.bias, (len(texts), 1))
        for buckets, bounds in ngram_buckets(texts):
            n = np.diff(bounds)
            for k, weights in enumerate(m.weights):
                sums = np.add.reduceat(np.append(weights[buckets], 0), bounds[:-1], dtype=np.float64)
                scores[:, k] += np.where(n > 0, sums / np.maximum(n, 1), 0)
        p = _probabilities(scores / m.temperature)
        best = p.argmax(axis=1)
        return [m.languages[b] if ok else UNKNOWN for b, ok in zip(best, known, strict=True)], np.where(known, p.max(axis=1), 0.0)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in bt.blocks(texts, bt.BLOCK_BYTES // 4):
                found, score = classify(texts[a:b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(found), pa.array(score)], names=["id", "lang_pred", "score"]
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return source.mapInArrow(task, schema).withColumnRenamed("id", id_col)
