"""Ranked lexical search: the best documents for each query text, exactly.

A document is a vector of impacts, one for each query term that it holds, and a
query is a vector of term weights. A score is their inner product. Documents are
ordered by the length of their vectors and read in buckets of that order, in the
manner of LEMP (Teflioudi et al., 2015):

1. By Cauchy-Schwarz no score exceeds the product of both lengths. A bucket
   whose longest vector cannot reach a query's tenth best score is skipped for it.
2. Within a bucket the impacts of a query's heaviest terms are looked up, and the
   same inequality bounds what the others can add.
3. What is left is scored in 64-bit integers.

The longest vectors of the whole table are searched first. Their scores set limits
below which all tasks skip documents, most of them before they are read.

Query terms are looked up by 64-bit hashes. Queries are searched in blocks of at
most ``BLOCK_QUERIES``, so what is sent to the tasks does not grow with their number.

Texts that are null, empty or without a term match nothing; a query without terms
gives no rows. Equal scores rank by ascending id, rows with a null id last.
Repeated documents each get their own rank. Repeated query ids each get their own
ranks too. Empty tables give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm import byte_text as bt
from orderflow.llm.storage import stored

TOP = 10
BLOCK_QUERIES = 5_000
BUCKET_DOCUMENTS = 256
FOCUS_TERMS = 3
HEAD_SHARE = 0.01
SLACK = 1 + 1e-9  # covers rounding of the lengths, which are floating-point numbers

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@dataclass
class Queries:
    """Term numbers and weights of each query, ready for the bounds."""

    terms: list[np.ndarray]
    weights: list[np.ndarray]

    def __post_init__(self) -> None:
        order = [np.argsort(-w, kind="stable") for w in self.weights]
        self.focus = np.zeros((len(self.terms), FOCUS_TERMS), np.int64)
        self.focus_weights = np.zeros((len(self.terms), FOCUS_TERMS))
        rest = np.zeros(len(self.terms))
        for i, (t, w, o) in enumerate(zip(self.terms, self.weights, order, strict=True)):
            head = o[:FOCUS_TERMS]
            self.focus[i, : len(head)], self.focus_weights[i, : len(head)] = t[head], w[head]
            rest[i] = math.sqrt(float((w[o[FOCUS_TERMS:]].astype(float) ** 2).sum()))
        self.rest = rest
        self.lengths = np.sqrt(rest**2 + (self.focus_weights**2).sum(axis=1))


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' terms, A-Z in lower case, and each text's bounds among them."""
    words = bt.split_words([t.lower() for t in texts], bt.word_table(_SEPARATORS))
    return words.hashes(), words.bounds


def count_terms(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Each document's number of terms ``n`` and, packed as 32-bit numbers, which of the vocabulary it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = bt.as_bytes(batch.column(1))
            for a, b in bt.blocks(texts):
                hashes, bounds = term_hashes(texts[a:b])
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = np.flatnonzero(known[at] == hashes) if len(known) else np.zeros(0, np.int64)
                owners = np.repeat(np.arange(b - a), np.diff(bounds))
                pairs, tf = np.unique(owners[found] * len(known) + at[found], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(b - a + 1) * len(known))
                terms, tf = (pairs % max(1, len(known))).astype(np.int32), tf.astype(np.int32)
                packed = [[x[i:j].tobytes() for i, j in zip(ends, ends[1:], strict=False)] for x in (terms, tf)]
                columns = [batch.column(0).slice(a, b - a), pa.array(np.diff(bounds)), *(pa.array(x, pa.binary()) for x in packed)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "terms", "tf"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(count, f"id {source.schema['id'].dataType.simpleString()}, n long, terms binary, tf binary")


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "df"])

    rows = counted.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    out = np.zeros(size, np.int64)
    out[rows["term"].to_numpy(np.int64)] = rows["df"].to_numpy(np.int64)
    return out


def impact_vectors(counted: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """Documents with query terms as (id, length, terms, impacts), longest first within their partition."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, packed = batch.column(1).to_numpy(), batch.column(2), batch.column(3).to_pylist()
            sizes = np.array([len(x) // 4 for x in packed], np.int64)
            tf = np.frombuffer(b"".join(packed), np.int32).astype(np.int64)
            m = 10 + (90 * n.astype(np.int64) * n_docs) // n_terms
            impacts = (1_000_000_000 * tf) // (1000 * tf + 8 * np.repeat(m, sizes))
            ends = np.concatenate([[0], np.cumsum(sizes)])
            squares = np.concatenate([[0], np.cumsum(impacts.astype(float) ** 2)])
            # Differences of running sums are rounded, so the lengths are a little too long on purpose.
            lengths = np.sqrt((squares[ends[1:]] - squares[ends[:-1]]) + 1e-12 * squares[-1])
            values = [impacts[i:j].astype(np.int32).tobytes() for i, j in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), terms, pa.array(values, pa.binary())], names=["id", "length", "terms", "impacts"]
            )

    schema = f"id {counted.schema['id'].dataType.simpleString()}, length double, terms binary, impacts binary"
    return counted.filter(F.octet_length("terms") > 0).mapInArrow(weigh, schema).sortWithinPartitions(F.desc("length"))


def _bucket_scores(queries: Queries, size: int, limits: np.ndarray, lengths, terms, impacts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, positions, scores) of the bucket's documents that may reach the query's limit."""
    alive = np.flatnonzero(queries.lengths * lengths.max() * SLACK >= limits)
    if not len(alive):
        return
    at = [np.frombuffer(x, np.int32) for x in terms]
    table = np.zeros((len(at), size), np.int64)
    table[np.repeat(np.arange(len(at)), [len(x) for x in at]), np.concatenate(at)] = np.frombuffer(b"".join(impacts), np.int32)
    bounds, squares = np.zeros((len(at), len(alive))), np.zeros((len(at), len(alive)))
    for k in range(FOCUS_TERMS):
        value = table[:, queries.focus[alive, k]] * (queries.focus_weights[alive, k] > 0)
        bounds += value * queries.focus_weights[alive, k]
        squares += value.astype(float) ** 2
    bounds += queries.rest[alive] * np.sqrt(np.maximum(lengths[:, None] ** 2 - squares, 0) + 1e-12 * lengths[:, None] ** 2)
    for column, query in enumerate(alive.tolist()):
        rows = np.flatnonzero(bounds[:, column] * SLACK >= limits[query])
        if len(rows):
            yield query, rows, table[np.ix_(rows, queries.terms[query])] @ queries.weights[query]


def best_documents(vectors: DataFrame, queries: Queries, size: int, limits: np.ndarray, top: int) -> DataFrame:
    """For each query at most about ``top`` documents of every task that reach its limit; ties with the last one stay."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, limits))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, start = shared.value
        limits = start.copy()
        found: list[list[tuple]] = [[] for _ in limits]
        for batch in batches:
            ids, lengths = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            terms, impacts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for a in range(0, len(ids), BUCKET_DOCUMENTS):
                b = a + BUCKET_DOCUMENTS
                for query, rows, scores in _bucket_scores(asked, size, limits, lengths[a:b], terms[a:b], impacts[a:b]):
                    good = scores >= limits[query]
                    if not good.any():
                        continue
                    new = zip((-scores[good]).tolist(), ((ids[a + i] is None, ids[a + i]) for i in rows[good].tolist()), strict=True)
                    best = sorted([*found[query], *new], key=lambda x: (x[0], x[1][0], 0 if x[1][0] else x[1][1]))[:top]
                    found[query] = best
                    if len(best) == top:
                        limits[query] = max(limits[query], -best[-1][0])
        rows = [(q, id_, -negative) for q, best in enumerate(found) for negative, (_, id_) in best]
        if rows:
            columns = zip(*rows, strict=True)
            kinds = pa.int64(), id_kind, pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["query", "id", "score"])

    from pyspark.sql.pandas.types import to_arrow_type

    id_kind = to_arrow_type(vectors.schema["id"].dataType)
    return vectors.mapInArrow(search, f"query long, id {vectors.schema['id'].dataType.simpleString()}, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def search_block(docs: DataFrame, texts: list[bytes], id_col: str, text_col: str, top: int) -> DataFrame:
    """The best documents for a block of query texts; ``query`` is the text's number."""
    hashes, bounds = term_hashes(texts)
    vocabulary = np.unique(hashes)
    counted = stored(count_terms(docs, vocabulary, id_col, text_col), "term-counts")
    totals = counted.filter("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    n_docs, n_terms = totals[0], totals[1] or 1
    df = document_frequencies(counted, len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
    terms = [np.searchsorted(vocabulary, np.unique(hashes[a:b])) for a, b in zip(bounds, bounds[1:], strict=False)]
    queries = Queries(terms, [weight[t] for t in terms])

    vectors = stored(impact_vectors(counted, n_docs, n_terms), "impact-vectors")
    limits = np.ones(len(texts), np.int64)  # a score of 0 is no match
    longest = vectors.agg(F.percentile_approx("length", 1 - HEAD_SHARE)).first()[0] or 0.0
    head = stored(_ranked(best_documents(vectors.filter(F.col("length") >= longest), queries, len(vocabulary), limits, top), top), "longest-vectors")
    for row in head.groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).collect():
        if row["n"] == top:
            limits[row["query"]] = row["least"]
    reach = queries.lengths > 0
    shortest = float((limits[reach] / queries.lengths[reach]).min() / SLACK) if reach.any() else 0.0
    rest = vectors.filter((F.col("length") < longest) & (F.col("length") >= shortest))
    found = best_documents(rest, queries, len(vocabulary), limits, top)
    return _ranked(head.select("query", "id", "score").unionByName(found), top)


def search(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    top: int = TOP,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The ``top`` documents of every query with their ``rank`` and ``score``."""
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text"))
    schema = f"query long, query_id {asked.schema['query_id'].dataType.simpleString()}"
    spark, parts, block = docs.sparkSession, [], []

    def finish() -> None:
        names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(block)], schema)
        found = search_block(docs, [(text or "").encode() for _, text in block], id_col, text_col, top)
        parts.append(found.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"))
        block.clear()

    for row in asked.toLocalIterator():
        block.append(tuple(row))
        if len(block) == block_queries:
            finish()
    if block or not parts:
        finish()
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.toDF(query_id, "rank", id_col, "score")
