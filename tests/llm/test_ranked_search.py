"""Ranked search against a plain scorer on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from orderflow.llm import ranked_search

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranks(docs, items, top=10):
    texts = [(i, Counter(TERM.findall((t or "").encode().lower()))) for i, t in docs]
    texts = [(i, c) for i, c in texts if c]
    n_docs, total = len(texts), sum(sum(c.values()) for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in texts:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            terms = set(TERM.findall((text or "").encode().lower())) & set(c)
            w = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms}
            scores.append((-sum(w[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms), doc))
        best = sorted(x for x in scores if x[0] < 0)[:top]
        out |= {(item, rank, doc, -negative) for rank, (negative, doc) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("block_queries", [5000, 4])
def test_ranks_match_a_plain_scorer(spark, monkeypatch, block_queries):
    monkeypatch.setattr(ranked_search, "HEAD_SHARE", 0.1)
    r = random.Random(8)
    words = [f"w{i}" for i in range(80)] + ["É", "x_y", "A-b", "7"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(r.choices(words, weights, k=r.choice([0, 1, 5, 30, 300])))) for i in range(900)]
    docs += [(2000 + i, docs[5][1]) for i in range(30)] + [(3000, None), (3001, "--"), (3002, "w1 " * 20_000)]
    items = [(f"i{i}", " ".join(r.choices(words, k=r.choice([1, 3, 20])))) for i in range(12)] + [("none", None), ("odd", "zz !"), ("w", "W1 w1")]
    found = ranked_search.search(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(4),
        spark.createDataFrame(items, "item_id string, text string"),
        block_queries=block_queries,
    )
    assert {tuple(x) for x in found.collect()} == plain_ranks(docs, items)


def test_empty_tables_give_no_ranks(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(spark.createDataFrame([(1, "b")], "doc_id long, text string"), items.limit(0)).count() == 0
