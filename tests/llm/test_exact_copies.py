"""Exact duplicates against a plain grouping of small made-up texts."""

import random
from collections import defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from orderflow.llm import exact_copies


@pytest.mark.parametrize(("hash_bits", "bucket_entries", "block_bytes"), [(64, 100_000, 32 << 20), (5, 3, 1), (1, 1, 200)])
def test_copies_match_a_plain_grouping(spark, hash_bits, bucket_entries, block_bytes):
    r = random.Random(5)
    texts = ["", "a", "A", "a ", "é", "é", "long " * 5000] + [f"text {i}" for i in range(60)]
    rows = [(i, r.choice(texts)) for i in range(300)] + [(1000 + i, "hot") for i in range(200)]
    rows += [(5000, None), (5000, None), (None, "hot"), (None, "alone"), (None, "null twice"), (None, "null twice"), (7, "again"), (7, "again")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, key int, keep_id string").repartition(5)
    found = exact_copies.mark_copies(docs, hash_bits=hash_bits, bucket_entries=bucket_entries, block_bytes=block_bytes, carry={"t": F.length("text")})
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is not None, i))
        expected += [(i, ids[-1], len(ids), n == len(ids) - 1) for n, i in enumerate(ids)]
    key = lambda x: tuple((v is not None, v) for v in x)
    result = found.collect()
    assert sorted(((x.doc_id, x.keep_id, x.group_size, x.kept) for x in result), key=key) == sorted(expected, key=key)


def test_empty_table_has_no_copies(spark):
    assert exact_copies.mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_directory_splits_overfull_buckets():
    counts = np.array([9, 1, 1, 1, 0, 0, 1, 1])
    directory = exact_copies.plan_directory(counts, 4)
    assert len(directory) == 8
    assert len(set(directory)) == 4 and directory[0] != directory[1] and len(set(directory[4:])) == 1 and directory[2] == directory[3]
    assert exact_copies.plan_directory(np.array([1, 1]), 4).tolist() == [0]
