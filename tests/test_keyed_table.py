"""Merging versions into a keyed table, and what several launches of one ingest have in common."""

import itertools
import random

from orderflow.operators.keyed_table import merge_versions, read_keyed
from orderflow.plans import launches

SCHEMA = "k string, t long, v string"


def test_batches_merge_in_any_order_and_again(spark, tmp_path):
    r = random.Random(1)
    rows = [(f"k{r.randrange(12)}", r.choice([None, 1, 2, 3]), r.choice("abc")) for _ in range(40)]
    batches = [rows[:15], rows[15:16], rows[16:]]
    expected = {}
    for k, t, v in rows:
        version = (t is not None, t or 0, v)
        expected[k] = max(expected.get(k, version), version)
    for n, order in enumerate(itertools.islice(itertools.permutations([0, 1, 2, 0]), 0, 24, 9)):
        for i in order:
            merge_versions(spark.createDataFrame(batches[i], SCHEMA), f"{tmp_path}/{n}", "k", ["t", "v"], buckets=5)
        found = read_keyed(spark, f"{tmp_path}/{n}", SCHEMA).collect()
        assert {x.k: (x.t is not None, x.t or 0, x.v) for x in found} == expected
        assert len(found) == len(expected)


def test_a_merge_that_did_not_finish_is_ignored(spark, tmp_path):
    merge_versions(spark.createDataFrame([("a", 1, "x")], SCHEMA), str(tmp_path), "k", ["t"], buckets=1)
    spark.createDataFrame([("a", 2, "y")], SCHEMA).write.parquet(f"{tmp_path}/merge=1/bucket=0")
    assert [tuple(x) for x in read_keyed(spark, str(tmp_path), SCHEMA).collect()] == [("a", 1, "x")]


def test_launches_differ_only_in_windows_and_files(spark, data_dir):
    rows = launches.launch_order_ingest(spark, f"{data_dir}/sf0.001").collect()
    assert len({(x.stored, x.failed) for x in rows}) == 1
    assert len({x.exported + x.late for x in rows}) == 1
    settings = {}
    for x in rows:
        key = (x.window_size, max(1, x.least_elements_in_window))
        assert settings.setdefault(key, x[3:]) == x[3:]
        assert x.files <= x.exported
        assert x.least_elements_in_window > 1 or x.files == x.exported
