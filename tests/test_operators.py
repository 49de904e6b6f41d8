"""Exact percentiles, heavy hitters and connected components against brute force."""

import math
import random

from pyspark.sql import functions as F

from orderflow.operators.components import connected_components
from orderflow.operators.quantiles import nearest_rank
from orderflow.operators.sketches import heavy_hitters


def test_nearest_rank_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for g, n in (("hot", 5000), ("one", 1), ("two", 2), ("ten", 10), ("ties", 300)):
        for _ in range(n):
            v = rng.choice([1.0, 2.0, 2.0, 3.0]) if g == "ties" else rng.gauss(0, 100)
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r["g"]: (r["p50"], r["p90"], r["p99"]) for r in nearest_rank(df, ["g"], "v", probs).collect()}
    for g in {r[0] for r in rows}:
        values = sorted(v for k, v in rows if k == g)
        expected = tuple(values[math.ceil(p * len(values)) - 1] for p in probs.values())
        assert got[g] == expected, g


def test_heavy_hitters_report_band(spark):
    rng = random.Random(9)
    keys = ["big"] * 3000 + ["mid"] * 150 + ["edge"] * 60 + [f"k{rng.randint(0, 5000)}" for _ in range(6800)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = {r["k"]: r["approx_count"] for r in heavy_hitters(df, "k", 0.0075, counters=100).collect()}
    n = len(keys)
    assert "big" in got and "mid" in got
    for k, est in got.items():
        true = keys.count(k)
        assert true >= 0.005 * n
        assert true - n / 101 <= est <= true


def test_connected_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(f"0e{rng.randint(0, 60)}", f"1m{rng.randint(0, 60)}") for _ in range(80)]
    edges += [(f"0c{i}", f"1c{i}") for i in range(30)] + [(f"0c{i + 1}", f"1c{i}") for i in range(29)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in {n for e in edges for n in e}:
        members.setdefault(find(node), []).append(node)
    expected = {n: min(ms) for ms in members.values() for n in ms}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["label"] for r in connected_components(df).collect()}
    assert got == expected
