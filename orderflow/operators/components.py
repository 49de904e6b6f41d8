"""Connected components of an undirected graph given as an edge DataFrame.

Alternates the large-star and small-star operations of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge
in O(log^2 n) rounds. Each round is a few aggregations and joins on the edge
list; no node's neighbourhood is ever collected into one row, and a hub
node is handled by partial aggregation and adaptive skew joins. Each round's
edges are checkpointed so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import ensure_checkpoint_dir


def _oriented(df: DataFrame) -> DataFrame:
    return (
        df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = sym.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (
        sym.join(low, "a")
        .filter(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("a").agg(F.min("b").alias("m"))
    pairs = e.join(low, "a").select(
        F.explode(F.array(F.struct(F.col("a"), F.col("m")), F.struct(F.col("b").alias("a"), F.col("m")))).alias("p")
    )
    return pairs.select(F.col("p.a").alias("a"), F.col("p.m").alias("b")).filter(F.col("a") != F.col("b")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """Every child has one parent and no parent has a parent: both star operations then change nothing."""
    several_parents = e.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("a")
    parent_is_child = e.select(F.col("b").alias("a")).join(e.select("a"), "a", "left_semi")
    return several_parents.unionByName(parent_is_child).limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its component; returns ``node`` and ``label``."""
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()
    e = _oriented(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))).checkpoint()
    rounds = 0
    while not _is_star_forest(e):
        if rounds == max_rounds:
            raise RuntimeError("connected components did not converge")
        e = _small_star(_large_star(e)).checkpoint()
        rounds += 1
    parent = e.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return nodes.join(parent, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
