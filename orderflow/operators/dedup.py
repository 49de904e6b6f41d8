"""Dropping redeliveries: one kept delivery per message id.

Dedup is by id, never by content. The kept delivery is the first to arrive,
ties broken by the smaller delivery id. Each is computed as the minimum of a
struct that starts with (arrival_time, delivery_id), so Spark aggregates
partially on the map side: a hot id that holds a large share of deliveries
is collapsed to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_KEYS = ("arrival_time", "delivery_id")


def keep_first_delivery(envelopes: DataFrame, key: str = "message_id") -> DataFrame:
    """One row per ``key``: the delivery with the earliest arrival, then the smallest delivery id."""
    rest = [c for c in envelopes.columns if c not in (key, *ORDER_KEYS)]
    kept = F.min(F.struct(*ORDER_KEYS, *rest)).alias("kept")
    return envelopes.groupBy(key).agg(kept).select(key, *[F.col(f"kept.{c}").alias(c) for c in (*ORDER_KEYS, *rest)])


def dedup_with_counts(envelopes: DataFrame) -> DataFrame:
    """Kept delivery per message id with its number of copies and distinct broker ids.

    The distinct count is a two-level aggregation (per id and broker id, then
    per id) so that both levels combine on the map side.
    """
    per_publish = envelopes.groupBy("message_id", "publish_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("arrival_time", "delivery_id")).alias("first")
    )
    return per_publish.groupBy("message_id").agg(
        F.min("first").alias("first"),
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_publish_ids"),
    ).select(
        "message_id",
        F.col("first.delivery_id").alias("delivery_id"),
        F.col("first.arrival_time").alias("arrival_time"),
        F.col("copies").cast("long").alias("copies"),
        F.col("distinct_publish_ids").cast("long").alias("distinct_publish_ids"),
    )
