"""Orders stored twice because a retry came under another message id.

One order may be sent so often that its copies are a large share of all rows, so copies
are compared within time buckets. What a bucket's first copies need to know of earlier
ones comes from a table with one row per order and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.config import HOUR_US, MINUTE_US
from orderflow.functions.times import floor_time
from orderflow.plans.pipeline import stored_orders

SAME_ORDER = ("stored_model", "cost", "email", "shipping_address", "mobile_number")


def double_orders(orders: DataFrame, within_us: int = 10 * MINUTE_US, bucket_us: int = HOUR_US) -> DataFrame:
    """Orders that come at most ``within_us`` after an equal one, each with the first order of its chain of retries.

    Equal orders are taken by ``event_time``, then ``message_id``.
    """
    bucket = [*SAME_ORDER, "_bucket"]
    in_bucket = Window.partitionBy(*bucket).orderBy("event_time", "message_id")
    this = F.struct("event_time", "message_id")
    gap = F.unix_micros("event_time") - F.lag(F.unix_micros("event_time")).over(in_bucket)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        orders.select("message_id", "event_time", *SAME_ORDER, floor_time(F.col("event_time"), bucket_us).alias("_bucket"))
        .withColumn("_gap", gap)
        .withColumn("_original", F.last(F.when(F.col("_gap") > within_us, this), ignorenulls=True).over(upto))
    )

    by_bucket = Window.partitionBy(*SAME_ORDER).orderBy("_bucket")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    since_last = F.unix_micros("_head.event_time") - F.lag(F.unix_micros("_end")).over(by_bucket)
    buckets = (
        rows.groupBy(*bucket)
        .agg(F.min(this).alias("_head"), F.max("event_time").alias("_end"), F.max("_original").alias("_last"))
        .withColumn("_goes_on", F.coalesce(since_last <= within_us, F.lit(False)))
        .withColumn("_last", F.coalesce("_last", F.when(~F.col("_goes_on"), F.col("_head"))))
        .withColumn("_first", F.when(F.col("_goes_on"), F.last("_last", ignorenulls=True).over(earlier)).otherwise(F.col("_head")))
        .select(*bucket, "_goes_on", "_first")
    )
    original = F.coalesce("_original", "_first")
    return rows.join(buckets, bucket).filter(F.coalesce(F.col("_gap") <= within_us, F.col("_goes_on"))).select(
        "message_id",
        F.col("event_time").alias("time"),
        "cost",
        original["message_id"].alias("original_id"),
        original["event_time"].alias("original_time"),
    )


def find_double_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders that repeat an equal one within ten minutes, to stop charging and serving a customer twice."""
    return double_orders(stored_orders(spark, folder))
