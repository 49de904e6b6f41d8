"""Simple learned profiles over the order stream, built from aggregations only.

* cost profile per model: median and median absolute deviation of cost; a
  stored order is scored by its robust z-score against its model's profile.
* late-arrival rates: smoothed late shares per (sender, producer, hour of
  day), learned on the earlier days and checked on the held-out later days.
* hourly volume forecast per sender: the mean of the same hour of day over
  the history, for each hour of the next day.
Every step is a grouped aggregation or a join with a per-key table, so the
work grows with the data and no model is fit on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.config import DAY_US, HOUR_US
from orderflow.functions.times import seconds_between, utc_day
from orderflow.plans.pipeline import stored_orders
from orderflow.session import ensure_checkpoint_dir
from orderflow.sources.messages import first_attribute, read_table

MAD_SCALE = 1.4826  # makes the median absolute deviation estimate a normal standard deviation


def cost_anomaly_model(spark: SparkSession, folder: str, threshold: float = 3.5) -> DataFrame:
    """Per stored order: its model's cost median and MAD, a robust z-score and an anomaly flag."""
    ensure_checkpoint_dir(spark)
    # read twice below (profiles and scoring): checkpointed so messages are decoded once
    stored = stored_orders(spark, folder).select(
        "message_id", F.col("stored_model").alias("model_number"), "cost"
    ).checkpoint(eager=True)
    medians = stored.groupBy("model_number").agg(
        F.percentile_approx("cost", 0.5, 10_000).alias("median_cost"), F.count(F.lit(1)).alias("orders")
    )
    with_dev = stored.join(medians, "model_number").withColumn(
        "abs_dev", F.abs(F.col("cost") - F.col("median_cost"))
    )
    mads = with_dev.groupBy("model_number").agg(F.percentile_approx("abs_dev", 0.5, 10_000).alias("mad"))
    scored = with_dev.join(mads, "model_number").withColumn(
        "score", F.col("abs_dev") / (F.lit(MAD_SCALE) * F.col("mad") + F.lit(1.0))
    )
    return scored.select(
        "message_id",
        "model_number",
        "cost",
        "median_cost",
        "mad",
        F.col("orders").cast("long"),
        "score",
        ((F.col("score") > threshold) & (F.col("orders") >= 5)).alias("anomalous"),
    )


def late_arrival_model(spark: SparkSession, folder: str, late_minutes: float = 10.0, holdout_days: int = 7,
                       prior_weight: float = 20.0) -> DataFrame:
    """Late-delivery probability per (sender, producer, hour of day), with held-out accuracy.

    A delivery is late when it arrives more than ``late_minutes`` after its
    publish time. Rates are learned on all but the last ``holdout_days`` days
    and shrunk towards the overall rate. Every key of the data gets one: a key
    without earlier deliveries has its sender's rate, or else the overall rate.
    The held-out Brier score and accuracy are null for keys without held-out deliveries.
    """
    raw = read_table(spark, folder, "order_messages").filter(F.col("event_time").isNotNull())
    env = raw.select(
        "delivery_id",
        "message_key",
        first_attribute(F.col("attributes"), "producer").alias("producer"),
        (F.pmod(F.unix_micros("event_time"), F.lit(DAY_US)) / F.lit(HOUR_US)).cast("int").alias("hour_of_day"),
        utc_day(F.col("event_time")).alias("day"),
        (seconds_between(F.col("arrival_time"), F.col("event_time")) > late_minutes * 60).cast("int").alias("late"),
    )
    last_day = env.agg(F.max("day")).first()[0]  # one scalar: where the held-out days start
    if last_day is None:
        last_day = "1970-01-01"
    cut = F.date_sub(F.lit(last_day).cast("date"), holdout_days - 1)
    held_out = F.col("day") >= cut
    keys = ["message_key", "producer", "hour_of_day"]
    counts = env.groupBy(*keys).agg(
        F.count_if(~held_out).alias("n"),
        F.count_if(~held_out & (F.col("late") == 1)).alias("n_late"),
        F.count_if(held_out).alias("held"),
        F.count_if(held_out & (F.col("late") == 1)).alias("held_late"),
    )
    senders = counts.groupBy(F.col("message_key").alias("sender")).agg(
        F.sum("n").alias("sender_n"), F.sum("n_late").alias("sender_late")
    )
    overall = counts.agg(F.coalesce(F.try_divide(F.sum("n_late"), F.sum("n")), F.lit(0.0)).alias("overall"))

    def shrunk(late: str, n: str) -> Column:
        return (F.col(late) + prior_weight * F.col("overall")) / (F.col(n) + prior_weight)

    rate = F.when(F.col("n") > 0, shrunk("n_late", "n")).when(F.col("sender_n") > 0, shrunk("sender_late", "sender_n"))
    p, on_time = F.col("p_late"), F.col("held") - F.col("held_late")
    return (
        counts.join(senders, F.col("message_key").eqNullSafe(F.col("sender")))
        .crossJoin(F.broadcast(overall))
        .withColumn("p_late", rate.otherwise(F.col("overall")))
        .select(
            *keys,
            "p_late",
            F.col("n").alias("train_deliveries"),
            F.col("held").alias("holdout_deliveries"),
            F.try_divide("held_late", "held").alias("holdout_late_share"),
            F.try_divide(F.col("held_late") * (1 - p) ** 2 + on_time * p**2, F.col("held")).alias("brier"),
            F.try_divide(F.when(p >= 0.5, F.col("held_late")).otherwise(on_time), F.col("held")).alias("accuracy"),
        )
    )


def order_volume_forecast(spark: SparkSession, folder: str, history_days: int | None = None) -> DataFrame:
    """Forecast of stored orders for every sender and each hour of the day after the data ends.

    The forecast for an hour is the mean count of the same hour of day over all
    days, or the last ``history_days`` days (hours without orders count as zero).
    """
    stored = stored_orders(spark, folder).select("message_key", F.unix_micros("event_time").alias("us")).filter("us is not null")
    first_us, last_us = stored.agg(F.min("us"), F.max("us")).first()  # two scalars: where history starts and ends
    first_us, last_us = first_us or 0, last_us or 0
    start_us = last_us - last_us % DAY_US + DAY_US
    days = history_days or (start_us - first_us + first_us % DAY_US) // DAY_US
    in_history = F.col("us") >= F.lit(start_us - days * DAY_US)
    hour = F.floor(F.pmod("us", F.lit(DAY_US)) / HOUR_US)
    totals = stored.groupBy("message_key").agg(F.array(*(F.count_if(in_history & (hour == h)) for h in range(24))).alias("totals"))
    return totals.select("message_key", F.posexplode("totals").alias("hour", "total")).select(
        "message_key",
        F.timestamp_micros(F.lit(start_us) + F.col("hour") * F.lit(HOUR_US)).alias("hour_start"),
        (F.col("total") / F.lit(float(days))).alias("forecast_orders"),
    )
