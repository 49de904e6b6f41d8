"""Queries over queue deliveries: envelopes, dedup, decoding, routing and delivery audits.

Every function takes the SparkSession and the folder that holds the tables
(``<folder>/order_messages.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.text import lower_hex
from orderflow.functions.times import seconds_between, utc_day
from orderflow.operators.dedup import dedup_with_counts, keep_first_delivery
from orderflow.operators.orders import decode_orders
from orderflow.operators.quantiles import nearest_rank
from orderflow.operators.sketches import heavy_hitters
from orderflow.plans.pipeline import routed_messages, stored_orders
from orderflow.sources.messages import first_attribute, read_envelopes, read_table, to_envelopes


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery as an envelope: resolved message id and effective event time."""
    return read_envelopes(spark, folder)


def dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message id: the first delivery, its copies and distinct broker ids."""
    return dedup_with_counts(read_envelopes(spark, folder))


def decode_order_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery with a payload, decoded into the five order fields and an error."""
    deliveries = read_table(spark, folder, "order_messages").select("delivery_id", "payload")
    decoded = decode_orders(deliveries.filter(F.col("payload").isNotNull()))
    return decoded.select(
        "delivery_id", "model_number", "cost", "email", "shipping_address", "mobile_number", "error"
    )


def order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Route each distinct message to stored, rejected, quarantined or undecodable."""
    return routed_messages(spark, folder).select("message_id", "delivery_id", "outcome", "violations", "stored_model")


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids delivered more than once, with how and when their copies arrived."""
    env = read_envelopes(spark, folder)
    return (
        env.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("publish_id").alias("publish_ids"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
            F.count_distinct(F.struct("payload")).alias("distinct_payloads"),
        )
        .filter(F.col("deliveries") >= 2)
        .select(
            "message_id",
            F.col("deliveries").cast("long"),
            F.col("publish_ids").cast("long"),
            "first_arrival",
            "last_arrival",
            seconds_between(F.col("last_arrival"), F.col("first_arrival")).alias("spread_seconds"),
            F.col("distinct_payloads").cast("long"),
        )
    )


def conflicting_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of a message id whose copies carry different payloads, marking the kept one."""
    env = read_envelopes(spark, folder).select("message_id", "delivery_id", "arrival_time", "payload")
    conflicted = (
        env.groupBy("message_id")
        .agg(
            F.count_distinct(F.struct("payload")).alias("payloads"),
            F.min(F.struct("arrival_time", "delivery_id")).alias("first"),
        )
        .filter(F.col("payloads") >= 2)
        .select("message_id", F.col("first.delivery_id").alias("kept_delivery"))
    )
    return env.join(conflicted, "message_id").select(
        "message_id",
        "delivery_id",
        "arrival_time",
        lower_hex(F.col("payload")).alias("payload_hex"),
        (F.col("delivery_id") == F.col("kept_delivery")).alias("kept"),
    )


def hot_key_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of deliveries per message key, ranked, to spot skewed senders."""
    per_key = read_table(spark, folder, "order_messages").groupBy("message_key").agg(F.count(F.lit(1)).alias("deliveries"))
    everything = Window.partitionBy()
    return per_key.select(
        "message_key",
        F.col("deliveries").cast("long"),
        (F.col("deliveries") / F.sum("deliveries").over(everything)).alias("share"),
        F.rank().over(Window.orderBy(F.col("deliveries").desc())).cast("int").alias("rank"),
    )


def id_attribute_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer, deliveries that lack a usable id attribute and so escape dedup across retries."""
    raw = read_table(spark, folder, "order_messages")
    attrs = F.col("attributes")
    has_id = F.coalesce(F.exists(attrs, lambda a: a["key"] == F.lit("Order")), F.lit(False))
    first_id = first_attribute(attrs, "Order")
    wrong_case = F.coalesce(F.exists(attrs, lambda a: a["key"].rlike(r"\A(?i:order)\z")), F.lit(False))
    return (
        raw.select(
            first_attribute(attrs, "producer").alias("producer"),
            has_id.alias("has_id"),
            first_id.alias("first_id"),
            wrong_case.alias("wrong_case"),
        )
        .groupBy("producer")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(~F.col("has_id")).alias("missing_id"),
            F.count_if(F.col("has_id") & F.coalesce(F.col("first_id") == "", F.lit(True))).alias("empty_id"),
            F.count_if(~F.col("has_id") & F.col("wrong_case")).alias("wrong_case_id"),
        )
        .select(
            "producer",
            *[F.col(c).cast("long").alias(c) for c in ("deliveries", "missing_id", "empty_id", "wrong_case_id")],
        )
    )


def _lags(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "order_messages").filter(F.col("event_time").isNotNull())
    return raw.select(
        utc_day(F.col("event_time")).alias("day"),
        seconds_between(F.col("arrival_time"), F.col("event_time")).alias("lag"),
    )


def arrival_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily delivery lag (arrival minus publish time): min, max, mean, exact nearest-rank percentiles."""
    lags = _lags(spark, folder)
    basic = [
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("mean_lag"),
        F.count_if(F.col("lag") < 0).cast("long").alias("negative"),
    ]
    pct = nearest_rank(lags, ["day"], "lag", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, extra=basic)
    return pct.select(
        "day", "deliveries", "min_lag", "max_lag", "mean_lag", "p50", "p90", "p99", "negative"
    )


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lag percentiles from one bounded-memory pass (rank error at most 1/10,000)."""
    lags = _lags(spark, folder)
    return lags.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], 10_000).alias("p"),
    ).select("day", "deliveries", *[F.col("p")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_distinct_messages_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct message ids per arrival day (HyperLogLog++, 1% relative error)."""
    env = read_envelopes(spark, folder)
    return env.groupBy(utc_day(F.col("arrival_time")).alias("day")).agg(
        F.approx_count_distinct("message_id", 0.01).cast("double").alias("approx_messages"),
        F.count(F.lit(1)).cast("long").alias("deliveries"),
    )


def approx_distinct_emails_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customer emails per sending store or channel among stored orders."""
    return stored_orders(spark, folder).groupBy("message_key").agg(
        F.approx_count_distinct("email", 0.01).cast("double").alias("approx_emails"),
        F.count(F.lit(1)).cast("long").alias("orders"),
    )


def approx_top_models(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter models among stored orders: every model with 1% of orders, none under 0.5%."""
    stored = stored_orders(spark, folder).select(F.col("stored_model").alias("model_number"))
    return heavy_hitters(stored, "model_number", report_share=0.0075, counters=1000).select(
        "model_number", F.col("approx_count").cast("double").alias("approx_orders")
    )


def approx_cost_quartiles_per_model(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate cost quartiles per stored model (rank error at most 1/10,000 of the model's orders)."""
    stored = stored_orders(spark, folder)
    return stored.groupBy(F.col("stored_model").alias("model_number")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.percentile_approx("cost", [0.25, 0.5, 0.75], 10_000).alias("q"),
    ).select("model_number", "orders", *[F.col("q")[i].cast("int").alias(f"q{i + 1}") for i in range(3)])


def kept_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Kept delivery per message id, null payloads included."""
    return keep_first_delivery(read_envelopes(spark, folder))


__all__ = [name for name in dir() if not name.startswith("_")] + ["to_envelopes"]


# DuckDB statements of what some of these queries return, over the tables as views.
_ENVELOPES_SQL = """
SELECT delivery_id,
       CASE WHEN list_filter(attributes, lambda a: a.key = 'Order')[1].value <> ''
            THEN list_filter(attributes, lambda a: a.key = 'Order')[1].value ELSE publish_id END AS message_id,
       publish_id, message_key, payload,
       coalesce(event_time, arrival_time) AS event_time, arrival_time
FROM order_messages
"""

READ_MESSAGES_SQL = _ENVELOPES_SQL

DEDUP_MESSAGES_SQL = f"""
WITH env AS ({_ENVELOPES_SQL}),
agg AS (SELECT message_id, count(*) AS copies, count(DISTINCT publish_id) AS distinct_publish_ids
        FROM env GROUP BY message_id),
firsts AS (SELECT message_id, delivery_id, arrival_time,
                  row_number() OVER (PARTITION BY message_id ORDER BY arrival_time, delivery_id) AS rn
           FROM env)
SELECT f.message_id, f.delivery_id, f.arrival_time, a.copies, a.distinct_publish_ids
FROM firsts f JOIN agg a USING (message_id) WHERE f.rn = 1
"""

REDELIVERY_REPORT_SQL = f"""
WITH env AS ({_ENVELOPES_SQL})
SELECT message_id, count(*) AS deliveries, count(DISTINCT publish_id) AS publish_ids,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival,
       (epoch_us(max(arrival_time)) - epoch_us(min(arrival_time))) / 1e6 AS spread_seconds,
       count(DISTINCT coalesce(hex(payload), 'null')) AS distinct_payloads
FROM env GROUP BY message_id HAVING count(*) >= 2
"""

HOT_KEY_SHARE_SQL = """
SELECT message_key, count(*) AS deliveries,
       count(*) / sum(count(*)) OVER () AS share,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM order_messages GROUP BY message_key
"""

ID_ATTRIBUTE_AUDIT_SQL = """
WITH d AS (
  SELECT list_filter(attributes, lambda a: a.key = 'producer')[1].value AS producer,
         coalesce(len(list_filter(attributes, lambda a: a.key = 'Order')) > 0, false) AS has_id,
         list_filter(attributes, lambda a: a.key = 'Order')[1].value AS first_id,
         coalesce(len(list_filter(attributes, lambda a: lower(a.key) = 'order')) > 0, false) AS wrong_case
  FROM order_messages)
SELECT producer, count(*) AS deliveries,
       count(*) FILTER (WHERE NOT has_id) AS missing_id,
       count(*) FILTER (WHERE has_id AND coalesce(first_id, '') = '') AS empty_id,
       count(*) FILTER (WHERE NOT has_id AND wrong_case) AS wrong_case_id
FROM d GROUP BY producer
"""

ARRIVAL_LAG_STATS_SQL = """
WITH l AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
         (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS lag
  FROM order_messages WHERE event_time IS NOT NULL),
r AS (SELECT day, lag, row_number() OVER (PARTITION BY day ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY day) AS n FROM l)
SELECT day, count(*) AS deliveries, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS mean_lag,
       min(lag) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(lag) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(lag) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99,
       count(*) FILTER (WHERE lag < 0) AS negative
FROM r GROUP BY day
"""
