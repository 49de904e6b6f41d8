"""Jobs over already-typed order messages (fields as columns instead of payload bytes).

A typed message has message_id, event_time, arrival_time and the five order
fields. These jobs serve sources that deliver decoded orders, and replays
built from other systems' tables. Null fields take their defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.config import DAY_US, HOUR_US, ExportOptions
from orderflow.functions.text import shard_of
from orderflow.functions.times import floor_time
from orderflow.operators.orders import conformed
from orderflow.operators.panes import assign_panes
from orderflow.operators.windows import flag_late
from orderflow.plans.records import route_records
from orderflow.schema import ORDER_FIELDS, STORED


def dedup_typed(messages: DataFrame) -> DataFrame:
    """One message per id: earliest arrival (nulls last), ties by the fields in binary order."""
    defaulted = messages.withColumns({c: conformed(c) for c in ORDER_FIELDS})
    order = F.struct(
        F.col("arrival_time").isNull().alias("_no_arrival"), "arrival_time", *ORDER_FIELDS, "event_time"
    )
    return defaulted.groupBy("message_id").agg(F.min(order).alias("k")).select(
        "message_id", *[F.col(f"k.{c}").alias(c) for c in ("arrival_time", *ORDER_FIELDS, "event_time")]
    )


def stored_typed_orders(messages: DataFrame) -> DataFrame:
    """The table rows the ingest job stores for typed messages, with their message ids."""
    routed = route_records(dedup_typed(messages)).filter(F.col("outcome") == STORED)
    return routed.select(
        "message_id",
        F.col("stored_model").alias("model_number"),
        F.col("cost").cast("long").alias("cost"),
        "email",
        "shipping_address",
        "mobile_number",
    )


def late_typed_messages(messages: DataFrame) -> DataFrame:
    """Deduplicated messages with an event time that the export would drop as late."""
    deduped = dedup_typed(messages).filter(F.col("event_time").isNotNull())
    flagged = flag_late(deduped, ExportOptions(lateness_bucket_us=HOUR_US))
    return flagged.filter("late").select("message_id", "window_start", "watermark")


def typed_panes(messages: DataFrame, window_us: int = DAY_US, count: int = 10, delay_us: int = 3 * HOUR_US,
                shards: int = 5) -> DataFrame:
    """One row per count-or-delay pane of deduplicated messages, per event-time window and shard."""
    deduped = dedup_typed(messages).filter(F.col("event_time").isNotNull())
    rows = deduped.select(
        "message_id",
        "arrival_time",
        floor_time(F.col("event_time"), window_us).alias("window_start"),
        shard_of(F.col("message_id"), shards).alias("shard"),
    )
    panes = assign_panes(rows, ["window_start", "shard"], "arrival_time", "message_id", count=count, delay_us=delay_us)
    return panes.groupBy("window_start", "shard", "pane").agg(F.count(F.lit(1)).cast("long").alias("rows"))
