"""The shared front half of every message job: read, dedup, decode, route.

``routed_messages`` is the logical plan most reports start from. It reads
only the message table, shuffles once (dedup by message id), decodes only the
kept deliveries and leaves every later step to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.config import ExportOptions
from orderflow.functions.text import shard_of
from orderflow.functions.times import floor_time
from orderflow.operators.dedup import keep_first_delivery
from orderflow.operators.orders import decode_orders, route_orders
from orderflow.schema import ID_ATTRIBUTE, UNDECODABLE
from orderflow.sources.messages import read_envelopes


def kept_deliveries(envelopes: DataFrame) -> DataFrame:
    """One kept delivery per message id, null payloads included."""
    return keep_first_delivery(envelopes)


def route_envelopes(envelopes: DataFrame, export: ExportOptions | None = None) -> DataFrame:
    """Kept deliveries with a payload, decoded and routed, with window and shard."""
    export = export or ExportOptions()
    kept = kept_deliveries(envelopes).filter(F.col("payload").isNotNull())
    routed = route_orders(decode_orders(kept))
    return add_window_and_shard(routed, export)


def add_window_and_shard(df: DataFrame, export: ExportOptions | None = None) -> DataFrame:
    export = export or ExportOptions()
    start = floor_time(F.col("event_time"), export.window_us)
    return df.withColumns(
        {
            "window_start": F.when(F.col("outcome") != UNDECODABLE, start),
            "shard": shard_of(F.col("message_id"), export.shards),
        }
    )


def routed_messages(spark: SparkSession, folder: str, id_attribute: str = ID_ATTRIBUTE) -> DataFrame:
    """Every distinct message with a payload, decoded and routed.

    Columns: message_id, delivery_id, arrival_time, publish_id, message_key,
    payload, event_time (publish time, else arrival), the five order fields,
    error, violations, outcome, stored_model, window_start, shard.
    """
    return route_envelopes(read_envelopes(spark, folder, id_attribute))


def stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    return routed_messages(spark, folder).filter(F.col("outcome") == "stored")


def decodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    return routed_messages(spark, folder).filter(F.col("outcome") != UNDECODABLE)
