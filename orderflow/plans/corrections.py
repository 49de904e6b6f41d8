"""An order table keyed by tracking id, in which corrections replace earlier versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.keyed_table import merge_versions, read_keyed
from orderflow.plans.dead_letters import failure_documents
from orderflow.plans.records import route_records
from orderflow.schema import STORED
from orderflow.session import new_run_dir
from orderflow.sinks import dead_letter_documents
from orderflow.sources.messages import read_table

VERSION_ORDER = ["event_time", "cost", "given_model", "email", "shipping_address", "mobile_number"]
KEYED_SCHEMA = (
    "message_id string, event_time timestamp, cost long, given_model string, email string, shipping_address string, "
    "mobile_number string, model_number string"
)


def merge_batch(records: DataFrame, table: str, dead_letters: str) -> None:
    """Merge the storable versions of a batch into the keyed table; publish the others as failure documents."""
    routed = route_records(records)
    storable = routed.filter(F.col("outcome") == STORED).select(
        "message_id", "event_time", F.col("cost").cast("long").alias("cost"), F.col("model_number").alias("given_model"),
        "email", "shipping_address", "mobile_number", F.col("stored_model").alias("model_number"),
    )
    merge_versions(storable, table, "message_id", VERSION_ORDER)
    failed = routed.filter(F.col("outcome") != STORED).withColumns(
        {"error": F.lit(None).cast("string"), "payload": F.lit(None).cast("binary")}
    )
    dead_letter_documents(failure_documents(failed), F.col("body")).write.mode("append").parquet(dead_letters)


def merge_order_corrections(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Merge the store exports into a keyed order table in several batches; one row per order with a storable version."""
    run = new_run_dir(spark, "corrections")
    records = read_table(spark, folder, "order_records")
    for i in range(batches):
        part = F.pmod(F.xxhash64("batch_name"), F.lit(batches)) == i
        merge_batch(records.filter(part), f"{run}/orders", f"{run}/dead_letters")
    return read_keyed(spark, f"{run}/orders", KEYED_SCHEMA).select(
        "message_id", "model_number", "cost", "email", "shipping_address", "mobile_number", "event_time"
    )
