"""Reading queue deliveries and turning them into message envelopes.

A delivery carries a payload and publisher attributes. The message id is the
value of the id attribute (``Order``) when the publisher set one, and the
broker's own message id otherwise, so it is never null. The effective event
time is the publish time, or the arrival time when the publish time is
missing, so that every message lands in some window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.schema import ID_ATTRIBUTE, MESSAGE_TABLE_SCHEMA
from orderflow.session import folder_names, set_file_order

FILE_ROWS = 200_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder holding ``<name>.parquet`` tables."""
    if name == "order_messages":
        return spark.read.schema(MESSAGE_TABLE_SCHEMA).parquet(table_path(folder, name))
    return spark.read.parquet(table_path(folder, name))


def first_attribute(attributes: Column, key: str) -> Column:
    """Value of the first attribute entry whose key equals ``key`` exactly; null if none."""
    return F.get(F.filter(attributes, lambda a: a["key"] == F.lit(key)), 0)["value"]


def resolve_message_id(attributes: Column, publish_id: Column, id_attribute: str = ID_ATTRIBUTE) -> Column:
    value = first_attribute(attributes, id_attribute)
    return F.when(value.isNotNull() & (value != F.lit("")), value).otherwise(publish_id)


def to_envelopes(deliveries: DataFrame, id_attribute: str = ID_ATTRIBUTE, keep_attributes: bool = False) -> DataFrame:
    """Message envelopes: one row per delivery with a resolved id and effective event time."""
    cols = [
        F.col("delivery_id"),
        resolve_message_id(F.col("attributes"), F.col("publish_id"), id_attribute).alias("message_id"),
        F.col("publish_id"),
        F.col("message_key"),
        F.col("payload"),
        F.coalesce(F.col("event_time"), F.col("arrival_time")).alias("event_time"),
        F.col("arrival_time"),
    ]
    if keep_attributes:
        cols.append(F.col("attributes"))
    return deliveries.select(*cols)


def read_envelopes(spark: SparkSession, folder: str, id_attribute: str = ID_ATTRIBUTE) -> DataFrame:
    return to_envelopes(read_table(spark, folder, "order_messages"), id_attribute)


def read_envelope_stream(
    spark: SparkSession,
    source: str,
    id_attribute: str = ID_ATTRIBUTE,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Deliveries arriving as parquet files in the ``source`` folder, read as a stream.

    ``file_glob`` restricts the files read, e.g. to one table of a folder of tables.
    """
    reader = spark.readStream.schema(MESSAGE_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return to_envelopes(reader.parquet(source), id_attribute)


def stage_deliveries(deliveries: DataFrame, folder: str, steps: int) -> int:
    """Write deliveries into a stream source folder in delivery order; returns the number of files of one of ``steps`` steps.

    A file stream source takes files by their time of change. Tasks write them side by side, and
    their times are then set in delivery order, so ``maxFilesPerTrigger`` with the returned number
    gives one micro-batch for each step. Large steps have several files, so that no task sorts much.
    """
    spark = deliveries.sparkSession
    numbered = deliveries.filter(F.col("delivery_id").isNotNull())
    files = steps * max(1, math.ceil(numbered.count() / steps / FILE_ROWS))
    before = set(folder_names(spark, folder))
    numbered.repartitionByRange(files, "delivery_id").sortWithinPartitions("delivery_id").write.mode("append").parquet(folder)
    new = sorted(name for name in folder_names(spark, folder) if name.startswith("part-") and name not in before)
    set_file_order(spark, folder, new)
    return max(1, math.ceil(len(new) / steps))
