"""What the streaming ingest remembers between micro-batches, as tables with a part for each batch.

*Kept ids* say which messages were kept and when they arrived. Each batch has one folder,
which names the hours of arrival that its deliveries span. A batch reads those folders
whose hours meet its own, widened by the dedup horizon, so what it reads does not grow
with the age of the job, and a delivery that comes late still meets the copies of its time.

*Open panes* are the rows that wait for more rows of their window and shard. Each batch
takes over those of the batch before and writes down what is left.

All steps run as DataFrame operations: rows of one batch are counted per group before
they are shuffled, and no group is handed to one function call.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.config import ExportOptions, HOUR_US, SECOND_US
from orderflow.functions.times import add_micros
from orderflow.session import folder_names, path_exists

KEPT_SCHEMA = "message_id string, arrival_us long, hours string, batch_id long"
DELIVERY = "array<struct<delivery_id:bigint,arrival_us:bigint>>"


def keep_new_deliveries(batch: DataFrame, kept_ids: str, batch_id: int, horizon_us: int) -> DataFrame:
    """The rows of ``batch`` that repeat no kept delivery, and a note of their ids in the folder ``kept_ids``.

    Deliveries are taken in order of their (unique) delivery id. One is dropped if a delivery of
    the same message was kept that arrived at most the horizon before it, or after it where the
    queue hands them over out of order. All others are kept, however late they come.
    """
    spark = batch.sparkSession
    ids = batch.select("message_id", "delivery_id", F.unix_micros("arrival_time").alias("arrival_us"))
    span = ids.agg(F.min("arrival_us"), F.max("arrival_us")).first()
    if span[0] is None:
        return batch
    first, last = ((us + horizon) // HOUR_US for us, horizon in zip(span, (-horizon_us, horizon_us)))
    parts = []
    for name in (n for n in folder_names(spark, kept_ids) if n.startswith("hours=")):
        start, end = map(int, name.removeprefix("hours=").split("_"))
        if start <= last and end >= first:
            parts.append(f"{kept_ids}/{name}")
    if parts:
        known = spark.read.schema(KEPT_SCHEMA).option("basePath", kept_ids).parquet(*parts).filter(F.col("batch_id") < batch_id)
        known = known.filter(F.col("arrival_us").between(span[0] - horizon_us, span[1] + horizon_us))
        known = known.select(F.col("message_id").alias("known_id"), F.col("arrival_us").alias("known_us"))
        near = F.abs(F.col("arrival_us") - F.col("known_us")) <= horizon_us
        ids = ids.join(known, (F.col("message_id") == F.col("known_id")) & near, "left_anti")

    def add(kept, x):
        seen = F.exists(kept, lambda k: F.abs(k["arrival_us"] - x["arrival_us"]) <= horizon_us)
        return F.when(seen, kept).otherwise(F.concat(kept, F.array(x)))

    copies = F.array_sort(F.collect_list(F.struct("delivery_id", "arrival_us")))
    kept = ids.groupBy("message_id").agg(F.aggregate(copies, F.array().cast(DELIVERY), add).alias("kept"))
    noted = f"{kept_ids}/hours={span[0] // HOUR_US}_{span[1] // HOUR_US}/batch_id={batch_id}"
    kept.select("message_id", F.inline("kept")).write.mode("overwrite").parquet(noted)
    new = spark.read.schema("delivery_id long").parquet(noted)
    return batch.join(new, "delivery_id", "left_semi")


def panes_after(rows: DataFrame, folder: str, batch_id: int, export: ExportOptions, now: float | None = None) -> DataFrame:
    """New ``rows`` and those left open by the batch before, with their ``kind`` after this batch.

    'late': the window had closed under the watermark, the largest event time of earlier
    batches less the delay. 'row': the group of its window and shard fires, as it holds at
    least the count trigger or its first row has waited for the delay. All its rows form
    one pane, numbered by the batch. 'open': the group waits.
    """
    spark = rows.sparkSession
    now_us = int((time.time() if now is None else now) * SECOND_US)
    before = f"{folder}/batch_id={batch_id - 1}"
    watermark = None
    rows = rows.withColumn("opened_us", F.lit(now_us))
    if path_exists(spark, before):
        last = spark.read.schema(_schema(rows)).parquet(before)
        watermark = last.agg(F.max("max_event_us")).first()[0]
        rows = rows.unionByName(last.filter(F.col("kind") == "open").select(*rows.columns))
    end_us = F.unix_micros(add_micros(F.col("window_start"), export.window_us + int(export.allowed_lateness_seconds * SECOND_US)))
    delay_us = int(export.watermark_delay_seconds * SECOND_US)
    closed = end_us <= F.lit(None if watermark is None else watermark - delay_us).cast("long")
    late = F.coalesce(closed & (F.col("opened_us") == now_us), F.lit(False))
    marked = rows.withColumn("late", late)
    groups = marked.groupBy("window_start", "shard", "late").agg(
        F.count(F.lit(1)).cast("int").alias("pane_size"), F.min("opened_us").alias("first_us")
    )
    fires = (F.col("pane_size") >= export.count_trigger) | (F.lit(now_us) - F.col("first_us") >= export.delay_us)
    kind = F.when(F.col("late"), "late").when(fires, "row").otherwise("open")
    found = marked.join(groups, ["window_start", "shard", "late"]).select(
        *rows.columns, F.lit(batch_id).cast("int").alias("pane"), "pane_size", kind.alias("kind")
    )
    newest = F.greatest(F.unix_micros("event_time"), F.lit(watermark).cast("long"))
    found = found.withColumn("max_event_us", newest)
    if watermark is None:
        return found
    # A row of its own carries the watermark on through batches without rows.
    mark = spark.range(1).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in found.schema if f.name not in ("kind", "max_event_us")),
        F.lit("mark").alias("kind"), F.lit(watermark).alias("max_event_us"),
    )
    return found.unionByName(mark)


def _schema(rows: DataFrame) -> str:
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return f"{kept}, pane int, pane_size int, max_event_us long, kind string"
