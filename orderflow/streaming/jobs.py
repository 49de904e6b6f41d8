"""The ingest job on a stream, as checkpointed Structured Streaming queries.

* **land**: read deliveries, drop redeliveries within the dedup horizon, decode,
  route, and land the batch; then append stored orders to the table, publish dead
  letters and both failure counters.
* **export**: read landed rows as a stream, log rows as late whose window the
  watermark has closed, buffer the others per (window, shard), and write a CSV file
  for each group that holds enough rows or has waited for the delay.
* running reports (window totals, failure rate) are streaming aggregations over
  the landed stream, written each micro-batch.

What a later micro-batch has to know, kept ids and open panes, is a table in the
job's folder with a part for each batch. A batch reads the parts of earlier batches
only and replaces its own, so one that is run again after a stop gives the same
result. Only the append to the SQL table is at-least-once, like an INSERT.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.config import DAY_US, ExportOptions, IngestOptions, MINUTE_US
from orderflow.functions.text import csv_line
from orderflow.operators.orders import decode_orders, route_orders, to_table_rows, with_payload
from orderflow.plans.dead_letters import failure_documents
from orderflow.plans.pipeline import add_window_and_shard
from orderflow.schema import FAILED_COUNTER, ID_ATTRIBUTE, ORDER_FIELDS, QUARANTINED, REJECTED, STORED, UNDECODABLE, VALIDATION_FAILED_COUNTER
from orderflow.session import folder_names, is_folder, new_run_dir, path_exists, task_count
from orderflow.sinks import OrderTable, dead_letter_documents, write_windowed_csv
from orderflow.sources.messages import read_envelope_stream, read_table, stage_deliveries, table_path
from orderflow.streaming.state import keep_new_deliveries, panes_after

LANDED_STREAM_COLUMNS = (
    "message_id", "delivery_id", "publish_id", "message_key", "payload", "event_time", "arrival_time",
    *ORDER_FIELDS, "error", "violations", "outcome", "stored_model", "window_start", "shard",
)
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming deployment: sinks and one checkpoint per query."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root}/{name}"


def _source(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A table file is read through its folder with a file filter; a folder of part files is read whole."""
    if source.endswith(".parquet") and not is_folder(spark, source):
        folder, name = source.rsplit("/", 1)
        return folder, name
    return source, None


def envelope_stream(
    spark: SparkSession, source: str | DataFrame, options: IngestOptions, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The envelopes of a message table or folder, or any streaming DataFrame that has their columns."""
    if isinstance(source, DataFrame):
        return source
    folder, glob = _source(spark, source)
    return read_envelope_stream(spark, folder, options.id_attribute, max_files_per_trigger, glob)


def publish_counters(spark: SparkSession, folder: str, batch_id: int, new: dict[str, int]) -> dict[str, int]:
    """Add a batch's failures to the totals after the batch before; returns the totals."""
    before = f"{folder}/batch_id={batch_id - 1}"
    total = {r["counter"]: r["value"] for r in spark.read.parquet(before).collect()} if path_exists(spark, before) else {}
    total = {name: total.get(name, 0) + new.get(name, 0) for name in (VALIDATION_FAILED_COUNTER, FAILED_COUNTER)}
    values = F.array(*(F.struct(F.lit(name).alias("counter"), F.lit(value).cast("long").alias("value")) for name, value in total.items()))
    spark.range(1).select(F.inline(values)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    log.info("after batch %d: %s", batch_id, total)
    return total


def start_land(
    spark: SparkSession,
    source: str | DataFrame,
    paths: StreamPaths,
    options: IngestOptions | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    after_step: Callable[[str, int], None] | None = None,
):
    """Start the land query; options that are not valid are refused before anything is read.

    ``trigger`` holds the arguments of the stream's trigger, e.g. ``{"processingTime": "10 seconds"}``
    for a job that keeps running until its query is stopped; by default the query ends once all
    available input is landed. ``after_step`` is told each finished step of a batch by name.
    """
    options = (options or IngestOptions()).checked()
    table = OrderTable(options.order_table or paths.order_details, options.jdbc_table, options.jdbc_properties)
    done = after_step or (lambda step, batch_id: None)

    def sink(batch: DataFrame, batch_id: int) -> None:
        landed_path = f"{paths.landed}/batch_id={batch_id}"
        if not path_exists(spark, f"{landed_path}/_SUCCESS"):
            kept = keep_new_deliveries(batch, paths.kept_ids, batch_id, int(options.dedup_horizon_minutes * MINUTE_US))
            # A batch often comes as one file, which one task would decode alone.
            spread = kept.filter(F.col("payload").isNotNull()).repartition(task_count(spark, batch.count()), "delivery_id")
            routed = route_orders(decode_orders(spread))
            landed = add_window_and_shard(routed, options.export).select(*LANDED_STREAM_COLUMNS)
            landed.write.mode("overwrite").parquet(landed_path)
        done("land", batch_id)
        landed = spark.read.parquet(landed_path)
        table.append(to_table_rows(landed.filter(F.col("outcome") == STORED)))
        done("store", batch_id)
        counts = Observation()
        failed = landed.filter(F.col("outcome") != STORED).observe(
            counts,
            F.count_if(F.col("outcome") == REJECTED).alias(VALIDATION_FAILED_COUNTER),
            F.count_if(F.col("outcome") != REJECTED).alias(FAILED_COUNTER),
        )
        dead_letter_documents(failure_documents(failed), F.col("body")).write.mode("overwrite").parquet(
            f"{options.dead_letters or paths.dead_letters}/batch_id={batch_id}"
        )
        publish_counters(spark, paths.counters, batch_id, counts.get)
        done("publish", batch_id)

    writer = (
        envelope_stream(spark, source, options, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", paths.land_checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def landed_schema(spark: SparkSession, paths: StreamPaths) -> T.StructType:
    return spark.read.parquet(paths.landed).schema


def landed_stream(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(landed_schema(spark, paths))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(paths.landed)


@dataclass
class Export:
    """A running export query and how many rows its batches have written, logged late and left open.

    ``last_batch`` is the latest one that has written or logged rows.
    """

    query: object
    counts: dict[str, int] = field(default_factory=dict)
    last_batch: int | None = None


def start_export(
    spark: SparkSession,
    paths: StreamPaths,
    options: IngestOptions | None = None,
    trigger_seconds: float = 5,
    max_files_per_trigger: int | None = None,
    after_step: Callable[[str, int], None] | None = None,
) -> Export:
    """Start the export query, which runs until it is stopped.

    A clock beside the landed rows starts a batch at every trigger, so that an open pane
    is written when its delay is up even if no rows arrive.
    """
    options = (options or IngestOptions()).checked()
    columns = ["message_id", "event_time", "arrival_time", "window_start", "shard", *ORDER_FIELDS]
    rows = landed_stream(spark, paths, max_files_per_trigger).filter(F.col("outcome") != UNDECODABLE).select(*columns)
    clock = spark.readStream.format("rate").load().select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema))
    export = Export(None, _export_counts(spark, paths))
    done = after_step or (lambda step, batch_id: None)

    def sink(batch: DataFrame, batch_id: int) -> None:
        part = f"{paths.export_rows}/batch_id={batch_id}"
        new = batch.filter(F.col("message_id").isNotNull()).withColumn("line", csv_line())
        panes_after(new, paths.export_rows, batch_id, options.export).write.mode("overwrite").partitionBy("kind").parquet(part)
        done("panes", batch_id)
        kinds = spark.read.schema("kind string").parquet(part).groupBy("kind").count().collect()
        sizes = {"row": 0, "late": 0, "open": 0} | {r["kind"]: r["count"] for r in kinds}
        if sizes["row"]:
            lines = spark.read.parquet(f"{part}/kind=row")
            write_windowed_csv(lines, f"{paths.csv}/batch_id={batch_id}", "overwrite", task_count(spark, sizes["row"]))
        if sizes["row"] or sizes["late"]:
            export.last_batch = batch_id
        for kind in ("row", "late"):
            export.counts[kind] += sizes[kind]
        export.counts["open"] = sizes["open"]
        done("files", batch_id)

    export.query = (
        rows.unionByName(clock)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", paths.export_checkpoint)
        .trigger(processingTime=f"{int(trigger_seconds * 1000)} milliseconds")
        .start()
    )
    return export


def _export_counts(spark: SparkSession, paths: StreamPaths) -> dict[str, int]:
    """Rows that earlier runs of the export finished, without those of a batch that may be run again."""
    counts = {"row": 0, "late": 0, "open": 0}
    commits = f"{paths.export_checkpoint}/commits"
    if path_exists(spark, commits):
        done = [int(r[0]) for r in spark.read.format("binaryFile").load(commits).select(F.element_at(F.split("path", "/"), -1)).collect()]
        rows = spark.read.parquet(paths.export_rows).filter(F.col("batch_id").isin(done) & F.col("kind").isin("row", "late"))
        counts |= {r["kind"]: r["count"] for r in rows.groupBy("kind").count().collect()}
    return counts


def run_export_until_flushed(
    spark: SparkSession, paths: StreamPaths, options: IngestOptions | None = None, idle_seconds: float = 600.0, **start
) -> None:
    """Run the export until every landed decodable message is in a CSV file or logged late, then stop it.

    A failure of the query is raised, and so is an export that finishes no row for ``idle_seconds``.
    """
    expected = spark.read.parquet(paths.landed).filter(F.col("outcome") != UNDECODABLE).count()
    export = start_export(spark, paths, options, trigger_seconds=1, **start)
    try:
        wait_until_exported(spark, paths, export, expected, idle_seconds)
    finally:
        export.query.stop()


def wait_until_exported(spark: SparkSession, paths: StreamPaths, export: Export, expected: int, idle_seconds: float = 600.0) -> None:
    """Wait until the export has written or logged ``expected`` rows and the last batch with rows is committed.

    Later batches have no rows and may be stopped midway. There need not be a pause between
    them: if one takes longer than the trigger's interval, the next starts at once.
    """
    last, since = -1, time.monotonic()
    while (finished := export.counts["row"] + export.counts["late"]) < expected and export.query.isActive:
        if finished != last:
            last, since = finished, time.monotonic()
        elif time.monotonic() - since > idle_seconds:
            raise RuntimeError(f"the export stands still after {finished} of {expected} rows")
        time.sleep(0.2)
    if export.query.exception():
        raise export.query.exception()
    committed = f"{paths.export_checkpoint}/commits/{export.last_batch}"
    while export.last_batch is not None and export.query.isActive and not path_exists(spark, committed):
        time.sleep(0.05)


def exported_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Rows that the export has written or logged late (``kind`` is 'row' or 'late')."""
    return spark.read.parquet(paths.export_rows).filter(F.col("kind").isin("row", "late"))


def landed_files(spark: SparkSession, paths: StreamPaths, batches: int) -> int:
    """Number of files that ``batches`` landed batches have on average; large batches have many files."""
    files = len(spark.read.parquet(paths.landed).inputFiles())
    landed = sum(name.startswith("batch_id=") for name in folder_names(spark, paths.landed))
    return math.ceil(files * batches / landed)


def ingest_stream(spark: SparkSession, source: str, paths: StreamPaths, options: IngestOptions | None = None,
                  max_files_per_trigger: int | None = None, export: bool = True) -> DataFrame:
    """Land everything available, then run the export to completion; returns the landed rows.

    With ``max_files_per_trigger`` an export batch takes about one landed batch.
    """
    query = start_land(spark, source, paths, options, max_files_per_trigger)
    query.awaitTermination()
    if export:
        files = landed_files(spark, paths, 1) if max_files_per_trigger else None
        run_export_until_flushed(spark, paths, options, max_files_per_trigger=files)
    return spark.read.parquet(paths.landed)


def ingest_order_stream(spark: SparkSession, folder: str, export: bool = True) -> DataFrame:
    """The ingest job run on the message table read as a stream; one row per kept delivery.

    The land query stores orders and publishes dead letters and counters; ``export`` also
    runs the streaming CSV export afterwards.
    """
    paths = StreamPaths(new_run_dir(spark, "stream"))
    landed = ingest_stream(spark, table_path(folder, "order_messages"), paths, export=export)
    return landed.select("message_id", "delivery_id", "outcome", "window_start", "shard")


def stream_dedup_messages(spark: SparkSession, folder: str, horizon_minutes: float = 10.0) -> DataFrame:
    """Deliveries kept by the streaming dedup with a bounded horizon."""
    paths = StreamPaths(new_run_dir(spark, "stream-dedup"))
    horizon_us = int(horizon_minutes * MINUTE_US)

    def sink(batch: DataFrame, batch_id: int) -> None:
        kept = keep_new_deliveries(batch, paths.kept_ids, batch_id, horizon_us)
        kept.select("delivery_id", "message_id", "arrival_time").write.mode("overwrite").parquet(f"{paths.kept}/batch_id={batch_id}")

    envelopes = envelope_stream(spark, table_path(folder, "order_messages"), IngestOptions())
    writer = envelopes.writeStream.foreachBatch(sink).option("checkpointLocation", paths.dedup_checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(paths.kept).drop("batch_id")


def _run_aggregate(spark: SparkSession, paths: StreamPaths, name: str, agg: DataFrame, mode: str) -> DataFrame:
    out = getattr(paths, name)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    agg.writeStream.outputMode(mode).foreachBatch(sink).option(
        "checkpointLocation", getattr(paths, f"{name}_checkpoint")
    ).trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(out)


def _landed_for(spark: SparkSession, folder: str, name: str) -> StreamPaths:
    paths = StreamPaths(new_run_dir(spark, name))
    ingest_stream(spark, table_path(folder, "order_messages"), paths, export=False)
    return paths


def stream_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute stored orders, cost total and largest cost, updated every micro-batch."""
    paths = _landed_for(spark, folder, "stream-window-totals")
    agg = landed_stream(spark, paths).filter(F.col("outcome") == STORED).groupBy("window_start").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum(F.col("cost").cast("long")).alias("cost_sum"),
        F.max("cost").alias("max_cost"),
    )
    updates = _run_aggregate(spark, paths, "window_totals", agg, "update")
    latest = updates.groupBy("window_start").agg(F.max_by(F.struct("orders", "cost_sum", "max_cost"), "batch_id").alias("v"))
    return latest.select("window_start", "v.orders", "v.cost_sum", "v.max_cost")


def stream_failure_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The two failure counters as published after the last micro-batch."""
    counters = spark.read.parquet(_landed_for(spark, folder, "stream-metrics").counters)
    return counters.groupBy("counter").agg(F.max_by("value", "batch_id").alias("value"))


def stream_failure_rate_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Share of failed messages per five-minute arrival window, updated every micro-batch."""
    paths = _landed_for(spark, folder, "stream-failure-rate")
    failed = F.col("outcome").isin(REJECTED, UNDECODABLE, QUARANTINED)
    agg = landed_stream(spark, paths).groupBy(F.window("arrival_time", "5 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).cast("long").alias("messages"), F.count_if(failed).cast("long").alias("failed")
    )
    updates = _run_aggregate(spark, paths, "failure_rate", agg, "update")
    latest = updates.groupBy("window_start").agg(F.max_by(F.struct("messages", "failed"), "batch_id").alias("v"))
    return latest.select("window_start", "v.messages", "v.failed", (F.col("v.failed") / F.col("v.messages")).alias("rate"))


class StopDrill(Exception):
    """Raised within a batch to stop a query on purpose."""


def stop_after(step: str, batch_id: int) -> Callable[[str, int], None]:
    """An ``after_step`` that stops the query once ``step`` of a batch is done, with its later steps missing."""

    def check(done: str, at: int) -> None:
        if (done, at) == (step, batch_id):
            raise StopDrill(f"stopped after {done} in batch {at}")

    return check


def wait_for_stop(query) -> None:
    """Wait until a query has ended by a drill; any other failure is raised."""
    try:
        query.awaitTermination()
    except StreamingQueryException as e:
        if "StopDrill" not in str(e):
            raise


def restart_ingest_after_stop(spark: SparkSession, folder: str, files: int = 6, stop_in_batch: int = 2) -> DataFrame:
    """Stop the land and export queries mid-write, restart each from its checkpoint and finish; returns landed rows."""
    paths = StreamPaths(new_run_dir(spark, "stream-restart"))
    step = stage_deliveries(spark.read.parquet(table_path(folder, "order_messages")), paths.feed, files)
    wait_for_stop(start_land(spark, paths.feed, paths, max_files_per_trigger=step, after_step=stop_after("store", stop_in_batch)))
    start_land(spark, paths.feed, paths, max_files_per_trigger=step).awaitTermination()
    two_batches = landed_files(spark, paths, 2)
    wait_for_stop(start_export(spark, paths, max_files_per_trigger=two_batches, after_step=stop_after("panes", 1)).query)
    run_export_until_flushed(spark, paths, max_files_per_trigger=two_batches)
    return spark.read.parquet(paths.landed).select("message_id", "delivery_id", "outcome", "window_start", "shard")


def _export_rows(spark: SparkSession, folder: str, name: str, steps: int = 8) -> DataFrame:
    """Run land and export on the table replayed in delivery order, in ``steps`` micro-batches.

    Batches then follow arrival time as on a queue, so the event-time
    watermark advances between batches and late rows show up.
    """
    paths = StreamPaths(new_run_dir(spark, name))
    step = stage_deliveries(spark.read.parquet(table_path(folder, "order_messages")), paths.feed, steps)
    ingest_stream(spark, paths.feed, paths, max_files_per_trigger=step)
    return exported_rows(spark, paths)


def stream_late_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the streaming CSV export dropped as late, per window, under the stream's own watermark."""
    rows = _export_rows(spark, folder, "stream-late")
    return rows.filter(F.col("kind") == "late").groupBy("window_start").agg(
        F.count(F.lit(1)).cast("long").alias("late_rows")
    )


def stream_pane_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rows exported by the streaming CSV export, with the processing-time pane each was written in."""
    rows = _export_rows(spark, folder, "stream-panes")
    return rows.filter(F.col("kind") == "row").select("message_id", "window_start", "shard", "pane", "pane_size", "line")


def backfill_into_running_ingest(spark: SparkSession, folder: str, files: int = 4) -> DataFrame:
    """Send all store records through the running ingest as a second producer; one row per kept delivery.

    The land and export queries start once, take the queue's messages, then the records, and
    end when told to. Records arrive over 10 minutes after the last message, so that no message
    hides them, and within 10 minutes of each other, so that of each id the first one is kept.
    """
    paths = StreamPaths(new_run_dir(spark, "stream-backfill"))
    options = IngestOptions(export=ExportOptions(window_minutes=DAY_US // MINUTE_US))
    queue = read_table(spark, folder, "order_messages")
    stage_deliveries(queue, paths.feed, files)
    last = queue.agg(F.max("delivery_id").alias("id"), F.max("arrival_time").alias("time")).first()
    land = start_land(spark, paths.feed, paths, options, trigger={"processingTime": "1 second"})
    export = None
    try:
        land.processAllAvailable()
        export = start_export(spark, paths, options, trigger_seconds=1)
        records_as_deliveries(read_table(spark, folder, "order_records"), last["id"], last["time"]).write.mode("append").parquet(paths.feed)
        land.processAllAvailable()
        landed = spark.read.parquet(paths.landed)
        wait_until_exported(spark, paths, export, landed.filter(F.col("outcome") != UNDECODABLE).count())
    finally:
        for query in (land, export and export.query):
            if query:
                query.stop()
    queued = F.col("delivery_id") <= last["id"]
    return landed.select(
        F.when(queued, "queue").otherwise("backfill").alias("source"), "message_id",
        F.when(queued, F.col("delivery_id")).alias("delivery_id"), "outcome", "stored_model",
    )


def records_as_deliveries(records: DataFrame, last_id: int, last_time) -> DataFrame:
    """Store records as deliveries after the last one of the queue; copies of an id follow the order in which one is kept."""
    order = [F.asc_nulls_last("event_time"), *(F.asc_nulls_first(c) for c in (*ORDER_FIELDS, "batch_name"))]
    copy = F.row_number().over(Window.partitionBy("message_id").orderBy(*order))
    ranked = with_payload(records.withColumn("copy", copy))
    number = F.lit(last_id + 1) + F.shiftleft(F.col("copy").cast("long"), 44) + F.monotonically_increasing_id()
    arrival = F.lit(last_time) + F.expr("INTERVAL 11 MINUTES") + F.make_dt_interval(secs=F.least(F.col("copy"), F.lit(500)))
    return ranked.select(
        number.alias("delivery_id"),
        F.concat(F.lit("backfill-"), number.cast("string")).alias("publish_id"),
        F.lit("backfill").alias("message_key"),
        F.array(F.struct(F.lit(ID_ATTRIBUTE).alias("key"), F.col("message_id").alias("value"))).alias("attributes"),
        "payload", "event_time", arrival.alias("arrival_time"),
    )
