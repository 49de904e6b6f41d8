"""Sinks of the ingest job: the SQL order table, dead-letter documents and the windowed CSV export."""

from __future__ import annotations

import contextlib
import itertools
import os
import time
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.schema import CSV_FIELDS, CSV_HEADER_LABELS, FAILURE_ID_ATTRIBUTE, FAILURE_TIME_ATTRIBUTE
from orderflow.session import local_path


def with_retries(action: Callable[[], None], attempts: int = 3, backoff_seconds: float = 1.0) -> None:
    """Run a write action again after a failure; writes here are whole jobs, so a rerun is safe."""
    for attempt in range(1, attempts + 1):
        try:
            action()
            return
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(backoff_seconds * attempt)


class OrderTable:
    """The SQL order table: append-only, no key, at-least-once like a plain INSERT.

    ``location`` is a parquet folder, or a JDBC URL (``jdbc:...``) with
    ``table`` naming the quoted table, e.g. ``'"OrderDetails"'``.
    """

    def __init__(self, location: str, table: str = '"OrderDetails"', properties: dict | None = None,
                 batch_size: int = 1000, write_partitions: int | None = None):
        self.location = location
        self.table = table
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.write_partitions = write_partitions

    @property
    def is_jdbc(self) -> bool:
        return self.location.startswith("jdbc:")

    def append(self, rows: DataFrame) -> None:
        if self.is_jdbc:
            props = {"batchsize": str(self.batch_size), **self.properties}
            if self.write_partitions:
                props["numPartitions"] = str(self.write_partitions)
            with_retries(lambda: rows.write.jdbc(self.location, self.table, mode="append", properties=props))
        else:
            with_retries(lambda: rows.write.mode("append").parquet(self.location))

    def replace(self, rows: DataFrame) -> None:
        """Rewrite the whole table (used by the dedupe job when asked to)."""
        if self.is_jdbc:
            props = {"truncate": "true", **self.properties}
            rows.write.jdbc(self.location, self.table, mode="overwrite", properties=props)
        else:
            rows.write.mode("overwrite").parquet(self.location)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.is_jdbc:
            return spark.read.jdbc(self.location, self.table, properties=self.properties)
        return spark.read.parquet(self.location)


def dead_letter_documents(failures: DataFrame, body: Column, clock: Column | None = None) -> DataFrame:
    """Documents to publish: the JSON body plus the failure id and failure time attributes."""
    clock = clock if clock is not None else F.current_timestamp()
    millis = F.unix_millis(clock).cast("string")
    return failures.select(
        "failure_id",
        "message_id",
        "failed_class",
        body.alias("body"),
        F.array(
            F.struct(F.lit(FAILURE_ID_ATTRIBUTE).alias("key"), F.col("failure_id").alias("value")),
            F.struct(F.lit(FAILURE_TIME_ATTRIBUTE).alias("key"), millis.alias("value")),
        ).alias("attributes"),
    )


def publish_dead_letters(documents: DataFrame, folder: str) -> None:
    """Append documents to the dead-letter folder (a topic consumer reads it like a queue)."""
    with_retries(lambda: documents.write.mode("append").parquet(folder))


def window_label(ts: Column) -> Column:
    """Window start as ``YYYY-MM-DDTHH:MMZ`` in UTC, whatever the session's time zone."""
    minutes = F.floor(F.unix_micros(ts) / 60_000_000)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(minutes / 1440).cast("int"))
    hour, minute = F.floor(F.pmod(minutes, F.lit(1440)) / 60), F.pmod(minutes, F.lit(60))
    return F.format_string("%sT%02d:%02dZ", day.cast("string"), hour, minute)


CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_windowed_csv(rows: DataFrame, folder: str, mode: str = "append", tasks: int | None = None) -> None:
    """CSV files per window, shard and pane, each with the header; fields are quoted when needed.

    Rows need window_start, shard, pane and the five order fields. One task
    writes each (window, shard, pane), so each folder gets one file and no
    file is empty. The number of tasks is fixed, as time goes into the number of
    files and few bytes would otherwise be put together into one task. Callers that
    know their rows to be few give a smaller number, as each task takes time to start.

    On a mounted file system tasks write the files themselves: Spark's writer
    starts several processes there for each file, to set permissions.
    """
    spark = rows.sparkSession
    by = ["window", "shard", "pane"]
    tasks = tasks or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    labelled = rows.withColumn("window", window_label(F.col("window_start"))).repartition(tasks, *by)
    mounted = local_path(spark, folder)
    if mounted is None:
        write_csv(labelled, folder, by, mode)
        return
    none = spark.createDataFrame([], labelled.schema)
    write_csv(none, folder, by, mode, complete=False)
    lines = labelled.select(*by, F.to_csv(F.struct(*CSV_FIELDS), CSV_OPTIONS).alias("line")).sortWithinPartitions(*by)
    write = _folder_writer(mounted, by, f"part-{uuid.uuid4()}.csv")
    lines.mapInArrow(write, "files long").write.format("noop").mode("overwrite").save()
    write_csv(none, folder, by, "append")


def _folder_writer(root: str, by: list[str], name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes sorted lines into one file per folder; a file gets its name once it is whole, also if a task runs twice."""
    header = ",".join(CSV_HEADER_LABELS) + "\n"

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, made, draft = 0, None, f".{uuid.uuid4()}"
        for values, group in itertools.groupby(lines(batches), key=lambda row: row[:-1]):
            *above, last = (f"{k}={quote(str(v), safe='')}" for k, v in zip(by, values, strict=True))
            parent = os.path.join(root, *above)
            if parent != made:
                os.makedirs(parent, exist_ok=True)
                made = parent
            folder = os.path.join(parent, last)
            with contextlib.suppress(FileExistsError):
                os.mkdir(folder)
            unfinished = os.path.join(folder, draft)
            with open(unfinished, "w", encoding="utf-8", newline="") as file:
                file.write(header)
                file.writelines(f"{row[-1]}\n" for row in group)
            os.replace(unfinished, os.path.join(folder, name))
            files += 1
        yield pa.RecordBatch.from_pydict({"files": [files]})

    return write


def write_csv(rows: DataFrame, folder: str, by: list[str], mode: str = "errorifexists", complete: bool = True) -> None:
    """CSV files of the five order fields in folders by the columns ``by``, with a header; fields are quoted when needed.

    Unless ``complete``, the folder is not yet marked as complete.
    """
    (
        rows.select(*by, *[F.col(c).alias(label) for c, label in zip(CSV_FIELDS, CSV_HEADER_LABELS)])
        .write.mode(mode)
        .partitionBy(*by)
        .options(header=True, **CSV_OPTIONS)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", complete)
        .csv(folder)
    )
