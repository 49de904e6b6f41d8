"""Jobs that fail, are repeated or are cut within an hour neither lose nor repeat rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from orderflow.session import new_run_dir
from orderflow.sinks import window_label
from orderflow.sources.dead_letters import parse_failed_at, parse_failure_documents
from orderflow.streaming import jobs

OUTCOME = ("message_id", "delivery_id", "outcome", "stored_model")


@pytest.fixture(scope="module")
def small_folder(spark, data_dir):
    """The first deliveries of the smallest message table, as a table of several part files."""
    folder = new_run_dir(spark, "small-table")
    rows = spark.read.parquet(f"{data_dir}/sf0.001/order_messages.parquet").filter("delivery_id % 4 = 1")
    rows.repartition(3).write.parquet(f"{folder}/order_messages.parquet")
    return folder


def test_streaming_export_of_a_folder_table_is_complete(spark, small_folder):
    paths = jobs.StreamPaths(new_run_dir(spark, "stream-export"))
    landed = jobs.ingest_stream(spark, f"{small_folder}/order_messages.parquet", paths)
    decodable = {r.message_id for r in landed.filter("outcome != 'undecodable'").collect()}
    exported = jobs.exported_rows(spark, paths)
    assert {r.message_id for r in exported.collect()} == decodable
    groups = exported.filter("kind = 'row'").select("batch_id", "window_start", "shard", "pane").distinct().count()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(paths.csv)
    assert files.count() == groups > 0


def test_window_labels_are_utc_in_any_session_zone(spark):
    times = [dt.datetime(2026, 3, 29, h, 30, tzinfo=dt.timezone.utc) for h in (0, 1, 2, 3)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = spark.createDataFrame([(t,) for t in times], "t timestamp").select(window_label(F.col("t")).alias("w")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.w for r in found] == [f"2026-03-29T0{h}:30Z" for h in (0, 1, 2, 3)]


def test_dead_letter_bodies_must_be_one_object(spark):
    bodies = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1} {"b":2}', "[{}]", "", "null"]
    frame = spark.createDataFrame([(b, []) for b in bodies], "body string, attributes array<struct<key:string,value:string>>")
    assert [r.parse_ok for r in parse_failure_documents(frame).collect()] == [True, True, False, False, False, False, False]


def test_milliseconds_may_exceed_a_second(spark):
    frame = spark.createDataFrame([("2026-03-04T10:11:59.1795Z",), ("2026-03-04T10:11:12.0179+01:00",), ("x",)], "t string")
    found = frame.select(F.unix_millis(parse_failed_at(F.col("t"))).alias("t")).collect()
    start = int(dt.datetime(2026, 3, 4, 10, 11, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert [r.t for r in found] == [start + 59_000 + 1795, start - 3_600_000 + 12_179, None]
