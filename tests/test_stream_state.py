"""What the streaming ingest keeps between micro-batches, on small made-up deliveries."""

import datetime as dt
import random

import pytest

from orderflow.config import ExportOptions, IngestOptions
from orderflow.schema import ID_ATTRIBUTE
from orderflow.sources import messages
from orderflow.streaming import jobs
from orderflow.streaming.state import keep_new_deliveries, panes_after

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
HORIZON_MINUTES = 10


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_deliveries_out_of_order_are_kept_unless_a_copy_arrived_near_them(spark, tmp_path):
    r = random.Random(3)
    rows = [(i, f"m{r.choice([0, 0, 0, r.randrange(40)])}", i * 1.7 % 600) for i in range(300)]
    r.shuffle(rows)
    batches = [sorted(rows[i : i + 60]) for i in range(0, 300, 60)]
    kept: dict[str, list[float]] = {}
    expected = []
    for batch in batches:
        for delivery, message, minutes in batch:
            if all(abs(minutes - k) > HORIZON_MINUTES for k in kept.get(message, [])):
                kept.setdefault(message, []).append(minutes)
                expected.append(delivery)
    found = []
    for i, batch in enumerate(batches):
        frame = spark.createDataFrame([(d, m, at(t)) for d, m, t in batch], "delivery_id long, message_id string, arrival_time timestamp")
        for _ in range(2 if i in (0, 3) else 1):  # a batch that is run again gives the same rows
            new = [x.delivery_id for x in keep_new_deliveries(frame, f"{tmp_path}/kept", i, HORIZON_MINUTES * 60_000_000).collect()]
        found += new
    assert sorted(found) == sorted(expected)
    assert keep_new_deliveries(frame.limit(0), f"{tmp_path}/kept", 9, 1).count() == 0


def test_a_batch_notes_its_ids_in_one_folder_however_many_hours_it_spans(spark, tmp_path):
    frame = spark.createDataFrame([(i, f"m{i}", at(90 * i)) for i in range(50)], "delivery_id long, message_id string, arrival_time timestamp")
    assert keep_new_deliveries(frame, f"{tmp_path}/kept", 0, HORIZON_MINUTES * 60_000_000).count() == 50
    assert len(list(tmp_path.glob("kept/*/*"))) == 1
    repeated = frame.withColumn("delivery_id", frame.delivery_id + 50)
    assert keep_new_deliveries(repeated, f"{tmp_path}/kept", 1, HORIZON_MINUTES * 60_000_000).count() == 0


def test_each_row_is_in_one_pane(spark, tmp_path):
    options = ExportOptions(count_trigger=3, delay_seconds=10)
    schema = "message_id string, event_time timestamp, window_start timestamp, shard int, line string"
    batches = [  # seconds on the clock, and rows as (id, minute of the event)
        (0, [("a", 0), ("b", 0), ("c", 5)]),
        (4, [("d", 0), ("e", 6), ("f", 5)]),
        (5, []),
        (12, [("g", 7)]),
        (30, []),
    ]
    kinds = []
    for i, (now, rows) in enumerate(batches):
        frame = spark.createDataFrame([(m, at(t), at(t), 0, m) for m, t in rows], schema)
        for _ in range(2 if i == 1 else 1):
            panes_after(frame, str(tmp_path), i, options, 1000 + now).write.mode("overwrite").partitionBy("kind").parquet(f"{tmp_path}/batch_id={i}")
        found = spark.read.parquet(f"{tmp_path}/batch_id={i}").filter("kind != 'mark'").collect()
        kinds.append({x.message_id: x.kind for x in found})
    assert kinds == [
        {"a": "open", "b": "open", "c": "open"},
        {"a": "open", "b": "open", "d": "late", "c": "open", "e": "open", "f": "open"},
        {"a": "open", "b": "open", "c": "open", "e": "open", "f": "open"},
        {"a": "row", "b": "row", "c": "row", "f": "row", "e": "open", "g": "open"},
        {"e": "row", "g": "row"},
    ]


def test_counters_go_on_from_the_batch_before(spark, tmp_path):
    for batch, new in [(0, {"failed-messages": 2}), (1, {"validation-failed-messages": 3}), (1, {"validation-failed-messages": 3})]:
        total = jobs.publish_counters(spark, f"{tmp_path}/counters", batch, new)
    assert total == {"failed-messages": 2, "validation-failed-messages": 3}


def test_bad_options_are_refused_before_anything_is_read(spark, tmp_path):
    options = IngestOptions(export=ExportOptions(window_minutes=0), id_attribute="")
    with pytest.raises(ValueError, match="window_minutes, id_attribute"):
        jobs.start_land(spark, f"{tmp_path}/missing", jobs.StreamPaths(str(tmp_path)), options)


class BusyQuery:
    """Stands for a query that starts each batch right after the one before."""

    isActive = True

    def __init__(self):
        self.looks = 0

    @property
    def status(self):
        self.looks += 1
        assert self.looks < 5, "waits for a pause between batches"
        return {"isTriggerActive": True}

    def exception(self):
        return None


def test_a_finished_export_ends_without_a_pause_between_batches(spark, tmp_path):
    paths = jobs.StreamPaths(str(tmp_path))
    spark.range(1).write.parquet(f"{paths.export_checkpoint}/commits/3")
    jobs.wait_until_exported(spark, paths, jobs.Export(BusyQuery(), {"row": 4, "late": 1}, last_batch=3), 5)


def test_export_batches_follow_landed_batches_of_many_files(spark, tmp_path):
    paths = jobs.StreamPaths(str(tmp_path))
    for batch, files in enumerate((4, 2, 3)):
        spark.range(40).repartition(files).write.parquet(f"{paths.landed}/batch_id={batch}")
    assert [jobs.landed_files(spark, paths, n) for n in (1, 2)] == [3, 6]


def made_up_deliveries(spark, count):
    """Deliveries made up for the tests, in shuffled order; their payloads are empty orders."""
    ids = random.Random(5).sample(range(count), count)
    rows = [(i, f"p{i}", "key", [(ID_ATTRIBUTE, f"m{i}")], bytearray(), at(i / 60), at(i / 60)) for i in ids]
    schema = "delivery_id long, publish_id string, message_key string, attributes array<struct<key string, value string>>, payload binary, event_time timestamp, arrival_time timestamp"
    return spark.createDataFrame(rows, schema)


def test_large_steps_are_staged_as_several_files_in_delivery_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(messages, "FILE_ROWS", 100)
    assert messages.stage_deliveries(made_up_deliveries(spark, 800), f"{tmp_path}/feed", 2) == 4
    files = sorted(tmp_path.glob("feed/part-*"), key=lambda f: f.stat().st_mtime_ns)
    found = [[r.delivery_id for r in spark.read.parquet(str(f)).collect()] for f in files]
    assert len(found) == 8 and max(map(len, found)) < 200
    assert sum(found, []) == list(range(800))


def test_a_batch_of_one_file_is_decoded_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "task_count", lambda spark, rows: 3 if rows == 90 else 1)
    made_up_deliveries(spark, 90).coalesce(1).write.parquet(f"{tmp_path}/feed")
    paths = jobs.StreamPaths(str(tmp_path))
    jobs.start_land(spark, paths.feed, paths).awaitTermination()
    landed = spark.read.parquet(paths.landed)
    assert landed.count() == 90
    assert len(landed.inputFiles()) == 3


def test_a_small_batch_is_exported_by_few_tasks(spark, tmp_path, monkeypatch):
    tasks, write = [], jobs.write_windowed_csv

    def note(rows, folder, mode, count):
        tasks.append(count)
        write(rows, folder, mode, count)

    monkeypatch.setattr(jobs, "write_windowed_csv", note)
    made_up_deliveries(spark, 90).coalesce(1).write.parquet(f"{tmp_path}/feed")
    paths = jobs.StreamPaths(str(tmp_path))
    jobs.ingest_stream(spark, paths.feed, paths, IngestOptions(export=ExportOptions(count_trigger=1)))
    assert tasks == [spark.sparkContext.defaultParallelism]
    assert jobs.exported_rows(spark, paths).count() == 90
