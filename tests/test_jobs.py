"""Batch, incremental and streaming jobs against their laws and brute force, on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from orderflow.plans import messages
from orderflow.streaming import jobs


@pytest.fixture(scope="module")
def sf0001(data_dir):
    return f"{data_dir}/sf0.001"


def _brute_stream_dedup(rows, horizon_us):
    last, kept = {}, set()
    for delivery_id, message_id, arrival_us in sorted(rows):
        prev = last.get(message_id)
        if prev is None or arrival_us - prev > horizon_us:
            kept.add(delivery_id)
            last[message_id] = arrival_us
    return kept


def test_stream_dedup_matches_sequential_rule(spark, sf0001):
    env = messages.read_messages(spark, sf0001).select(
        "delivery_id", "message_id", F.unix_micros("arrival_time").alias("a")
    )
    rows = [(r[0], r[1], r[2]) for r in env.collect()]
    got = {r["delivery_id"] for r in jobs.stream_dedup_messages(spark, sf0001, horizon_minutes=10).collect()}
    assert got == _brute_stream_dedup(rows, 10 * 60_000_000)


def test_stream_dedup_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/order_messages.parquet").orderBy("arrival_time").limit(300)
    rows.repartition(2).write.parquet(f"{tmp_path}/order_messages.parquet")
    kept = jobs.stream_dedup_messages(spark, str(tmp_path), horizon_minutes=60 * 24 * 365)
    assert kept.count() == messages.dedup_messages(spark, str(tmp_path)).count() > 0


def test_stream_dedup_with_long_horizon_equals_batch_dedup(spark, sf0001):
    batch = {r["delivery_id"] for r in messages.dedup_messages(spark, sf0001).collect()}
    stream = {r["delivery_id"] for r in jobs.stream_dedup_messages(spark, sf0001, horizon_minutes=60 * 24 * 365).collect()}
    assert stream == batch
