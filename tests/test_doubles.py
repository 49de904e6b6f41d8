"""Repeated orders against a sequential rule, on made-up orders."""

import random

from pyspark.sql import functions as F

from orderflow.plans.doubles import double_orders

LIMIT = 600_000_000


def test_doubles_match_a_sequential_rule(spark):
    rng = random.Random(3)
    rows = []
    for order in range(40):
        t = 1_772_323_200_000_000
        for k in range(400 if order == 0 else rng.randrange(1, 12)):
            t += rng.choice([0, 1, 90_000_000, LIMIT - 1, LIMIT, LIMIT + 1, 5_000_000_000])
            rows.append((f"m{rng.randrange(10**9)}-{order}-{k}", t, f"{order % 7}", order))
    expected, last = set(), {}
    for i, t, model, cost in sorted(rows, key=lambda r: (r[1], r[0])):
        before, original = last.get((model, cost), (None, None))
        if before is not None and t - before <= LIMIT:
            expected.add((i, t, cost, *original))
        else:
            original = (i, t)
        last[model, cost] = (t, original)
    df = spark.createDataFrame(rows, "message_id string, t long, stored_model string, cost int").select(
        "*", F.timestamp_micros("t").alias("event_time"), F.lit("a@x").alias("email"),
        F.lit("1 Main St").alias("shipping_address"), F.lit("5550000001").alias("mobile_number"))
    for bucket_us in (60_000_000, 3_600_000_000, 10**15):
        found = double_orders(df, bucket_us=bucket_us).select(
            "message_id", F.unix_micros("time"), "cost", "original_id", F.unix_micros("original_time")).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected), bucket_us
