"""Learned profiles: row counts, held-out scores and a brute-force forecast."""

from pyspark.sql import functions as F

from orderflow.config import DAY_US, HOUR_US
from orderflow.plans import models
from orderflow.plans.pipeline import stored_orders


def test_cost_anomaly_scores_every_stored_order(spark, sf001):
    scored = models.cost_anomaly_model(spark, sf001)
    assert scored.count() == stored_orders(spark, sf001).count()
    assert scored.filter((F.col("score") < 0) | F.col("score").isNull()).count() == 0


def test_late_arrival_holdout_scores_are_sane(spark, sf001):
    out = models.late_arrival_model(spark, sf001).agg(
        F.sum("holdout_deliveries").alias("n"),
        (F.sum(F.col("brier") * F.col("holdout_deliveries")) / F.sum("holdout_deliveries")).alias("brier"),
        (F.sum(F.col("accuracy") * F.col("holdout_deliveries")) / F.sum("holdout_deliveries")).alias("accuracy"),
        (F.sum(F.col("holdout_late_share") * F.col("holdout_deliveries")) / F.sum("holdout_deliveries")).alias("late"),
    ).first()
    assert out["n"] > 0
    # never worse than always answering the majority class on the held-out days
    assert out["accuracy"] >= max(out["late"], 1 - out["late"]) - 0.02
    assert 0 <= out["brier"] <= 0.25


def test_volume_forecast_matches_hourly_means(spark, sf001):
    forecast = {(r["message_key"], r["hour_start"]): r["forecast_orders"]
                for r in models.order_volume_forecast(spark, sf001, history_days=7).collect()}
    times = [(r["message_key"], r["us"]) for r in stored_orders(spark, sf001).select(
        "message_key", F.unix_micros("event_time").alias("us")).collect()]
    last = max(us - us % HOUR_US for _, us in times)
    start = last - last % DAY_US + DAY_US
    counts = {}
    for key, us in times:
        if us >= start - 7 * DAY_US:
            counts[(key, us % DAY_US - us % HOUR_US)] = counts.get((key, us % DAY_US - us % HOUR_US), 0) + 1
    expected = {(k, o): counts.get((k, o), 0) / 7 for k in {k for k, _ in times} for o in range(0, DAY_US, HOUR_US)}
    got = {(k, int(h.timestamp() * 1_000_000) - start): v for (k, h), v in forecast.items()}
    assert got == expected


def test_every_key_has_a_late_arrival_rate(spark, sf001):
    found = models.late_arrival_model(spark, sf001)
    sent = spark.read.parquet(f"{sf001}/order_messages.parquet").filter("event_time is not null")
    assert found.agg(F.sum(F.col("train_deliveries") + F.col("holdout_deliveries"))).first()[0] == sent.count()
    assert found.filter("p_late is null or p_late not between 0 and 1").isEmpty()


def test_every_sender_has_a_forecast_from_all_days(spark, sf001):
    stored = stored_orders(spark, sf001).filter("event_time is not null")
    n, days = stored.select(F.count(F.lit(1)), F.datediff(F.max("event_time"), F.min("event_time")) + 1).first()
    senders = stored.select("message_key").distinct().count()
    forecast = models.order_volume_forecast(spark, sf001)
    assert forecast.count() == 24 * senders
    assert abs(forecast.agg(F.sum("forecast_orders")).first()[0] * days - n) < 1e-3
