"""Dead letters: building and publishing failure documents, and reading published ones back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import utc_day
from orderflow.operators.failures import error_failures as error_failure_records
from orderflow.operators.failures import failure_json, failure_records, with_failure_id
from orderflow.plans.pipeline import routed_messages
from orderflow.plans.records import route_records
from orderflow.schema import QUARANTINED, REJECTED, UNDECODABLE, VALIDATION_FAILED
from orderflow.session import new_run_dir
from orderflow.sinks import OrderTable, dead_letter_documents, publish_dead_letters as publish
from orderflow.sources.dead_letters import parse_failure_documents, parse_order_text
from orderflow.sources.messages import read_table


def error_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failure records of messages that cannot be decoded or whose model number cannot be converted."""
    routed = routed_messages(spark, folder).filter(F.col("outcome").isin(UNDECODABLE, QUARANTINED))
    return error_failure_records(routed)


def failure_documents(routed: DataFrame) -> DataFrame:
    """failure_id, message_id, failed_class and JSON body of every message that is not stored."""
    records = with_failure_id(failure_records(routed))
    return records.select("failure_id", "message_id", "failed_class", failure_json().alias("body"))


def publish_dead_letters(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish one JSON failure document per rejected, undecodable or quarantined message."""
    target = target or new_run_dir(spark, "dead-letters")
    docs = failure_documents(routed_messages(spark, folder))
    publish(dead_letter_documents(docs, F.col("body")), target)
    return spark.read.parquet(target).select("failure_id", "message_id", "failed_class", "body")


def parse_dead_letters(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Published failure JSON as typed columns; bodies that are not JSON objects are marked.

    When ``quarantine`` is given, unparsed bodies are also written there with their raw text.
    """
    parsed = parse_failure_documents(read_table(spark, folder, "failure_messages"))
    if quarantine:
        parsed.filter(~F.col("parse_ok")).select("publish_id", "body", "publish_time").write.mode("append").parquet(
            quarantine
        )
    return parsed.select(
        "publish_id",
        "failure_id",
        "parse_ok",
        "failed_class",
        "description",
        "precursor_data",
        "stack_trace",
        "failed_at_text",
        "failed_at",
    )


def kept_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """One row per failure (republished copies removed), first publish kept, with parsed fields."""
    parsed = parse_failure_documents(read_table(spark, folder, "failure_messages"))
    group = F.coalesce(F.col("failure_id"), F.col("publish_id"))
    rest = ["failure_id", "parse_ok", "failed_class", "description", "precursor_data", "stack_trace"]
    kept = parsed.groupBy(group.alias("group_id")).agg(
        F.min(F.struct("publish_time", "publish_id", *rest)).alias("k"), F.count(F.lit(1)).alias("copies")
    )
    return kept.select(
        "group_id",
        *[F.col(f"k.{c}").alias(c) for c in ("publish_time", "publish_id", *rest)],
        F.col("copies").cast("long"),
    )


def dedup_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Drop republished copies of the same failure, keeping the first publish."""
    return kept_dead_letters(spark, folder).select("group_id", "publish_id", "publish_time", "copies")


def dead_letter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per publish day, failing stage and description, after removing republished copies."""
    return kept_dead_letters(spark, folder).groupBy(
        utc_day(F.col("publish_time")).alias("day"), "failed_class", "description"
    ).agg(
        F.count(F.lit(1)).cast("long").alias("failures"),
        F.count_if(F.col("stack_trace").isNotNull()).cast("long").alias("with_trace"),
    )


def recovered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and conversion failures parsed back into orders and routed through today's rules."""
    kept = kept_dead_letters(spark, folder).filter(
        (F.col("description") == VALIDATION_FAILED) | (F.col("failed_class") == "convert")
    )
    order = parse_order_text(F.col("precursor_data"))
    parsed = kept.withColumn("_o", order).select(
        F.col("group_id").alias("failure_id"),
        "failed_class",
        F.col("_o.ok").alias("ok"),
        *[F.col(f"_o.{c}").alias(c) for c in ("model_number", "cost", "email", "shipping_address", "mobile_number")],
    )
    routed = route_records(parsed.withColumn("message_id", F.col("failure_id")))
    return routed.select(
        "failure_id",
        *[F.when(F.col("ok"), F.col(c)).alias(c) for c in ("model_number", "cost", "email", "shipping_address", "mobile_number")],
        F.when(F.col("ok"), F.col("outcome")).otherwise(F.lit("unparseable")).alias("outcome"),
        F.when(F.col("ok"), F.col("stored_model")).alias("stored_model"),
        "violations",
    )


def reprocess_dead_letters(spark: SparkSession, folder: str, table: str | None = None,
                           dead_letters: str | None = None) -> DataFrame:
    """Recover orders from published failures and route them again; stored ones are appended to the table."""
    run = new_run_dir(spark, "reprocess")
    out = recovered_orders(spark, folder)
    landed_path = f"{run}/recovered"
    out.write.parquet(landed_path)
    landed = spark.read.parquet(landed_path)
    OrderTable(table or f"{run}/order_details").append(
        landed.filter(F.col("outcome") == "stored").select(
            F.col("stored_model").alias("model_number"),
            F.col("cost").cast("long"),
            "email",
            "shipping_address",
            "mobile_number",
        )
    )
    still_failing = landed.filter(F.col("outcome").isin(REJECTED, QUARANTINED)).withColumn(
        "message_id", F.col("failure_id")
    ).withColumn("error", F.lit(None).cast("string"))
    docs = failure_documents(still_failing.withColumn("payload", F.lit(None).cast("binary")))
    publish(dead_letter_documents(docs, F.col("body")), dead_letters or f"{run}/dead_letters")
    return landed.select("failure_id", "model_number", "cost", "email", "shipping_address", "mobile_number", "outcome")


# DuckDB statement of what dedup_dead_letters returns, over the tables as views.
DEDUP_DEAD_LETTERS_SQL = """
WITH f AS (
  SELECT publish_id, publish_time,
         coalesce(list_filter(attributes, lambda a: a.key = 'validation-failed-orders')[1].value, publish_id) AS group_id
  FROM failure_messages),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY publish_time, publish_id) AS rn,
             count(*) OVER (PARTITION BY group_id) AS copies FROM f)
SELECT group_id, publish_id, publish_time, copies FROM r WHERE rn = 1
"""
