"""Queries over typed order records from store batch exports (``order_records``).

Records may have null fields (null means absent) and repeated rows, and a
tracking id may be reused by a correction. Conforming gives absent fields
their protobuf defaults so the records go through the same rules, table
rows, CSV lines and failure documents as decoded messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.rules import canonical_model, order_rules, violations
from orderflow.functions.text import csv_line
from orderflow.operators.failures import failure_json, validation_failures as validation_failure_records
from orderflow.operators.orders import conform_orders as conform, conformed, to_table_rows as table_rows, with_payload
from orderflow.schema import ID_ATTRIBUTE, ORDER_FIELDS, QUARANTINED, REJECTED, STORED
from orderflow.session import new_run_dir
from orderflow.sources.messages import read_table

RECORD_COLUMNS = ("message_id", "event_time", *ORDER_FIELDS, "batch_name")


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_records")


def conform_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with absent fields given their defaults ('' for text, 0 for cost)."""
    return conform(records(spark, folder)).select(*RECORD_COLUMNS)


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every record, defaulted, with the names of the rules it breaks and whether it is valid."""
    df = conform(records(spark, folder)).withColumn("violations", violations())
    return df.select("message_id", *ORDER_FIELDS, "violations", (F.size("violations") == 0).alias("valid"))


def _valid_records(spark: SparkSession, folder: str) -> DataFrame:
    df = conform(records(spark, folder))
    return df.filter(F.size(violations()) == 0)


def to_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records whose model number converts, as rows of the SQL order table."""
    valid = _valid_records(spark, folder).withColumn("stored_model", canonical_model(F.col("model_number")))
    return table_rows(valid.filter(F.col("stored_model").isNotNull()))


def to_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every record, valid or not, as one raw comma-joined export line."""
    return conform(records(spark, folder)).select("message_id", csv_line().alias("line"))


def validation_failures(spark: SparkSession, folder: str, clock: Column | None = None) -> DataFrame:
    """One dead-letter failure record per record that breaks a rule."""
    df = conform(records(spark, folder))
    return validation_failure_records(df.filter(F.size(violations()) > 0), clock)


def failures_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """The failure records of rule-breaking records as published JSON documents."""
    return validation_failures(spark, folder).select("message_id", failure_json().alias("json"))


def encode_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as the canonical protobuf payload of its defaulted fields."""
    return with_payload(records(spark, folder)).select("message_id", "payload")


def replay_messages(df: DataFrame) -> DataFrame:
    """Queue messages for typed records: canonical payload and the id attribute."""
    attrs = F.array(F.struct(F.lit(ID_ATTRIBUTE).alias("key"), F.col("message_id").alias("value")))
    return with_payload(df).select(
        "message_id", "payload", attrs.alias("attributes"), "event_time"
    )


def replay_orders_as_messages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed records turned into queue messages, repeated rows kept so dedup by id removes them.

    The messages are also written to ``target`` (default: a fresh run folder),
    a folder the stream source can read, and returned as read back from it.
    """
    target = target or f"{new_run_dir(spark, 'replay')}/messages"
    replay_messages(records(spark, folder)).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def records_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per export batch: rows, distinct ids, repeated rows, rows with missing fields, rule failures.

    Three levels of aggregation (whole row, then id, then batch), each partial
    on the map side, instead of several distinct counts over raw rows.
    """
    df = records(spark, folder)
    has_null = F.greatest(*[F.col(c).isNull() for c in ORDER_FIELDS])
    invalid = F.size(violations(order_rules({c: conformed(c) for c in ORDER_FIELDS}))) > 0
    whole = df.groupBy(*RECORD_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
    ).select("batch_name", "message_id", "n", has_null.alias("has_null"), invalid.alias("invalid"))
    per_id = whole.groupBy("batch_name", "message_id").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("has_null"), F.col("n")).otherwise(0)).alias("with_nulls"),
        F.sum(F.when(F.col("invalid"), F.col("n")).otherwise(0)).alias("invalid"),
    )
    return per_id.groupBy("batch_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        (F.sum("n") - F.sum("distinct_rows")).cast("long").alias("repeated_rows"),
        F.sum("with_nulls").cast("long").alias("rows_with_nulls"),
        F.sum("invalid").cast("long").alias("invalid"),
    )


def record_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking ids whose records differ (corrections), with their distinct costs."""
    whole = records(spark, folder).groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        whole.groupBy("message_id")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.array_sort(F.collect_set("cost")).alias("costs"),
        )
        .filter(F.col("distinct_rows") >= 2)
    )


def kept_records(df: DataFrame) -> DataFrame:
    """One record per tracking id: earliest event time (nulls last), then the fields ascending, nulls first."""
    order = F.struct(
        F.col("event_time").isNull().alias("_no_time"),
        "event_time",
        *ORDER_FIELDS,
        "batch_name",
    )
    return df.groupBy("message_id").agg(F.min(order).alias("k")).select(
        "message_id", *[F.col(f"k.{c}").alias(c) for c in ("event_time", *ORDER_FIELDS, "batch_name")]
    )


def route_records(df: DataFrame) -> DataFrame:
    """Outcome of defaulted records: rejected, quarantined or stored, with the canonical model."""
    conformed = conform(df).withColumn("violations", violations())
    canonical = canonical_model(F.col("model_number"))
    outcome = (
        F.when(F.size("violations") > 0, F.lit(REJECTED))
        .when(canonical.isNull(), F.lit(QUARANTINED))
        .otherwise(F.lit(STORED))
    )
    return conformed.withColumn("outcome", outcome).withColumn(
        "stored_model", F.when(F.col("outcome") == STORED, canonical)
    )


def routed_records(spark: SparkSession, folder: str) -> DataFrame:
    return route_records(kept_records(records(spark, folder)))


# DuckDB statements of what some of these queries return, over the tables as views.
_CONFORMED_SQL = """
SELECT message_id, event_time,
       coalesce(model_number, '') AS model_number, coalesce(cost, 0) AS cost,
       coalesce(email, '') AS email, coalesce(shipping_address, '') AS shipping_address,
       coalesce(mobile_number, '') AS mobile_number, batch_name
FROM order_records
"""

CONFORM_ORDERS_SQL = _CONFORMED_SQL

# UTF-16 length: code points plus one more for each code point outside the Basic Multilingual Plane.
_UTF16 = "(length(mobile_number) + length(regexp_replace(mobile_number, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"

_VIOLATIONS_SQL = """list_filter([
         CASE WHEN model_number = '' THEN 'model_number_present' END,
         CASE WHEN shipping_address = '' THEN 'shipping_address_present' END,
         CASE WHEN email = '' THEN 'email_present' END,
         CASE WHEN NOT (cost > 0 AND cost < 8000) THEN 'cost_in_range' END,
         CASE WHEN {utf16} <> 10 THEN 'mobile_number_length' END], lambda x: x IS NOT NULL)""".format(utf16=_UTF16)

VALIDATE_ORDERS_SQL = f"""
WITH c AS ({_CONFORMED_SQL})
SELECT message_id, model_number, cost, email, shipping_address, mobile_number,
       {_VIOLATIONS_SQL} AS violations,
       len({_VIOLATIONS_SQL}) = 0 AS valid
FROM c
"""

TO_TABLE_ROWS_SQL = f"""
WITH v AS ({VALIDATE_ORDERS_SQL})
SELECT CAST(TRY_CAST(model_number AS INTEGER) AS VARCHAR) AS model_number, CAST(cost AS BIGINT) AS cost,
       email, shipping_address, mobile_number
FROM v
WHERE valid AND regexp_full_match(model_number, '[+-]?[0-9]+') AND TRY_CAST(model_number AS INTEGER) IS NOT NULL
"""

TO_CSV_LINES_SQL = f"""
WITH c AS ({_CONFORMED_SQL})
SELECT message_id, concat_ws(',', model_number, shipping_address, CAST(cost AS VARCHAR), email, mobile_number) AS line
FROM c
"""

RECORD_ID_CONFLICTS_SQL = """
WITH w AS (SELECT message_id, event_time, model_number, cost, email, shipping_address, mobile_number, batch_name,
                  count(*) AS n
           FROM order_records GROUP BY ALL)
SELECT message_id, sum(n) AS rows, count(*) AS distinct_rows,
       list_sort(list_distinct(list(cost) FILTER (WHERE cost IS NOT NULL))) AS costs
FROM w GROUP BY message_id HAVING count(*) >= 2
"""

RECORDS_BATCH_REPORT_SQL = f"""
WITH w AS (SELECT message_id, event_time, model_number, cost, email, shipping_address, mobile_number, batch_name,
                  count(*) AS n
           FROM order_records GROUP BY ALL),
c AS (SELECT w.*,
             (model_number IS NULL OR cost IS NULL OR email IS NULL OR shipping_address IS NULL
              OR mobile_number IS NULL) AS has_null,
             coalesce(model_number, '') AS m, coalesce(cost, 0) AS c0, coalesce(email, '') AS e,
             coalesce(shipping_address, '') AS s, coalesce(mobile_number, '') AS mob
      FROM w)
SELECT batch_name, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT message_id) AS distinct_ids,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN has_null THEN n ELSE 0 END) AS BIGINT) AS rows_with_nulls,
       CAST(sum(CASE WHEN m = '' OR s = '' OR e = '' OR NOT (c0 > 0 AND c0 < 8000)
                       OR (length(mob) + length(regexp_replace(mob, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))) <> 10
                     THEN n ELSE 0 END) AS BIGINT) AS invalid
FROM c GROUP BY batch_name
"""
