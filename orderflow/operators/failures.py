"""Dead-letter records for rejected, undecodable and quarantined orders, and their JSON form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.text import failure_id, lower_hex, proto_text
from orderflow.functions.times import format_failure_time
from orderflow.schema import FAILURE_JSON_KEYS, QUARANTINED, REJECTED, STAGE_OF_OUTCOME, UNDECODABLE, VALIDATION_FAILED

FAILURE_COLUMNS = ("message_id", "failed_class", "description", "precursor_data", "stack_trace", "failed_at")


def _order_text() -> Column:
    return proto_text(*[F.col(c) for c in ("model_number", "cost", "email", "shipping_address", "mobile_number")])


def validation_failures(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """One failure record per order that breaks a rule (however many rules it breaks)."""
    clock = clock if clock is not None else F.current_timestamp()
    return df.select(
        "message_id",
        F.lit("validate").alias("failed_class"),
        F.lit(VALIDATION_FAILED).alias("description"),
        _order_text().alias("precursor_data"),
        F.lit(None).cast("string").alias("stack_trace"),
        format_failure_time(clock).alias("failed_at"),
    )


def error_failures(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Failure records of undecodable payloads (payload hex) and unconvertible model numbers (order text)."""
    clock = clock if clock is not None else F.current_timestamp()
    decode = F.col("outcome") == UNDECODABLE
    model = F.col("model_number")
    return df.select(
        "message_id",
        F.when(decode, F.lit("decode")).otherwise(F.lit("convert")).alias("failed_class"),
        F.when(decode, F.concat(F.lit("Payload is not a valid Order: "), F.col("error")))
        .otherwise(F.concat(F.lit('Model number is not a 32-bit integer: "'), model, F.lit('"')))
        .alias("description"),
        F.when(decode, lower_hex(F.col("payload"))).otherwise(_order_text()).alias("precursor_data"),
        F.when(decode, F.concat(F.lit("WireError: "), F.col("error"), F.lit("\n\tat decode_order")))
        .otherwise(F.concat(F.lit('NumberFormatException: For input string: "'), model, F.lit('"\n\tat to_table_rows')))
        .alias("stack_trace"),
        format_failure_time(clock).alias("failed_at"),
    )


def failure_records(routed: DataFrame, clock: Column | None = None) -> DataFrame:
    """Failure records of every routed message that is not stored."""
    rejected = validation_failures(routed.filter(F.col("outcome") == REJECTED), clock)
    errors = error_failures(routed.filter(F.col("outcome").isin(UNDECODABLE, QUARANTINED)), clock)
    return rejected.unionByName(errors)


def failure_json() -> Column:
    """The failure document as JSON, with every key present and a null stack trace kept as null."""
    doc = F.struct(*[F.col(c).alias(k) for c, k in FAILURE_JSON_KEYS.items()])
    return F.to_json(doc, {"ignoreNullFields": "false"})


def with_failure_id(df: DataFrame) -> DataFrame:
    return df.withColumn("failure_id", failure_id(F.col("failed_class"), F.col("message_id")))


__all__ = ["validation_failures", "error_failures", "failure_records", "failure_json", "with_failure_id", "STAGE_OF_OUTCOME"]
