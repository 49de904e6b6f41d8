"""Order-level operators: conform, decode, validate, route and project.

These are plain ``DataFrame -> DataFrame`` functions. None of them shuffles;
only decoding leaves the JVM (an Arrow-batched pandas UDF).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.rules import canonical_model, order_rules, violations
from orderflow.functions.text import csv_line
from orderflow.functions.wire import decode_payload, encode_order
from orderflow.schema import ORDER_FIELDS, QUARANTINED, REJECTED, STORED, STRING_FIELDS, UNDECODABLE


def conformed(name: str) -> Column:
    """A field with its protobuf default in place of null."""
    return F.coalesce(F.col(name), F.lit(0 if name == "cost" else ""))


def conform_orders(df: DataFrame) -> DataFrame:
    """Give absent (null) order fields their defaults: '' for text, 0 for cost."""
    return df.withColumns({c: conformed(c) for c in ORDER_FIELDS})


def decode_orders(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the five decoded order fields and ``error`` (non-null when undecodable)."""
    decoded = df.withColumn("_decoded", decode_payload(F.col(payload)))
    return decoded.withColumns({c: F.col(f"_decoded.{c}") for c in (*ORDER_FIELDS, "error")}).drop("_decoded")


def validate_orders(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Add ``violations`` (broken rule names, in rule order) and ``valid``."""
    return df.withColumn("violations", violations(rules)).withColumn("valid", F.size("violations") == 0)


def route_orders(decoded: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Add ``outcome``, ``violations`` and ``stored_model`` to decoded orders.

    undecodable: the payload did not decode; rejected: a rule is broken;
    quarantined: the rules pass but the model number is not a 32-bit integer;
    stored: everything passes, and ``stored_model`` is the canonical integer text.
    """
    canonical = canonical_model(F.col("model_number"))
    v = F.when(F.col("error").isNull(), violations(rules))
    outcome = (
        F.when(F.col("error").isNotNull(), F.lit(UNDECODABLE))
        .when(F.size(F.col("violations")) > 0, F.lit(REJECTED))
        .when(canonical.isNull(), F.lit(QUARANTINED))
        .otherwise(F.lit(STORED))
    )
    return (
        decoded.withColumn("violations", v)
        .withColumn("outcome", outcome)
        .withColumn("stored_model", F.when(F.col("outcome") == STORED, canonical))
    )


def to_table_rows(df: DataFrame, model: str = "stored_model") -> DataFrame:
    """Rows of the SQL order table: canonical model number text and cost widened to bigint."""
    return df.select(
        F.col(model).alias("model_number"),
        F.col("cost").cast("long").alias("cost"),
        "email",
        "shipping_address",
        "mobile_number",
    )


def with_csv_line(df: DataFrame) -> DataFrame:
    return df.withColumn("line", csv_line())


def with_payload(df: DataFrame) -> DataFrame:
    """Add ``payload``, the canonical encoding of the (conformed) order fields."""
    return df.withColumn("payload", encode_order(*[conformed(c) for c in ORDER_FIELDS]))


def any_null_field() -> Column:
    return F.greatest(*[F.col(c).isNull() for c in ORDER_FIELDS])


__all__ = [
    "conform_orders",
    "decode_orders",
    "validate_orders",
    "route_orders",
    "to_table_rows",
    "with_csv_line",
    "with_payload",
    "STRING_FIELDS",
]
