"""Reading published failure documents back: JSON bodies and protobuf text of orders.

Bodies are parsed with Spark's VARIANT type, so a value that is present but
not a JSON string (a number, null, an object) is told apart from a string.
The failure time text carries milliseconds written with one to four digits
(``.0179`` is 179 ms) and a zone offset, and is converted to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.schema import FAILURE_ID_ATTRIBUTE, FAILURE_JSON_KEYS
from orderflow.sources.messages import first_attribute

FAILED_AT = r"\A(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\.(\d{1,4})(Z|[+-]\d{2}:\d{2})\z"


def _string_value(doc: Column, key: str) -> Column:
    value = F.try_variant_get(doc, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(doc, f"$.{key}", "string"))


def parse_failed_at(text: Column) -> Column:
    """Failure time text to a UTC timestamp; null if it does not match the format."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, FAILED_AT, i)

    zone = F.when(part(8) == "Z", F.lit("UTC")).otherwise(part(8))
    ts = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(16,6)"), zone,
    )
    # The digits count milliseconds and may exceed a second.
    return F.when(text.rlike(FAILED_AT), F.timestamp_millis(F.unix_millis(ts) + part(7).cast("int")))


def parse_failure_documents(df: DataFrame) -> DataFrame:
    """Add failure_id, parse_ok and the five typed fields of the JSON body."""
    doc = F.try_parse_json(F.col("body"))
    # The parser stops after the first value; as the only element of an array, the body must be one value.
    alone = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    is_whole = alone.isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull() & F.col("body").rlike(r"\}\s*\z")
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT") & is_whole, F.lit(False))
    fields = {col: F.when(F.col("parse_ok"), _string_value(doc, key)) for col, key in FAILURE_JSON_KEYS.items()}
    return (
        df.withColumn("failure_id", first_attribute(F.col("attributes"), FAILURE_ID_ATTRIBUTE))
        .withColumn("parse_ok", is_object)
        .withColumns(fields)
        .withColumnRenamed("failed_at", "failed_at_text")
        .withColumn("failed_at", parse_failed_at(F.col("failed_at_text")))
    )


# One token of a quoted protobuf text string: an octal byte, a simple escape or a plain character.
TEXT_TOKEN = r'\\[0-3][0-7]{2}|\\[nrt"\'\\]|[^\\"]'
# Possessive runs keep the regex engine's recursion proportional to escapes, not to text length.
QUOTED_CONTENT = r'\A(?:\\[0-3][0-7]{2}|\\[nrt"\'\\]|[^\\"]++)*+\z'
STRING_LINE = r'\A(modelNumber|email|shippingAddress|mobileNumber): "(.*)"\z'
COST_LINE = r"\Acost: (-?[0-9]+)\z"


def _token_hex(tok: Column) -> Column:
    return (
        F.when(tok.rlike(r"\A\\[0-3][0-7]{2}\z"), F.lpad(F.conv(F.substring(tok, 2, 3), 8, 16), 2, "0"))
        .when(tok == "\\n", F.lit("0A"))
        .when(tok == "\\r", F.lit("0D"))
        .when(tok == "\\t", F.lit("09"))
        .when(tok.startswith("\\"), F.hex(F.encode(F.substring(tok, 2, 1), "UTF-8")))
        .otherwise(F.hex(F.encode(tok, "UTF-8")))
    )


def unescape_bytes(content: Column) -> Column:
    """Bytes of a quoted protobuf text string, or null if it is not a valid escaped string."""
    tokens = F.regexp_extract_all(content, F.lit(TEXT_TOKEN), 0)
    raw = F.unhex(F.array_join(F.transform(tokens, _token_hex), ""))
    return F.when(content.rlike(QUOTED_CONTENT), raw)


def parse_order_text(text: Column) -> Column:
    """An order from protobuf text format as a struct of the five fields and ``ok``.

    Each line is ``name: value``; strings are double-quoted with escapes and
    octal bytes that must form UTF-8. Absent fields keep their defaults; the
    last occurrence of a field wins. Anything else makes ``ok`` false.
    """
    lines = F.filter(F.split(text, "\n"), lambda s: s != "")

    def entry(line: Column) -> Column:
        name = F.regexp_extract(line, STRING_LINE, 1)
        raw = unescape_bytes(F.regexp_extract(line, STRING_LINE, 2))
        is_string = line.rlike(STRING_LINE)
        valid_text = F.is_valid_utf8(raw.cast("string"))
        cost = F.regexp_extract(line, COST_LINE, 1).try_cast("int")
        return F.struct(
            F.when(is_string, name).when(line.rlike(COST_LINE), F.lit("cost")).alias("name"),
            F.when(is_string & raw.isNotNull() & valid_text, raw.cast("string")).alias("text"),
            cost.alias("cost"),
            (
                (is_string & raw.isNotNull() & F.coalesce(valid_text, F.lit(False)))
                | (line.rlike(COST_LINE) & cost.isNotNull())
            ).alias("ok"),
        )

    entries = F.transform(lines, entry)

    def last(name: str, field: str) -> Column:
        hits = F.filter(entries, lambda e: e["name"] == F.lit(name))
        return F.get(F.reverse(hits), 0)[field]

    return F.struct(
        F.coalesce(last("modelNumber", "text"), F.lit("")).alias("model_number"),
        F.coalesce(last("cost", "cost"), F.lit(0)).alias("cost"),
        F.coalesce(last("email", "text"), F.lit("")).alias("email"),
        F.coalesce(last("shippingAddress", "text"), F.lit("")).alias("shipping_address"),
        F.coalesce(last("mobileNumber", "text"), F.lit("")).alias("mobile_number"),
        (F.coalesce(F.forall(entries, lambda e: e["ok"]), F.lit(False)) & text.isNotNull()).alias("ok"),
    )
