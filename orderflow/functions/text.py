"""Text renderings of an order: CSV line, protobuf text format, hashes and shards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.schema import CSV_FIELDS, PROTO_FIELD_NAMES

PRINTABLE_ASCII = r"\A[ -~]*\z"


def lower_hex(b: Column) -> Column:
    return F.lower(F.hex(b))


def _escape_byte(h: Column) -> Column:
    """Protobuf text escape of one UTF-8 byte given as two upper-case hex digits."""
    code = F.conv(h, 16, 10).cast("int")
    return (
        F.when(h == "0A", F.lit("\\n"))
        .when(h == "0D", F.lit("\\r"))
        .when(h == "09", F.lit("\\t"))
        .when(h == "22", F.lit('\\"'))
        .when(h == "27", F.lit("\\'"))
        .when(h == "5C", F.lit("\\\\"))
        .when((code >= 32) & (code <= 126), F.unhex(h).cast("string"))
        .otherwise(F.concat(F.lit("\\"), F.lpad(F.conv(h, 16, 8), 3, "0")))
    )


def proto_escape(s: Column) -> Column:
    """Escape a string the way the protobuf text format prints it inside quotes.

    Printable ASCII only needs backslashes before quote, apostrophe and
    backslash, done with regular expressions. Anything else is rewritten byte
    by byte: control characters become \\n, \\r, \\t or three-digit octal, and
    every non-ASCII UTF-8 byte becomes three-digit octal.
    """
    simple = F.regexp_replace(F.regexp_replace(F.regexp_replace(s, r"\\", r"\\\\"), '"', r'\\"'), "'", r"\\'")
    per_byte = F.array_join(
        F.transform(F.regexp_extract_all(F.hex(F.encode(s, "UTF-8")), F.lit(".."), 0), _escape_byte), ""
    )
    return F.when(s.rlike(PRINTABLE_ASCII), simple).otherwise(per_byte)


def proto_text(
    model_number: Column, cost: Column, email: Column, shipping_address: Column, mobile_number: Column
) -> Column:
    """An order in protobuf text format: one ``name: value`` line per non-default field, in tag order."""
    values = dict(
        model_number=model_number,
        cost=cost,
        email=email,
        shipping_address=shipping_address,
        mobile_number=mobile_number,
    )
    lines = []
    for name, value in values.items():
        label = PROTO_FIELD_NAMES[name]
        if name == "cost":
            lines.append(F.when(value != 0, F.concat(F.lit(f"{label}: "), value.cast("string"), F.lit("\n"))))
        else:
            lines.append(F.when(value != "", F.concat(F.lit(f'{label}: "'), proto_escape(value), F.lit('"\n'))))
    return F.concat_ws("", *lines)


def csv_line(prefix: str = "") -> Column:
    """The raw export line: the five fields joined by commas, nothing quoted or trimmed."""
    return F.concat_ws(",", *[F.col(prefix + c).cast("string") for c in CSV_FIELDS])


def hash_bucket(key: Column) -> Column:
    """First 8 hex digits of the lower-case MD5 of the UTF-8 key, as an unsigned integer."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def shard_of(message_id: Column, shards: int = 5) -> Column:
    """Stable export shard of a message, the same on every replay."""
    return F.pmod(hash_bucket(message_id), F.lit(shards)).cast("int")


def failure_id(stage: Column, message_id: Column) -> Column:
    """Id attribute of a failure document, so that consumers can drop republished copies."""
    return F.sha2(F.concat(stage, F.lit("|"), message_id), 256)


CSV_UNSAFE = "[,\"\r\n]"
