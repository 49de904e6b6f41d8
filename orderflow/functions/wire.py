"""Protobuf payloads of ``Order`` as Spark columns.

Encoding is pure Spark SQL: every field is rendered as hex (tag, varint
length or value, UTF-8 bytes) and the concatenation is turned into bytes, so
it runs in the JVM. Decoding needs a loop over the bytes of each payload and
runs as an Arrow-batched pandas UDF; see :mod:`orderflow.functions.wire_decode`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions import wire_decode

DECODED_TYPE = (
    "struct<model_number:string,cost:int,email:string,shipping_address:string,"
    "mobile_number:string,error:string>"
)

_decoder = []


def decode_payload(payload: Column) -> Column:
    """Decode protobuf payloads into the five order fields and an error text (Arrow-batched UDF)."""
    if not _decoder:
        _decoder.append(F.pandas_udf(wire_decode.decode_payloads, returnType=DECODED_TYPE))
    return _decoder[0](payload)


def varint_hex(v: Column) -> Column:
    """Upper-case hex of the base-128 varint of a long read as unsigned 64 bits."""
    pieces = []
    for i in range(10):
        rest = F.shiftrightunsigned(v, 7 * i)
        # the JVM masks shift distances to 6 bits, so the 10th byte must not test a 70-bit shift
        more = F.lit(False) if i == 9 else F.shiftrightunsigned(v, 7 * (i + 1)) != 0
        byte = rest.bitwiseAND(0x7F).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        piece = F.lpad(F.hex(byte), 2, "0")
        pieces.append(piece if i == 0 else F.when(rest != 0, piece).otherwise(F.lit("")))
    return F.concat(*pieces)


def _tag_hex(number: int, wire: int) -> Column:
    return F.lit(f"{(number << 3) | wire:02X}")


def _string_field(number: int, s: Column) -> Column:
    raw = F.encode(s, "UTF-8")
    return F.when(
        s != "", F.concat(_tag_hex(number, 2), varint_hex(F.octet_length(raw).cast("long")), F.hex(raw))
    )


def encode_order(
    model_number: Column, cost: Column, email: Column, shipping_address: Column, mobile_number: Column
) -> Column:
    """Canonical proto3 bytes: fields in tag order, defaults omitted, cost as a sign-extended varint."""
    parts = [
        _string_field(1, model_number),
        F.when(cost != 0, F.concat(_tag_hex(2, 0), varint_hex(cost.cast("long")))),
        _string_field(3, email),
        _string_field(4, shipping_address),
        _string_field(5, mobile_number),
    ]
    return F.unhex(F.concat_ws("", *parts))
