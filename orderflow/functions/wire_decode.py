"""Protobuf wire-format decoding of ``Order`` payloads, run inside Spark tasks.

This module depends on the standard library and pandas only, and is shipped
to Python workers by value, so executors need not have the package installed.

Decoding follows proto3: fields may come in any order and the last occurrence
wins; unknown fields and known fields with an unexpected wire type are skipped
by their wire type (a group up to its matching end-group); absent fields keep
their defaults. A payload is undecodable when it is truncated, uses field
number 0 or wire type 6 or 7, closes a group it did not open, has a varint
longer than 10 bytes, or carries a string field that is not valid UTF-8.
"""

from __future__ import annotations

import pandas as pd

STRING_TAGS = {1: 0, 3: 2, 4: 3, 5: 4}  # field number -> position in the result
_MASK64 = (1 << 64) - 1


class WireError(ValueError):
    pass


def _varint(buf: bytes, i: int, n: int) -> tuple[int, int]:
    result = 0
    shift = 0
    for _ in range(10):
        if i >= n:
            raise WireError("truncated varint")
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result & _MASK64, i
        shift += 7
    raise WireError("varint longer than 10 bytes")


def decode_order(buf: bytes) -> tuple:
    """Decode one payload to (model_number, cost, email, shipping_address, mobile_number)."""
    fields = ["", 0, "", "", ""]
    n = len(buf)
    i = 0
    groups: list[int] = []  # field numbers of open groups; their content is skipped
    while i < n:
        tag, i = _varint(buf, i, n)
        number, wire = tag >> 3, tag & 7
        if number == 0:
            raise WireError("invalid field number 0")
        if wire == 0:
            value, i = _varint(buf, i, n)
            if number == 2 and not groups:
                low = value & 0xFFFFFFFF
                fields[1] = low - (1 << 32) if low >= 1 << 31 else low
        elif wire == 2:
            length, i = _varint(buf, i, n)
            if length > n - i:
                raise WireError("truncated length-delimited field")
            if number in STRING_TAGS and not groups:
                try:
                    fields[STRING_TAGS[number]] = buf[i : i + length].decode("utf-8")
                except UnicodeDecodeError as exc:
                    raise WireError(f"invalid UTF-8 in field {number}: {exc.reason}") from None
            i += length
        elif wire == 1:
            if n - i < 8:
                raise WireError("truncated fixed64 field")
            i += 8
        elif wire == 5:
            if n - i < 4:
                raise WireError("truncated fixed32 field")
            i += 4
        elif wire == 3:
            groups.append(number)
        elif wire == 4:
            if not groups or groups[-1] != number:
                raise WireError(f"unmatched end-group for field {number}")
            groups.pop()
        else:
            raise WireError(f"invalid wire type {wire} for field {number}")
    if groups:
        raise WireError("truncated group")
    return tuple(fields)


def decode_payloads(payloads: pd.Series) -> pd.DataFrame:
    """Decode a batch of payloads; an undecodable one gives null fields and an error text."""
    out: list[list] = [[], [], [], [], [], []]
    for p in payloads:
        if p is None:
            row, error = (None,) * 5, None
        else:
            try:
                row, error = decode_order(bytes(p)), None
            except WireError as exc:
                row, error = (None,) * 5, str(exc)
        for k in range(5):
            out[k].append(row[k])
        out[5].append(error)
    return pd.DataFrame(
        {
            "model_number": pd.array(out[0], dtype=object),
            "cost": pd.array(out[1], dtype="Int32"),
            "email": pd.array(out[2], dtype=object),
            "shipping_address": pd.array(out[3], dtype=object),
            "mobile_number": pd.array(out[4], dtype=object),
            "error": pd.array(out[5], dtype=object),
        }
    )
