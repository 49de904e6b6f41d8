"""The business rules of an order and the model-number conversion.

Rules are named boolean columns, so callers can add or replace rules with a
plain ``dict``. Every rule is evaluated (no short circuit), so that a rejected
order names all the rules it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as a JVM string counts it (emoji count 2)."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def order_rules(fields: dict[str, Column] | None = None) -> dict[str, Column]:
    """The five rules an order must pass to be stored, in reporting order.

    ``fields`` maps field names to the columns to check (default: the
    columns of the same name). A null field breaks its rule, as does a
    defaulted one.
    """
    f = {c: F.col(c) for c in ("model_number", "cost", "email", "shipping_address", "mobile_number")}
    f.update(fields or {})
    return {
        "model_number_present": f["model_number"] != F.lit(""),
        "shipping_address_present": f["shipping_address"] != F.lit(""),
        "email_present": f["email"] != F.lit(""),
        "cost_in_range": (f["cost"] > F.lit(0)) & (f["cost"] < F.lit(8000)),
        "mobile_number_length": utf16_length(f["mobile_number"]) == F.lit(10),
    }


# Rule names in reporting order.
RULE_NAMES = ("model_number_present", "shipping_address_present", "email_present", "cost_in_range", "mobile_number_length")


def violations(rules: dict[str, Column] | None = None) -> Column:
    """Array of the names of broken rules, in rule order; empty when none break."""
    rules = rules or order_rules()
    return F.array_compact(
        F.array(*[F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items()])
    )


# An optional sign followed by ASCII digits only; \A and \z so a trailing newline never matches.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def canonical_model(model: Column) -> Column:
    """Canonical decimal text of a model number that is a signed 32-bit integer, else null.

    ``007`` becomes ``7``, ``+12`` becomes ``12`` and ``-0`` becomes ``0``.
    Spaces, non-ASCII digits, decimals and out-of-range values give null.
    """
    return F.when(model.rlike(INTEGER_TEXT), model.try_cast("int").cast("string"))
