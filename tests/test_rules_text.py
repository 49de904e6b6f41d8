"""Business rules, model conversion and text renderings on made-up boundary rows."""

from pyspark.sql import functions as F

from orderflow.functions.rules import canonical_model, violations
from orderflow.functions.text import csv_line, proto_text
from orderflow.operators.orders import conform_orders

SCHEMA = "model_number string, cost int, email string, shipping_address string, mobile_number string"
# a made-up order for the test; boundary rows change one field of it
BASE = ("1234", 100, "a@example.com", "1 Main St", "5550000001")


def _with(**kw):
    row = dict(zip(["model_number", "cost", "email", "shipping_address", "mobile_number"], BASE))
    row.update(kw)
    return tuple(row.values())


def test_rule_boundaries(spark):
    cases = [
        (_with(cost=1), []), (_with(cost=7999), []), (_with(cost=-1), ["cost_in_range"]),
        (_with(cost=0), ["cost_in_range"]), (_with(cost=8000), ["cost_in_range"]),
        (_with(model_number=""), ["model_number_present"]), (_with(email=None), ["email_present"]),
        (_with(shipping_address=" "), []), (_with(email="x"), []), (_with(mobile_number="abcdefghij"), []),
        (_with(mobile_number="123456789"), ["mobile_number_length"]),
        (_with(mobile_number="12345678901"), ["mobile_number_length"]),
        (_with(mobile_number="12345678😀"), []),
        (("", 0, "", "", ""), ["model_number_present", "shipping_address_present", "email_present",
                               "cost_in_range", "mobile_number_length"]),
    ]
    df = spark.createDataFrame([c[0] for c in cases], SCHEMA)
    got = [r["v"] for r in df.select(violations().alias("v")).collect()]
    assert got == [c[1] for c in cases]


def test_canonical_model(spark):
    texts = ["007", "+12", "-0", "12", " 12", "12\n", "12.0", "2147483648", "-2147483648", "SKU-1", "١٢", ""]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = [r["c"] for r in df.select(canonical_model(F.col("m")).alias("c")).collect()]
    assert got == ["7", "12", "0", "12", None, None, None, None, "-2147483648", None, None, None]


def test_proto_text_and_csv_line(spark):
    rows = [BASE, ("", 0, "", 'ä"\'\n\\', ""), ("", 0, "", "", "")]
    df = conform_orders(spark.createDataFrame(rows, SCHEMA))
    got = df.select(
        proto_text(*[F.col(c) for c in ["model_number", "cost", "email", "shipping_address", "mobile_number"]]).alias("t"),
        csv_line().alias("line"),
    ).collect()
    assert got[0]["t"] == (
        'modelNumber: "1234"\ncost: 100\nemail: "a@example.com"\nshippingAddress: "1 Main St"\n'
        'mobileNumber: "5550000001"\n'
    )
    assert got[1]["t"] == 'shippingAddress: "\\303\\244\\"\\\'\\n\\\\"\n'
    assert got[2]["t"] == ""
    assert got[0]["line"] == "1234,1 Main St,100,a@example.com,5550000001"
    assert got[2]["line"] == ",,0,,"
