"""Protobuf wire format: fixed vectors, canonical encoding and an independent decoder."""

import random

import pytest
from pyspark.sql import functions as F

from orderflow.functions.wire_decode import WireError, decode_order
from orderflow.operators.orders import with_payload

# a made-up order for the test and its canonical encoding
BASE = ("1234", 100, "a@example.com", "1 Main St", "5550000001")
BASE_HEX = "0a043132333410641a0d61406578616d706c652e636f6d220931204d61696e2053742a0a35353530303030303031"


@pytest.mark.parametrize(
    "hexstr, expected",
    [
        (BASE_HEX, BASE),
        ("", ("", 0, "", "", "")),
        ("10ffffffffffffffffff01", ("", -1, "", "", "")),
        ("0a01310a0132", ("2", 0, "", "", "")),
        ("0a01313007", ("1", 0, "", "", "")),
        ("0801", ("", 0, "", "", "")),
        ("2205c3a422270a", ("", 0, "", "ä\"'\n", "")),
        ("130a0131140a0132", ("2", 0, "", "", "")),
    ],
)
def test_decode_vectors(hexstr, expected):
    assert decode_order(bytes.fromhex(hexstr)) == expected


@pytest.mark.parametrize("hexstr", ["0a0531", "0a01ff", "00", "0e00", "0f00", "14", "13", "10ffffffffffffffffffff01", "0a"])
def test_decode_errors(hexstr):
    with pytest.raises(WireError):
        decode_order(bytes.fromhex(hexstr))


def test_high_cost_keeps_low_32_bits():
    # cost 2^32 + 5 written as a varint decodes to 5
    value = (1 << 32) + 5
    out = bytearray([0x10])
    while True:
        b = value & 0x7F
        value >>= 7
        out.append(b | (0x80 if value else 0))
        if not value:
            break
    assert decode_order(bytes(out))[1] == 5


def test_encode_is_canonical_and_round_trips(spark):
    rng = random.Random(3)
    alphabet = ["a", "Z", "0", " ", ",", '"', "\n", "ä", "😀", "\\"]
    rows = [BASE, ("", 0, "", "", ""), ("007", -1, "", " ", "12345678😀")]

    def text():
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))

    for _ in range(200):
        rows.append((text(), rng.choice([0, 1, -1, 7999, 8000, 2**31 - 1, -(2**31), rng.randint(-500, 9000)]), text(), text(), text()))
    rows.append(("x" * 300, 5, "y" * 20000, "", ""))
    df = spark.createDataFrame(rows, "model_number string, cost int, email string, shipping_address string, mobile_number string")
    got = [(r["payload"], tuple(r[c] for c in df.columns)) for r in with_payload(df).collect()]
    assert bytes(got[0][0]).hex() == BASE_HEX
    assert bytes(got[1][0]) == b""
    for payload, fields in got:
        assert decode_order(bytes(payload)) == fields


def _protobuf_order_class():
    pytest.importorskip("google.protobuf")
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="order_test.proto", package="t", syntax="proto3")
    msg = fdp.message_type.add(name="Order")
    types = {1: 9, 2: 5, 3: 9, 4: 9, 5: 9}  # string / int32
    names = {1: "modelNumber", 2: "cost", 3: "email", 4: "shippingAddress", 5: "mobileNumber"}
    for number, name in names.items():
        msg.field.add(name=name, number=number, type=types[number], label=1)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("t.Order"))


def test_decoder_agrees_with_protobuf_package(spark, sf001):
    order_cls = _protobuf_order_class()
    payloads = [r["payload"] for r in spark.read.parquet(f"{sf001}/order_messages.parquet").select("payload").collect()]
    checked = 0
    for p in payloads:
        if p is None:
            continue
        p = bytes(p)
        try:
            msg = order_cls.FromString(p)
            expected = (msg.modelNumber, msg.cost, msg.email, msg.shippingAddress, msg.mobileNumber)
        except Exception:
            expected = None
        try:
            got = decode_order(p)
        except WireError:
            got = None
        assert got == expected, p.hex()
        checked += 1
    assert checked > 1000
