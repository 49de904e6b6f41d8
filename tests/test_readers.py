"""Reading exported CSV lines and published dead letters back, on made-up rows."""

import csv
import datetime as dt
import random

from pyspark.sql import functions as F

from orderflow.functions.text import proto_text
from orderflow.sources.csv_exports import parse_export_lines
from orderflow.sources.dead_letters import parse_failure_documents, parse_order_text

HEADER = "Product ID,Shipping Address,Cost,Email,Mobile Number"


def test_parse_export_lines(spark):
    # made-up export lines for the test
    lines = [
        ("f1", 1, HEADER + "\r"),
        ("f1", 2, "12,1 Main St,100,a@x,5550000001"),
        ("f1", 3, ""),
        ("f1", 4, '13,"2 Main St, Flat 2",7,"b@x",5550000002'),
        ("f1", 5, '14,"3 ""Old"" Mill'),
        ("f1", 6, 'Row",8,c@x,5550000003'),
        ("f1", 7, "15,4 Main St, Flat 3,9,d@x,5550000004"),
        ("f1", 8, "16,5 Main St,notanumber,e@x,5550000005"),
        ("f1", 9, '17,"never closed,1,f@x,1'),
        ("f1", 10, "18,6 Main St,1,g@x,1"),
        ("f2", 1, "19,7 Main St,2147483648,h@x,1"),
        ("f2", 2, "20,8 Main St,-5,i@x,1"),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    got = {(r["file_path"], r["line_no"]): r for r in parse_export_lines(df).collect()}
    status = {k: v["status"] for k, v in got.items()}
    assert status == {
        ("f1", 1): "header", ("f1", 2): "record", ("f1", 3): "blank", ("f1", 4): "record",
        ("f1", 5): "record", ("f1", 7): "malformed", ("f1", 8): "malformed", ("f1", 9): "malformed",
        ("f2", 1): "malformed", ("f2", 2): "record",
    }
    assert got[("f1", 4)]["shipping_address"] == "2 Main St, Flat 2"
    assert got[("f1", 5)]["shipping_address"] == '3 "Old" Mill\nRow'
    assert got[("f2", 2)]["cost"] == -5


def test_record_starts_match_a_sequential_reader(spark):
    # made-up lines of few characters, so that quotes open, close and stand astray in every way
    rng = random.Random(5)
    files = {f"f{i:03d}": ["".join(rng.choices('",a', [3, 2, 2], k=rng.randrange(7))) for _ in range(rng.randrange(1, 25))] for i in range(300)}
    expected = set()
    for name, lines in files.items():
        reader, start = csv.reader(line + "\n" for line in lines), 1
        for _ in reader:
            expected.add((name, start, reader.line_num - start + 1))
            start = reader.line_num + 1
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows + rows[:50], "file_path string, line_no int, line string")
    for block_lines in (1, 4, 1000):
        got = {(r["file_path"], r["line_no"], r["lines"]) for r in parse_export_lines(df, block_lines).collect()}
        assert got == expected, block_lines


def test_a_stray_quote_spoils_one_line(spark):
    # made-up lines, the second with an inch mark inside a field
    lines = ["1,a,1,x@a,5", '2,a 5" pipe,1,x@a,5', "3,a,1,x@a,5", "4,a,1,x@a,5"]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "file_path string, line_no int, line string")
    got = {r["line_no"]: r["status"] for r in parse_export_lines(df).collect()}
    assert got == {1: "record", 2: "malformed", 3: "record", 4: "record"}


def test_parse_failure_documents(spark):
    # made-up dead-letter bodies for the test
    bodies = [
        ("p1", '{"failedClass": "validate", "description": "Business Validation Failed", '
               '"precursorDataString": "cost: 5\\n", "stackTrace": null, "timestamp": "2026-03-04T10:11:12.0179+01:00"}'),
        ("p2", "{}"),
        ("p3", "null"),
        ("p4", '{"failedClass": 7, "timestamp": "2026-03-04T10:11:12.5Z"}'),
        ("p5", '{"failedClass": "x"'),
        ("p6", ""),
    ]
    df = spark.createDataFrame(
        [(p, b, [("validation-failed-orders", f"id-{p}")], dt.datetime(2026, 3, 4)) for p, b in bodies],
        "publish_id string, body string, attributes array<struct<key:string,value:string>>, publish_time timestamp",
    )
    got = {r["publish_id"]: r for r in parse_failure_documents(df).collect()}
    assert [got[p]["parse_ok"] for p in ("p1", "p2", "p3", "p4", "p5", "p6")] == [True, True, False, True, False, False]
    assert got["p1"]["failed_class"] == "validate" and got["p1"]["stack_trace"] is None
    assert got["p1"]["failed_at"] == dt.datetime(2026, 3, 4, 9, 11, 12, 179000)
    assert got["p4"]["failed_class"] is None
    assert got["p4"]["failed_at"] == dt.datetime(2026, 3, 4, 10, 11, 12, 5000)
    assert got["p1"]["failure_id"] == "id-p1"


def test_order_text_round_trip(spark):
    rows = [("1234", 100, "a@example.com", 'ä"\'\n\\x', "12345678😀"), ("", 0, "", "", ""), ("-7", -3, "", "\t", "")]
    df = spark.createDataFrame(rows, "model_number string, cost int, email string, shipping_address string, mobile_number string")
    text = proto_text(*[F.col(c) for c in df.columns])
    parsed = df.select(parse_order_text(text).alias("o")).select("o.*").collect()
    for row, got in zip(rows, parsed):
        assert got["ok"] is True
        assert (got["model_number"], got["cost"], got["email"], got["shipping_address"], got["mobile_number"]) == row
    bad = spark.createDataFrame([('modelNumber: "\\377"\n',), ("colour: 1\n",), ('email: "x\n',)], "t string")
    assert [r["ok"] for r in bad.select(parse_order_text(F.col("t")).alias("o")).select("o.ok").collect()] == [False] * 3
