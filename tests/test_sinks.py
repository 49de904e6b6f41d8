"""Sinks written and read back: JDBC table append and the windowed CSV files."""

import datetime as dt
import glob
import os
import tempfile
import uuid

from orderflow.schema import CSV_HEADER
from orderflow.sinks import OrderTable, write_windowed_csv

TABLE_SCHEMA = "model_number string, cost bigint, email string, shipping_address string, mobile_number string"
# Derby maps strings to CLOB, which it cannot compare; give the columns VARCHAR types
COLUMN_TYPES = ("model_number VARCHAR(64), email VARCHAR(256), shipping_address VARCHAR(1024), "
                "mobile_number VARCHAR(64)")


def test_jdbc_append_keeps_existing_rows_and_duplicates(spark):
    # made-up orders for the test, written to an in-process in-memory Derby database
    url = f"jdbc:derby:memory:orders{uuid.uuid4().hex[:8]};create=true"
    table = OrderTable(url, '"OrderDetails"', {"driver": "org.apache.derby.jdbc.EmbeddedDriver",
                                               "createTableColumnTypes": COLUMN_TYPES})
    first = spark.createDataFrame([("7", 100, "a@x", "1 Main St", "5550000001")], TABLE_SCHEMA)
    table.append(first)
    table.append(first.unionByName(spark.createDataFrame([("12", 5, "b@x", "2, Main", "5550000002")], TABLE_SCHEMA)))
    rows = sorted(tuple(r) for r in table.read(spark).collect())
    assert rows == [("12", 5, "b@x", "2, Main", "5550000002"), ("7", 100, "a@x", "1 Main St", "5550000001"),
                    ("7", 100, "a@x", "1 Main St", "5550000001")]


def test_windowed_csv_files(spark):
    # made-up exported rows for the test
    w0 = dt.datetime(2026, 3, 1, 0, 1, tzinfo=dt.timezone.utc)
    rows = [
        (w0, 0, 0, "1", "1 Main St", 10, "a@x", "5550000001"),
        (w0, 0, 0, "2", "2 Main St, Flat 2", 20, "b@x", "5550000002"),
        (w0, 0, 1, "3", '3 "Old" Mill', -1, "", "5550000003"),
        (w0, 3, 0, "4", "line\nbreak", 0, "d@x", " 555"),
    ]
    df = spark.createDataFrame(rows, "window_start timestamp, shard int, pane int, model_number string, "
                                     "shipping_address string, cost int, email string, mobile_number string")
    out = tempfile.mkdtemp(prefix="run-")
    write_windowed_csv(df, f"{out}/orders")
    files = sorted(glob.glob(f"{out}/orders/window=*/shard=*/pane=*/*.csv"))
    dirs = {os.path.dirname(f) for f in files}
    assert len(files) == len(dirs) == 3
    contents = {os.path.relpath(os.path.dirname(f), f"{out}/orders"): open(f, encoding="utf-8").read() for f in files}
    for text in contents.values():
        assert text.startswith(CSV_HEADER + "\n")
    key = [k for k in contents if k.endswith("shard=0/pane=0")][0]
    assert contents[key] == CSV_HEADER + "\n1,1 Main St,10,a@x,5550000001\n2,\"2 Main St, Flat 2\",20,b@x,5550000002\n"
    key = [k for k in contents if k.endswith("shard=0/pane=1")][0]
    assert contents[key] == CSV_HEADER + "\n3,\"3 \"\"Old\"\" Mill\",-1,,5550000003\n"
    key = [k for k in contents if "shard=3" in k][0]
    assert contents[key] == CSV_HEADER + '\n4,"line\nbreak",0,d@x, 555\n'


def test_each_pane_folder_holds_one_file_and_is_replaced_by_a_rerun(spark):
    # made-up exported rows for the test
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(minutes=n // 6), n % 3, n % 2, str(n), None, n, "a@x", "555") for n in range(300)]
    df = spark.createDataFrame(rows, "window_start timestamp, shard int, pane int, model_number string, "
                                     "shipping_address string, cost int, email string, mobile_number string")
    out = f"{tempfile.mkdtemp(prefix='run-')}/orders"
    write_windowed_csv(df, out)
    assert os.path.exists(f"{out}/_SUCCESS")
    assert [len(os.listdir(d)) for d in glob.glob(f"{out}/window=*/shard=*/pane=*")] == [1] * 300
    write_windowed_csv(df.filter("cost < 30"), out, mode="overwrite")
    found = spark.read.option("header", True).csv(out)
    assert {(r["Cost"], r["Shipping Address"], r["shard"]) for r in found.collect()} == {(str(n), None, n % 3) for n in range(30)}
    assert len(glob.glob(f"{out}/window=*/shard=*/pane=*")) == 30
