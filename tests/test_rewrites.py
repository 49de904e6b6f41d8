"""Export files merged and read back, and the order table restored from them; all lines are made up for the test."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from orderflow.plans.rewrites import current_export_lines, restore_table_from_exports, rewrite_exports
from orderflow.schema import CSV_FIELDS, CSV_HEADER
from orderflow.sources.csv_exports import parse_export_lines

FOLDER = "orders/window=2026-03-01T23%3A59Z/shard=2/pane=0"
LINES = {
    f"{FOLDER}/part-0.csv": [
        CSV_HEADER, "007,1 Main St,100,a@x,5550000001", "007,1 Main St,100,a@x,5550000001", "",
        '8,"2 ""Old"" Mill, Flat 2', 'back",5,b@x,5550000002', '9, 3 "Main" St, Flat 3,7,c@x,5550000003',
        "10,4 Main St,much,d@x,5550000004",
    ],
    "old-export.csv": ["x1,5 Main\rSt,9,e@x,5550000005", "11,,3,,555", '12,"never closed,1,f@x,5550000006', "13,6 Main St,1,g@x,5550000007"],
}
RECORDS = [
    ("007", "1 Main St", 100, "a@x", "5550000001"), ("007", "1 Main St", 100, "a@x", "5550000001"),
    ("8", '2 "Old" Mill, Flat 2\nback', 5, "b@x", "5550000002"), ("9", ' 3 "Main" St, Flat 3', 7, "c@x", "5550000003"),
    ("x1", "5 Main\rSt", 9, "e@x", "5550000005"), ("11", "", 3, "", "555"),
]


def export_lines(spark):
    rows = [(path, i + 1, line) for path, lines in LINES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows + rows[:3], "file_path string, line_no int, line string")


def test_rewritten_files_hold_the_same_records(spark):
    out, lines = tempfile.mkdtemp(prefix="run-") + "/rewrite", export_lines(spark)
    assert current_export_lines(lines, out).count() == lines.count()
    rows = rewrite_exports(lines, out).collect()
    assert Counter(tuple(r[c] for c in CSV_FIELDS) for r in rows) == Counter(RECORDS)
    assert {(str(r["day"]), r["shard"], r["repaired"]) for r in rows} == {("2026-03-01", 2, False), ("2026-03-01", 2, True), ("None", None, False)}
    current = parse_export_lines(current_export_lines(lines, out)).collect()
    assert Counter(r["status"] for r in current) == {"header": 2, "record": 6}
    assert Counter(tuple(r[c] for c in CSV_FIELDS) for r in current if r["status"] == "record") == Counter(RECORDS)
    left_out = {(r["file_path"], r["line_no"], r["lines"]) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert left_out == {(f"{FOLDER}/part-0.csv", 8, 1), ("old-export.csv", 3, 2)}


def test_restored_table_holds_valid_orders_only(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    export_lines(spark).write.parquet(f"{folder}/export_lines.parquet")
    rows = restore_table_from_exports(spark, folder, f"{folder}/restored")
    assert dict(rows.dtypes)["cost"] == "bigint"
    assert Counter((r["model_number"], r["cost"]) for r in rows.collect()) == {("7", 100): 2, ("8", 5): 1, ("9", 7): 1}
    refused = spark.read.parquet(f"{folder}/restored/not_restored").select("model_number", F.array_join("reasons", " ")).collect()
    assert {tuple(r) for r in refused} == {
        ("x1", "model_number_is_integer"), ("11", "shipping_address_present email_present mobile_number_length")}
