"""CSV exports read back: parsed records, a file inventory and reconciliation with the table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.schema import TABLE_COLUMNS
from orderflow.sources.csv_exports import file_shard, file_window, parse_export_lines
from orderflow.sources.messages import read_table


def parse_csv_exports(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Exported CSV lines back into records; headers, blank lines and malformed records are marked.

    When ``quarantine`` is given, malformed records are also written there with file and line.
    """
    parsed = parse_export_lines(read_table(spark, folder, "export_lines"))
    if quarantine:
        parsed.filter(F.col("status") == "malformed").select("file_path", "line_no", "lines", "text").write.mode(
            "append"
        ).parquet(quarantine)
    return parsed.drop("text", "lines")


def export_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each exported file with its window, shard and pane and its counts of good and bad records."""
    lines = read_table(spark, folder, "export_lines").dropDuplicates(["file_path", "line_no"])
    per_file = lines.groupBy("file_path").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    parsed = parse_export_lines(lines)
    status = F.col("status")
    counts = parsed.groupBy("file_path").agg(
        F.max((F.col("line_no") == 1) & (status == "header")).alias("has_header"),
        F.count_if(status == "record").cast("long").alias("records"),
        F.count_if(status == "malformed").cast("long").alias("malformed"),
        F.count_if(status == "blank").cast("long").alias("blanks"),
    )
    path = F.col("file_path")
    return per_file.join(counts, "file_path", "left").select(
        "file_path",
        "lines",
        F.coalesce("has_header", F.lit(False)).alias("has_header"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "malformed", "blanks")],
        file_window(path).alias("window_start"),
        file_shard(path).alias("shard"),
        file_shard(path, "pane").alias("pane"),
    )


def reconcile_exports_with_table(spark: SparkSession, folder: str) -> DataFrame:
    """Orders appearing a different number of times in the CSV exports than in the SQL order table."""
    exported = (
        parse_export_lines(read_table(spark, folder, "export_lines"))
        .filter(F.col("status") == "record")
        .select(*[F.col(c).cast("long") if c == "cost" else F.col(c) for c in TABLE_COLUMNS])
        .groupBy(*TABLE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("exported"))
    )
    stored = read_table(spark, folder, "order_details").groupBy(*TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("stored"))
    e, s = exported.alias("e"), stored.alias("s")
    cond = reduce(lambda a, b: a & b, [F.col(f"e.{c}").eqNullSafe(F.col(f"s.{c}")) for c in TABLE_COLUMNS])
    joined = e.join(s, cond, "full_outer")
    side = F.col("e.exported").isNotNull()
    return joined.select(
        *[F.when(side, F.col(f"e.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in
          ("model_number", "shipping_address", "cost", "email", "mobile_number")],
        F.coalesce(F.col("e.exported"), F.lit(0)).cast("long").alias("exported"),
        F.coalesce(F.col("s.stored"), F.lit(0)).cast("long").alias("stored"),
    ).filter(F.col("exported") != F.col("stored"))
