"""Export files merged into few large ones, and the SQL order table rebuilt from them.

A rewrite goes to a folder of its own. Its new files are read back and compared with
what was to be written, and only then is the list of files that they replace published.
Until then readers take the old files. Nothing old is removed: files on a published list can
be cleared away whenever the storage is wanted back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import utc_day
from orderflow.operators.orders import route_orders, to_table_rows
from orderflow.schema import CSV_FIELDS, QUARANTINED, STORED, TABLE_COLUMNS
from orderflow.session import new_run_dir, path_exists
from orderflow.sinks import OrderTable, write_csv
from orderflow.sources.csv_exports import file_shard, file_window, is_cost, parse_export_lines, read_export_files
from orderflow.sources.messages import read_table

RECORD_COLUMNS = ("day", "shard", *CSV_FIELDS, "repaired")


class IncompleteRewrite(Exception):
    """New files do not hold exactly the records they were written from."""


def repaired_fields() -> dict[str, Column]:
    """Fields of a malformed single line whose address holds unquoted commas: one piece before it, three after it."""
    pieces = F.split("text", ",", -1)
    n = F.size(pieces)
    return {
        "model_number": F.get(pieces, F.lit(0)),
        "shipping_address": F.array_join(F.slice(pieces, F.lit(2), F.greatest(n - 4, F.lit(0))), ","),
        "cost": F.get(pieces, n - 3).try_cast("int"),
        "email": F.get(pieces, n - 2),
        "mobile_number": F.get(pieces, n - 1),
    }


def exported_records(lines: DataFrame) -> DataFrame:
    """Records and malformed rows of the files, with day and shard.

    ``repaired`` is false for records as they stand, true for repaired ones and null for
    rows that cannot be repaired, which keep their ``text``.
    """
    rows = parse_export_lines(lines).filter(F.col("status").isin("record", "malformed"))
    pieces = F.split("text", ",", -1)
    is_record = F.col("status") == "record"
    repairable = ~is_record & (F.col("lines") == 1) & (F.size(pieces) >= 6) & is_cost(F.get(pieces, F.size(pieces) - 3))
    repaired = F.when(is_record, False).when(repairable, True)
    fields = {c: F.when(is_record, F.col(c)).when(repairable, value) for c, value in repaired_fields().items()}
    return rows.select(
        "file_path", "line_no", "lines", "text",
        utc_day(file_window(F.col("file_path"))).alias("day"),
        file_shard(F.col("file_path")).alias("shard"),
        *[fields[c].alias(c) for c in CSV_FIELDS],
        repaired.alias("repaired"),
    )


def _fingerprint(records: DataFrame) -> tuple:
    """Number of records and a sum over their contents, whatever their order; carriage returns do not count."""
    contents = F.xxhash64(*[F.regexp_replace(F.col(c).cast("string"), "\r", "") for c in CSV_FIELDS])
    return tuple(records.agg(F.count(F.lit(1)), F.sum(contents.cast("decimal(38,0)"))).first())


def rewrite_exports(lines: DataFrame, out: str) -> DataFrame:
    """Write the records of ``lines`` into new files below ``out``; returns them.

    ``orders`` gets quoted CSV files by day and shard, split or merged by Spark to its advisory
    partition size; ``quarantine`` the rows left out, with file and line; ``replaced``, last of
    all, the paths of the files that are no longer needed.
    """
    spark = lines.sparkSession
    exported_records(lines).write.parquet(f"{out}/records")
    rows = spark.read.parquet(f"{out}/records")
    records = rows.filter(F.col("repaired").isNotNull()).select(*RECORD_COLUMNS)
    rows.filter(F.col("repaired").isNull()).select("file_path", "line_no", "lines", "text").write.parquet(f"{out}/quarantine")
    write_csv(records.hint("rebalance", "day", "shard"), f"{out}/orders", ["day", "shard"])
    if not records.isEmpty():
        written = parse_export_lines(read_export_files(spark, f"{out}/orders")).filter(F.col("status") != "header")
        if _fingerprint(written) != _fingerprint(records):
            raise IncompleteRewrite(out)
    lines.select("file_path").distinct().write.parquet(f"{out}/replaced")
    return records


def current_export_lines(lines: DataFrame, rewrite: str) -> DataFrame:
    """Lines of the export files in force: those of ``rewrite`` once it is complete, and of all files it does not replace."""
    spark = lines.sparkSession
    if not path_exists(spark, f"{rewrite}/replaced/_SUCCESS"):
        return lines
    kept = lines.join(spark.read.parquet(f"{rewrite}/replaced"), "file_path", "left_anti")
    return kept.unionByName(read_export_files(spark, f"{rewrite}/orders"))


def rewrite_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the many small CSV export files into few properly quoted ones per day and shard.

    Addresses with unquoted commas are repaired; what cannot be is put into quarantine.
    """
    return rewrite_exports(read_table(spark, folder, "export_lines"), new_run_dir(spark, "rewrite"))


def restore_table_from_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the SQL order table from the CSV exports after the database was lost.

    Exports also hold orders that were never stored. ``out``/not_restored lists these with the
    rules they break, or with the model number that is no integer.
    """
    out = out or new_run_dir(spark, "restore")
    records = exported_records(read_table(spark, folder, "export_lines")).filter(F.col("repaired").isNotNull())
    route_orders(records.withColumn("error", F.lit(None).cast("string"))).write.parquet(f"{out}/routed")
    routed = spark.read.parquet(f"{out}/routed")
    reason = F.when(F.col("outcome") == QUARANTINED, F.array(F.lit("model_number_is_integer"))).otherwise(F.col("violations"))
    refused = routed.filter(F.col("outcome") != STORED).select("file_path", "line_no", reason.alias("reasons"), *CSV_FIELDS)
    refused.write.parquet(f"{out}/not_restored")
    table = OrderTable(f"{out}/order_details")
    table.append(to_table_rows(routed.filter(F.col("outcome") == STORED)))
    return table.read(spark).select(*TABLE_COLUMNS)
