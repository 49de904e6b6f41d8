"""Reading exported CSV files back from their lines.

Whether a line starts a record depends on all lines before it in its file: a quoted
field may go on over line ends. But a line can only do one of four things to that
state, as it ends inside or outside a quoted field for either state it may start in. So each
line is a table of two entries, such tables can be put together in any grouping, and
a file is read in blocks of lines side by side: first every block's own table, then the
state in which each block starts, from the few rows of block tables.

A quote opens a field only as its first character, so a stray one inside a field spoils
no line but its own. Lines of one record are joined with a line feed and split into
fields by an RFC 4180 regular expression; a record that does not have exactly five
well-formed fields, or whose cost is not a 32-bit integer, is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.schema import CSV_FIELDS, CSV_HEADER

# Possessive runs neither backtrack nor recurse, however long a field is.
QUOTED = r'(?:[^"]++|"")*+'
FIELD = rf'("{QUOTED}"|[^,"]*+)'
RECORD = r"\A" + ",".join([FIELD] * 5) + r"\z"
CLOSED_FIELDS = rf'(?:(?:"{QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+'
OPENS = rf'{CLOSED_FIELDS}"{QUOTED}\z'
ENDS_OPEN_FROM_OUTSIDE = rf"\A{OPENS}"
ENDS_OPEN_FROM_INSIDE = rf'\A{QUOTED}(?:\z|"[^,]*+,{OPENS})'
INT_TEXT = r"\A-?[0-9]+\z"
BLOCK_LINES = 100_000


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), r'"\z', "")
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def is_cost(text: Column) -> Column:
    """Whether a text is an ASCII integer of 32 bits."""
    return text.rlike(INT_TEXT) & text.try_cast("int").isNotNull()


def _with_states(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add the state after each row (1: inside a quoted field), ``_out`` if its group starts outside one and ``_in`` if inside.

    Rows have the same two columns for themselves alone. The last row with one outcome for
    both decides, and every row since then that turns the state round changes it.
    """
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    turns = F.sum(F.when((F.col("_out") == 1) & (F.col("_in") == 0), 1).otherwise(0)).over(upto)
    fixed = F.when(F.col("_out") == F.col("_in"), (F.col("_out") + F.col("_turns")) % 2)
    rows = rows.withColumn("_turns", turns).withColumn("_fixed", F.last(fixed, ignorenulls=True).over(upto))
    return rows.withColumns(
        {name: ((F.coalesce("_fixed", F.lit(start)) + F.col("_turns")) % 2).cast("int") for name, start in (("_out", 0), ("_in", 1))}
    ).drop("_turns", "_fixed")


def with_record_starts(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Each line once, with the number of the line its record starts at (``_record``) and whether that record never ends (``_unclosed``)."""
    block = ["file_path", "_block"]
    by_line = Window.partitionBy(*block).orderBy("line_no")
    rows = (
        lines.select("file_path", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"))
        .withColumn("_block", F.floor((F.col("line_no") - 1) / block_lines))
        .repartition(*block)
        .dropDuplicates([*block, "line_no"])
        .withColumn("_out", F.col("line").rlike(ENDS_OPEN_FROM_OUTSIDE).cast("int"))
        .withColumn("_in", F.col("line").rlike(ENDS_OPEN_FROM_INSIDE).cast("int"))
    )
    rows = _with_states(rows, block, "line_no")
    upto = by_line.rowsBetween(Window.unboundedPreceding, 0)
    for name, start in (("_out", 0), ("_in", 1)):
        rows = rows.withColumn(f"_before{name}", F.lag(name, 1, start).over(by_line))
        rows = rows.withColumn(f"_start{name}", F.max(F.when(F.col(f"_before{name}") == 0, F.col("line_no"))).over(upto))

    blocks = rows.groupBy(*block).agg(
        *[F.max_by(c, "line_no").alias(c) for c in ("_out", "_in")], *[F.max(c).alias(c) for c in ("_start_out", "_start_in")]
    )
    by_block = Window.partitionBy("file_path").orderBy("_block")
    whole_file = by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last_start = F.when(F.col("_entry") == 0, F.col("_start_out")).otherwise(F.col("_start_in"))
    blocks = (
        _with_states(blocks, ["file_path"], "_block")
        .withColumn("_entry", F.lag("_out", 1, 0).over(by_block))
        .withColumn("_last", last_start)
        .select(
            *block,
            "_entry",
            F.max("_last").over(by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("_running"),
            F.when(F.last("_out").over(whole_file) == 1, F.max("_last").over(whole_file)).alias("_never_closed"),
        )
    )
    record = F.coalesce(last_start, F.col("_running"))
    return rows.join(blocks, block).select(
        "file_path", "line_no", "line", record.alias("_record"), F.coalesce(record == F.col("_never_closed"), F.lit(False)).alias("_unclosed")
    )


def parse_export_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per header, blank line or record of each file, at its first line number.

    ``lines`` counts a record's lines and ``text`` joins them. Of a record whose quote is never
    closed, which may take up the rest of a large file, ``text`` is the first line only.
    """
    first = F.col("line_no") == F.col("_record")
    parsed = with_record_starts(lines, block_lines).groupBy("file_path", F.col("_record").alias("line_no")).agg(
        F.array_sort(F.collect_list(F.when(first | ~F.col("_unclosed"), F.struct("line_no", "line")))).alias("_lines"),
        F.max("_unclosed").alias("_unclosed"),
        F.count(F.lit(1)).alias("_n"),
    )
    parsed = parsed.withColumn("_text", F.array_join(F.transform("_lines", lambda x: x["line"]), "\n"))
    fields = [_unquote(F.regexp_extract(F.col("_text"), RECORD, i + 1)) for i in range(5)]
    by_name = dict(zip(CSV_FIELDS, fields))
    is_record = ~F.col("_unclosed") & F.col("_text").rlike(RECORD) & is_cost(by_name["cost"])
    status = (
        F.when((F.col("_n") == 1) & (F.col("_text") == CSV_HEADER), F.lit("header"))
        .when((F.col("_n") == 1) & (F.col("_text") == ""), F.lit("blank"))
        .when(is_record, F.lit("record"))
        .otherwise(F.lit("malformed"))
    )
    out = parsed.withColumn("status", status)
    rec = F.col("status") == "record"
    return out.select(
        "file_path",
        "line_no",
        "status",
        F.when(rec, by_name["model_number"]).alias("model_number"),
        F.when(rec, by_name["shipping_address"]).alias("shipping_address"),
        F.when(rec, by_name["cost"].try_cast("int")).alias("cost"),
        F.when(rec, by_name["email"]).alias("email"),
        F.when(rec, by_name["mobile_number"]).alias("mobile_number"),
        F.col("_text").alias("text"),
        F.col("_n").alias("lines"),
    )


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all CSV files below ``folder``: file_path, line_no from 1, and line.

    Large files are read in splits. The lines before a split are counted, so that no file
    has to pass through one task.
    """
    text = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder)
    rows = text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy("file_path", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    splits = splits.select("file_path", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    line_no = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int")
    return rows.join(splits, ["file_path", "_split"]).select("file_path", line_no.alias("line_no"), "line")


def path_segment(path: Column, name: str, pattern: str) -> Column:
    """Value of a ``name=value`` folder segment of a path (percent-escaped colons allowed)."""
    unescaped = F.regexp_replace(path, "%3A", ":")
    return F.regexp_extract(unescaped, rf"(?:^|/){name}=({pattern})(?:/|$)", 1)


def file_window(path: Column) -> Column:
    """Start of the window that a file was exported for, null for older flat names."""
    text = path_segment(path, "window", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}Z")
    return F.when(text != "", F.to_timestamp(F.regexp_replace(text, "Z$", ":00+00:00"), "yyyy-MM-dd'T'HH:mm:ssXXX"))


def file_shard(path: Column, name: str = "shard") -> Column:
    """Number of the shard (or pane) that a file was exported for, null for older flat names."""
    text = path_segment(path, name, r"[0-9]+")
    return F.when(text != "", text.try_cast("int"))
