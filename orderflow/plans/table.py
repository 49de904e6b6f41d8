"""Queries over the SQL order table (``order_details``), which has no key and at-least-once rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.rules import violations
from orderflow.operators.orders import to_table_rows
from orderflow.plans.pipeline import stored_orders
from orderflow.schema import TABLE_COLUMNS
from orderflow.session import new_run_dir
from orderflow.sinks import OrderTable
from orderflow.sources.messages import read_table


def dedupe_order_details(spark: SparkSession, folder: str, rewrite_to: str | None = None) -> DataFrame:
    """One row per distinct table row with its number of copies (nulls equal to each other).

    With ``rewrite_to``, the deduplicated table is also written there, one row per distinct order.
    """
    distinct = read_table(spark, folder, "order_details").groupBy(*TABLE_COLUMNS).agg(
        F.count(F.lit(1)).cast("long").alias("copies")
    )
    if rewrite_to:
        OrderTable(rewrite_to).replace(distinct.select(*TABLE_COLUMNS))
    return distinct


def order_details_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows already in the table that break today's rules, with the rules they break."""
    rows = read_table(spark, folder, "order_details").withColumn("violations", violations())
    return rows.filter(F.size("violations") > 0).select(*TABLE_COLUMNS, "violations")


def store_valid_orders(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append one ingest run's stored orders to the order table and return the table's contents.

    Without ``table``, the run works on its own copy of ``order_details`` in a
    fresh run folder, so the source table is never written.
    """
    if table is None:
        table = f"{new_run_dir(spark, 'store')}/order_details"
        OrderTable(table).append(read_table(spark, folder, "order_details").select(*TABLE_COLUMNS))
    target = OrderTable(table)
    target.append(to_table_rows(stored_orders(spark, folder)))
    return target.read(spark).select(*TABLE_COLUMNS)


# DuckDB statements of what some of these queries return, over the tables as views.
DEDUPE_ORDER_DETAILS_SQL = """
SELECT model_number, cost, email, shipping_address, mobile_number, count(*) AS copies
FROM order_details GROUP BY ALL
"""
