"""Queries that SQL can state exactly, compared with DuckDB over the same parquet tables."""

import math

import duckdb
import pytest

from orderflow.plans import dead_letters, launch, messages, records, table

CASES = {
    "read_messages": (messages.read_messages, messages.READ_MESSAGES_SQL),
    "dedup_messages": (messages.dedup_messages, messages.DEDUP_MESSAGES_SQL),
    "redelivery_report": (messages.redelivery_report, messages.REDELIVERY_REPORT_SQL),
    "hot_key_share": (messages.hot_key_share, messages.HOT_KEY_SHARE_SQL),
    "id_attribute_audit": (messages.id_attribute_audit, messages.ID_ATTRIBUTE_AUDIT_SQL),
    "arrival_lag_stats": (messages.arrival_lag_stats, messages.ARRIVAL_LAG_STATS_SQL),
    "conform_orders": (records.conform_orders, records.CONFORM_ORDERS_SQL),
    "validate_orders": (records.validate_orders, records.VALIDATE_ORDERS_SQL),
    "to_table_rows": (records.to_table_rows, records.TO_TABLE_ROWS_SQL),
    "to_csv_lines": (records.to_csv_lines, records.TO_CSV_LINES_SQL),
    "record_id_conflicts": (records.record_id_conflicts, records.RECORD_ID_CONFLICTS_SQL),
    "records_batch_report": (records.records_batch_report, records.RECORDS_BATCH_REPORT_SQL),
    "dedupe_order_details": (table.dedupe_order_details, table.DEDUPE_ORDER_DETAILS_SQL),
    "dedup_dead_letters": (dead_letters.dedup_dead_letters, dead_letters.DEDUP_DEAD_LETTERS_SQL),
    "validate_launch_options": (launch.validate_launch_options, launch.VALIDATE_LAUNCH_OPTIONS_SQL),
}

TABLES = ("order_messages", "order_records", "order_details", "failure_messages", "launch_configs")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, duck, data_dir, sf, name):
    folder = f"{data_dir}/{sf}"
    for t in TABLES:
        duck.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    query, sql = CASES[name]
    df = query(spark, folder)
    expected = duck.execute(sql).fetchall()
    cols = [d[0] for d in duck.description]
    assert cols == df.columns
    got = df.collect()
    assert _rows(got) == _rows(expected)
