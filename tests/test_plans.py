"""Plan shape: record-level operators run in the JVM without a shuffle."""

import contextlib
import io

import pytest

from orderflow.plans import records


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize(
    "query",
    [records.conform_orders, records.validate_orders, records.to_table_rows, records.to_csv_lines,
     records.validation_failures, records.failures_to_json, records.encode_orders],
)
def test_record_operators_need_no_shuffle_and_no_python(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(records.to_csv_lines(spark, sf001))
    assert "batch_name" not in plan.split("ReadSchema:")[1].split("\n")[0]
