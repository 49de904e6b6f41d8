"""Heavy hitters with bounded memory: mergeable Misra-Gries summaries.

Each task keeps at most ``counters`` candidates. When a batch pushes the
summary over that size, the (counters + 1)-th largest count is subtracted
from every candidate and non-positive ones are dropped; the total removed
is at most n/(counters + 1), so each estimate is a lower bound within that
of the true count. Summaries of all tasks are summed by one small
aggregation, keeping the same bound over the whole table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summarize(key: str, counters: int):
    def run(batches):
        counts: dict = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for value, c in pdf[key].value_counts(dropna=False).items():
                counts[value] = counts.get(value, 0) + int(c)
            if len(counts) > counters:
                cut = sorted(counts.values(), reverse=True)[counters]
                counts = {v: c - cut for v, c in counts.items() if c > cut}
        out = pd.DataFrame({key: list(counts), "n": pd.array(list(counts.values()), dtype="int64")})
        out["rows"] = pd.array([None] * len(out), dtype="Int64")
        # one extra row per task carries its row count, so no second pass is needed for the total
        total = pd.DataFrame({key: [None], "n": pd.array([0], dtype="int64"), "rows": pd.array([rows], dtype="Int64")})
        yield pd.concat([out, total], ignore_index=True)

    return run


def heavy_hitters(df: DataFrame, key: str, report_share: float, counters: int = 1000) -> DataFrame:
    """Keys whose estimated count is at least ``report_share`` of all rows.

    Returns ``key`` and ``approx_count``. With ``counters`` = 1000 the
    estimate is within 0.1% of the row count below the true count, so a
    threshold of 0.75% reports every key above 1% and none below 0.5%.
    """
    key_field = next(f for f in df.schema.fields if f.name == key)
    schema = T.StructType(
        [key_field, T.StructField("n", T.LongType()), T.StructField("rows", T.LongType())]
    )
    summaries = df.select(key).mapInPandas(_summarize(key, counters), schema)
    merged = summaries.groupBy(key, F.col("rows").isNotNull().alias("is_total")).agg(
        F.sum("n").alias("approx_count"), F.sum("rows").alias("rows")
    )
    # the merged candidates are bounded by counters times the number of tasks
    total = F.max("rows").over(Window.partitionBy())
    return (
        merged.withColumn("total", total)
        .filter(~F.col("is_total") & (F.col("approx_count") >= F.lit(report_share) * F.col("total")))
        .select(key, "approx_count")
    )
