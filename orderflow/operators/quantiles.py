"""Exact nearest-rank percentiles with bounded memory per task.

``percentile_disc`` keeps every value of a group in one task, which breaks
on a hot group. Instead, a first pass brackets each wanted rank with
``percentile_approx`` (its rank error is at most n/accuracy), and a second
pass counts the rows below the bracket and ranks only the distinct values
inside it. The summaries behind ``percentile_approx`` are deterministic
epsilon-approximate (rank error at most n/accuracy), so brackets taken
``MARGIN`` ranks wider on each side always hold the exact value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import small_table

ACCURACY = 10_000
MARGIN = 8.0


def nearest_rank(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                 extra: list | None = None) -> DataFrame:
    """Per group of ``keys``, the smallest value whose ascending rank is at least ceil(p * n).

    Returns ``keys``, any ``extra`` aggregates (computed in the same first
    pass), and one column per entry of ``probs``. The input is read twice:
    once for the brackets, once to count below them and rank inside them.
    """
    names = list(probs)
    margin = MARGIN / ACCURACY
    lows = [max(0.0, probs[n] - margin) for n in names]
    highs = [min(1.0, probs[n] + margin) for n in names]
    extra = list(extra or [])
    stats = small_table(
        df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"),
            F.percentile_approx(value, lows, ACCURACY).alias("_lo"),
            F.percentile_approx(value, highs, ACCURACY).alias("_hi"),
            *extra,
        )
    )
    extra_names = [c for c in stats.columns if c not in (*keys, "_n", "_lo", "_hi")]
    # exact decimal arithmetic: 0.9 * 10 must give rank 9, not 10
    wanted = F.array(*[F.lit(repr(probs[n])).cast("decimal(12,8)") for n in names])
    targets = stats.select(
        *keys, "_n", F.posexplode(F.arrays_zip(F.col("_lo").alias("lo"), F.col("_hi").alias("hi"))).alias("_i", "_b")
    ).select(
        *keys,
        "_i",
        F.col("_b.lo").alias("_lo"),
        F.col("_b.hi").alias("_hi"),
        F.ceil(F.element_at(wanted, F.col("_i") + 1) * F.col("_n").cast("decimal(20,0)")).cast("long").alias("_k"),
    )
    picked = _pick(df, keys, value, small_table(targets))
    wide = picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_v"))).alias(n) for i, n in enumerate(names)]
    )
    return stats.select(*keys, *extra_names).join(wide, keys)


def _pick(df: DataFrame, keys: list[str], value: str, targets: DataFrame) -> DataFrame:
    """Value of rank ``_k`` inside the bracket [_lo, _hi] of each (group, _i).

    One aggregation does both jobs: rows below the bracket collapse into a
    single null-valued group that sorts first, rows inside it are counted
    per distinct value, and a running sum over that small result finds the rank.
    """
    rows = df.select(*keys, F.col(value).alias("_x")).filter(F.col("_x").isNotNull())
    joined = rows.join(targets, keys).filter(F.col("_x") <= F.col("_hi"))
    counted = joined.groupBy(*keys, "_i", "_k", F.when(F.col("_x") >= F.col("_lo"), F.col("_x")).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy(*keys, "_i").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counted.withColumn("_upto", F.sum("_c").over(w))
    return ranked.filter(
        F.col("_v").isNotNull() & (F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_c") < F.col("_k"))
    ).select(*keys, "_i", "_v")
