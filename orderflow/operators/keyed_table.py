"""A table with one row per key, kept as buckets of keys, into which batches of versions are merged.

Every merge writes a folder of its own with the buckets that its keys fall into, and
Spark marks the folder as complete at the end. A bucket's rows are those of the newest
complete merge that wrote it. So a merge reads and writes only the buckets it touches, a
reader never sees half of one, and a merge that failed is simply ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import folder_names, path_exists

BUCKETS = 256


def bucket_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder that holds each bucket's current rows."""
    merges = sorted((int(n.split("=")[1]) for n in folder_names(spark, root) if n.startswith("merge=")))
    found: dict[int, str] = {}
    for merge in merges:
        folder = f"{root}/merge={merge}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            found |= {int(n.split("=")[1]): f"{folder}/{n}" for n in folder_names(spark, folder) if n.startswith("bucket=")}
    return found


def read_keyed(spark: SparkSession, root: str, schema: str, buckets: list[int] | None = None) -> DataFrame:
    """Current rows of the table, or of some buckets only."""
    folders = [f for b, f in bucket_folders(spark, root).items() if buckets is None or b in buckets]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_versions(versions: DataFrame, root: str, key: str, order: list[str], buckets: int = BUCKETS) -> None:
    """Keep the version with the greatest ``order`` columns (nulls lowest) of each key, in the table and in ``versions``.

    Merging a batch again or in another order gives the same table.
    """
    spark = versions.sparkSession
    number = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    touched = [r[0] for r in versions.select(number).distinct().collect()]  # at most ``buckets`` rows
    if not touched:
        return
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in versions.schema)
    both = versions.unionByName(read_keyed(spark, root, schema, touched))
    rest = [c for c in versions.columns if c not in (key, *order)]
    latest = both.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("latest")).select(key, "latest.*")
    merge = max((int(n.split("=")[1]) for n in folder_names(spark, root) if n.startswith("merge=")), default=-1) + 1
    latest.withColumn("bucket", number).repartition("bucket").write.partitionBy("bucket").parquet(f"{root}/merge={merge}")
