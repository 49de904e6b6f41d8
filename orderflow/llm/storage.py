"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderflow.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new shared folder and read them from there, so that lost executors cost nothing."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
