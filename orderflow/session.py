"""Session helpers: the shared checkpoint folder and fresh run folders under it.

Jobs that cut lineage or write their own outputs use the folder the cluster
names in ``spark.checkpoint.dir``. Only on a local master, where no shared
folder exists, is a private one created when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
TASK_ROWS = 50_000


def checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; on a local master without one, a new private folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = checkpoint_dir(spark)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="orderflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder, none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def local_path(spark: SparkSession, path: str) -> str | None:
    """The path on a file system that all machines mount, None if it lies elsewhere."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the outputs of one run, beside the session's checkpoints."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    root = base.rsplit("/", 1)[0] if "/" in base else base
    return f"{root}/orderflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def task_count(spark: SparkSession, rows: int) -> int:
    """Number of tasks for costly work on ``rows`` rows: one for each core, more if a task would get over ``TASK_ROWS``."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def set_file_order(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Give files of a folder times of change one millisecond apart, the last one's being the latest they have now."""
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name) for name in names]
    if paths:
        fs = paths[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        latest = max(fs.getFileStatus(path).getModificationTime() for path in paths)
        for k, path in enumerate(reversed(paths)):
            fs.setTimes(path, latest - k, -1)


def small_table(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A summary table computed once, and marked for broadcast if it has at most ``max_rows`` narrow rows.

    A larger one is joined by shuffling, like any other table.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
