"""Several launches of the ingest over one message table, decoded and deduplicated once."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderflow.config import ExportOptions, IngestOptions, MINUTE_US
from orderflow.operators.panes import assign_panes
from orderflow.operators.windows import flag_late, with_windows
from orderflow.plans.ingest import land, landed_rows, run_options
from orderflow.plans.launch import check_launch_configs, require_accepted
from orderflow.plans.pipeline import route_envelopes
from orderflow.schema import STORED, UNDECODABLE
from orderflow.sources.messages import read_envelopes, read_table

log = logging.getLogger(__name__)


def launch_options(config: Row, checked: Row, base: IngestOptions) -> IngestOptions:
    """Job options of one launch with its own database and folders; a refused configuration raises."""
    require_accepted(checked)
    own = {name: f"{getattr(base, name)}/launch={checked['config_id']}" for name in ("dead_letters", "csv_export", "landing")}
    export = ExportOptions(window_minutes=checked["window_size"], count_trigger=max(1, checked["least_elements_in_window"]))
    login = {"user": config["database_user_name"], "password": config["database_password"]}
    return replace(base, order_table=config["database_url"], jdbc_properties=login, export=export, **own).checked()


def files_per_setting(on_time: DataFrame, settings: list[tuple[int, int]], delay_us: int) -> DataFrame:
    """Rows and CSV files for each (window_size, trigger): windows differ by row, and triggers by pass."""
    out = None
    for trigger in sorted({t for _, t in settings}):
        sizes = [w for w, t in settings if t == trigger]
        rows = on_time.filter(F.col("window_size").isin(sizes))
        panes = assign_panes(rows, ["window_size", "window_start", "shard"], "arrival_time", "message_id", trigger, delay_us)
        files = panes.groupBy("window_size", "window_start", "shard", "pane").agg(F.count(F.lit(1)).alias("n"))
        counts = files.groupBy("window_size").agg(F.sum("n").alias("exported"), F.count(F.lit(1)).alias("files"))
        counts = counts.withColumn("trigger", F.lit(trigger))
        out = counts if out is None else out.unionByName(counts)
    return out


def launch_order_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """What each accepted launch configuration stores, rejects and exports; refused ones are reported first."""
    checked = check_launch_configs(read_table(spark, folder, "launch_configs"))
    configs = checked.collect()  # one row per submitted launch
    for c in configs:
        if not c["accepted"]:
            log.warning("launch configuration %s refused: %s", c["config_id"], ", ".join(c["problems"]))
    settings = sorted({(c["window_size"], max(1, c["least_elements_in_window"])) for c in configs if c["accepted"]})
    launches = checked.filter("accepted").select(
        "config_id", "window_size", "least_elements_in_window", F.greatest(F.lit(1), "least_elements_in_window").alias("trigger")
    )
    if not settings:
        empty = ("stored", "failed", "exported", "late", "files")
        return launches.drop("trigger").select("*", *(F.lit(0).cast("long").alias(c) for c in empty))
    options = run_options(spark, folder, "launches")
    land(spark, route_envelopes(read_envelopes(spark, folder)), options.landing)
    landed = landed_rows(spark, options.landing)
    outcomes = landed.agg(
        F.count_if(F.col("outcome") == STORED).alias("stored"), F.count_if(F.col("outcome") != STORED).alias("failed")
    )
    narrow = landed.filter(F.col("outcome") != UNDECODABLE).select("message_id", "event_time", "arrival_time", "shard")
    marked = flag_late(narrow).select("message_id", "event_time", "arrival_time", "shard", "watermark")
    windowed = None
    for size in sorted({w for w, _ in settings}):
        rows = with_windows(marked, size * MINUTE_US).withColumn("window_size", F.lit(size))
        windowed = rows if windowed is None else windowed.unionByName(rows)
    late = F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))
    windowed = windowed.withColumn("late", late)
    late_rows = windowed.groupBy("window_size").agg(F.count_if("late").alias("late"))
    files = files_per_setting(windowed.filter("not late"), settings, options.export.delay_us)
    out = launches.join(late_rows, "window_size", "left").join(files, ["window_size", "trigger"], "left").crossJoin(F.broadcast(outcomes))
    numbers = ("stored", "failed", "exported", "late", "files")
    return out.select(
        "config_id", "window_size", "least_elements_in_window", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in numbers)
    )
