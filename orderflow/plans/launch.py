"""Launch options: check a configuration before any query starts and resolve defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.messages import read_table

REQUIRED = ("project", "event_subscription", "failure_data_topic", "database_url", "database_user_name", "database_password")
# Option names accepted on the command line, as ``--name=value``.
OPTION_NAMES = (
    "project",
    "eventSubscription",
    "failureDataTopic",
    "databaseURL",
    "databaseUserName",
    "databasePassword",
    "windowSize",
    "leastElementsInWindow",
    "runner",
)
INTEGER_OPTIONS = ("windowSize", "leastElementsInWindow")


def _bad_token(tok: F.Column) -> F.Column:
    name = F.regexp_extract(tok, r"\A--([^=]*)=", 1)
    value = F.regexp_extract(tok, r"\A--[^=]*=(.*)\z", 1)
    well_formed = tok.rlike(r"\A--[^=]+=.*\z") & name.isin(*OPTION_NAMES)
    integer_ok = ~name.isin(*INTEGER_OPTIONS) | value.rlike(r"\A[+-]?[0-9]+\z")
    return ~(well_formed & integer_ok)


def check_launch_configs(configs: DataFrame) -> DataFrame:
    """config_id, accepted, problems (in a fixed order), and the resolved window and count trigger."""
    tokens = F.filter(F.split(F.coalesce(F.col("extra_args"), F.lit("")), r"\s+"), lambda t: t != "")
    problems = F.array_compact(
        F.array(
            *[F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(c)) for c in REQUIRED],
            F.when(F.col("window_size").isNotNull() & (F.col("window_size") < 1), F.lit("window_size")),
            F.when(F.exists(tokens, _bad_token), F.lit("extra_args")),
        )
    )
    return configs.select(
        "config_id",
        (F.size(problems) == 0).alias("accepted"),
        problems.alias("problems"),
        F.coalesce(F.col("window_size"), F.lit(1)).cast("int").alias("window_size"),
        F.coalesce(F.col("least_elements_in_window"), F.lit(10)).cast("int").alias("least_elements_in_window"),
    )


def validate_launch_options(spark: SparkSession, folder: str) -> DataFrame:
    """Check every submitted launch configuration and resolve its defaults."""
    return check_launch_configs(read_table(spark, folder, "launch_configs"))


def require_accepted(checked_row) -> None:
    """Refuse to start a job whose configuration was not accepted."""
    if not checked_row["accepted"]:
        raise ValueError(f"launch configuration {checked_row['config_id']} refused: {', '.join(checked_row['problems'])}")


# DuckDB statement of what validate_launch_options returns, over the tables as views.
VALIDATE_LAUNCH_OPTIONS_SQL = """
WITH c AS (
  SELECT *, list_filter(string_split_regex(coalesce(extra_args, ''), '\\s+'), lambda t: t <> '') AS toks
  FROM launch_configs),
p AS (
  SELECT config_id, window_size, least_elements_in_window,
         list_filter([
           CASE WHEN project IS NULL OR project = '' THEN 'project' END,
           CASE WHEN event_subscription IS NULL OR event_subscription = '' THEN 'event_subscription' END,
           CASE WHEN failure_data_topic IS NULL OR failure_data_topic = '' THEN 'failure_data_topic' END,
           CASE WHEN database_url IS NULL OR database_url = '' THEN 'database_url' END,
           CASE WHEN database_user_name IS NULL OR database_user_name = '' THEN 'database_user_name' END,
           CASE WHEN database_password IS NULL OR database_password = '' THEN 'database_password' END,
           CASE WHEN window_size IS NOT NULL AND window_size < 1 THEN 'window_size' END,
           CASE WHEN len(list_filter(toks, lambda t: NOT (
                  regexp_full_match(t, '--(project|eventSubscription|failureDataTopic|databaseURL|databaseUserName|databasePassword|windowSize|leastElementsInWindow|runner)=.*')
                  AND (NOT regexp_full_match(t, '--(windowSize|leastElementsInWindow)=.*')
                       OR regexp_full_match(t, '--[A-Za-z]+=[+-]?[0-9]+'))))) > 0 THEN 'extra_args' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM c)
SELECT config_id, len(problems) = 0 AS accepted, problems,
       CAST(coalesce(window_size, 1) AS INTEGER) AS window_size,
       CAST(coalesce(least_elements_in_window, 10) AS INTEGER) AS least_elements_in_window
FROM p
"""
