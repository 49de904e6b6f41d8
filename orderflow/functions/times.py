"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.config import DAY_US


def floor_time(ts: Column, unit_us: int) -> Column:
    """Truncate a timestamp to a multiple of ``unit_us`` since the epoch (UTC)."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone is."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)).cast("int"))


def add_micros(ts: Column, us: int | Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + (us if isinstance(us, Column) else F.lit(us)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def format_failure_time(clock: Column, pattern: str = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX") -> Column:
    """Failure time text: local date-time with milliseconds and the zone offset."""
    return F.date_format(clock, pattern)
