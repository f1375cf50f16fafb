"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Several of Spark's time functions use the session time zone, which shifts values around daylight
saving time transitions. These helpers do not.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp(dt: datetime) -> Column:
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(ts.cast("date"), "month")


def month_number(date: Column) -> Column:
    """Return a month index that is continuous across years, for computing month differences."""
    return F.year(date) * 12 + F.month(date)


def hour_start(ts: Column) -> Column:
    midnight = ts.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18,6)")


def to_micros(ts: Column) -> Column:
    """Return the microseconds since the epoch, without time zone conversion."""
    return (seconds_between(timestamp(EPOCH), ts) * 1_000_000).cast("long")


def from_micros(micros: Column) -> Column:
    return timestamp(EPOCH) + F.lit(MICROSECOND) * micros


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"
