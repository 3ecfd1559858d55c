"""Timestamp arithmetic in UTC, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_period_index(ts: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing ``ts``, counted from the Unix epoch. Periods must be whole seconds."""
    return floor(unix_seconds(ts) / period.total_seconds())


def get_period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_seconds(period_index * int(period.total_seconds()))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(to_period_index(ts, DAY).cast("int"))


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, timezone.utc)


def is_on_days(ts: str, days: Sequence[date]) -> Column:
    """Check whether a timestamp falls on one of the given UTC dates. The range predicate enables file skipping."""
    in_range = (col(ts) >= start_of_day(min(days))) & (
        col(ts) < start_of_day(max(days) + DAY)
    )
    return in_range & utc_day(ts).isin(*days)


def utc_hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(to_period_index(ts, HOUR), lit(24)).cast("int")


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Add an exact duration to a timestamp."""
    return timestamp_micros(unix_micros(ts) + offset // MICROSECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def logged_late(allowed_lateness: timedelta) -> Column:
    """Check whether a row's ``logged_at`` is more than ``allowed_lateness`` after its ``ts``."""
    return col("logged_at") > shift_timestamp("ts", allowed_lateness)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"
