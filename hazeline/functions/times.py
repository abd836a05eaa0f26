"""Helpers for UTC timestamps, dates and trailing windows."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    lit,
    pmod,
    timestamp_micros,
    to_date,
    unix_micros,
)

HOUR = timedelta(hours=1)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, never as local time."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return a UTC timestamp literal."""
    return lit(to_utc(dt))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers and watermarks."""
    return f"{duration.total_seconds()} seconds"


def trailing_date_range(as_of: datetime, days: int) -> tuple[date, date]:
    """Return the inclusive bounds of the `days` UTC dates ending on the date of `as_of`."""
    end_date = to_utc(as_of).date()
    return end_date - timedelta(days=days - 1), end_date


def within_last(
    lookback: timedelta, as_of: datetime, column: str = "timestamp"
) -> Column:
    """Check `column >= as_of - lookback`, with no upper bound since sensor clocks may run fast."""
    return col(column) >= timestamp_literal(to_utc(as_of) - lookback)


def floor_timestamp(interval: timedelta, column: Column | str) -> Column:
    """Round a timestamp down to a multiple of `interval` since the epoch.

    Avoids `date_trunc`, whose per-row time zone lookup takes a third of a rollup's runtime.
    """
    micros = unix_micros(column)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(interval))))


def hour_of(column: Column | str = "timestamp") -> Column:
    """Truncate a timestamp to the hour, aliased as `hour_utc`."""
    return floor_timestamp(HOUR, column).alias("hour_utc")


def ceil_to_hour(column: Column | str) -> Column:
    """Return the first whole hour at or after a timestamp."""
    return floor_timestamp(
        HOUR, timestamp_micros(unix_micros(column) + (to_micros(HOUR) - 1))
    )


def date_of(column: Column | str = "timestamp") -> Column:
    """Return the UTC date, aliased as `obs_date`."""
    return to_date(column).alias("obs_date")


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed hours, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(HOUR)


def format_timestamp(column: Column | str) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss`, even at midnight, so readers don't infer a date type."""
    return date_format(column, "yyyy-MM-dd HH:mm:ss")
