"""Calendar and duration arithmetic in UTC.

All calculations use Unix time, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import divide_truncating, from_hundredths

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def start_of_day_utc(day: date) -> datetime:
    """Return 00:00 UTC on the given day, for use as a literal."""
    return datetime.combine(day, time(), UTC)


def midnight_utc(day: Column | str) -> Column:
    """Convert a date column to timestamps at 00:00 UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def epoch_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the number of whole ``bucket_seconds`` intervals from the epoch to a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(epoch_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """The first instant of the clock hour."""
    return F.timestamp_seconds(
        epoch_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first date of the UTC month, which is cheaper to group by than a month string."""
    return F.trunc(utc_date(timestamp), "month")


def format_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from start to end, truncated toward zero.

    Subtraction happens before truncation; otherwise the interval from 0.9 s to 1.1 s would count as
    one second.
    """
    return divide_truncating(_elapsed_micros(start, end), MICROS_PER_SECOND)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Return elapsed hours as decimal(10,2), rounded half away from zero, or null on overflow."""
    micros_per_half_hundredth = SECONDS_PER_HOUR * MICROS_PER_SECOND // 200
    half_hundredths = divide_truncating(
        _elapsed_micros(start, end), micros_per_half_hundredth
    )
    return from_hundredths(
        half_hundredths - divide_truncating(half_hundredths, 2), precision=10
    )


def _elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.try_subtract(F.unix_micros(end), F.unix_micros(start))
