"""UTC date and time expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    next_day,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = HOUR_SECONDS * SECOND_MICROS
DAY_MICROS = DAY_SECONDS * SECOND_MICROS


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal, rejecting naive datetimes, which depend on the host time zone."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone")
    return lit(timestamp)


def period_number(time: Column, period_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    return floor(unix_seconds(time) / period_seconds)


def period_start(time: Column, period_seconds: int) -> Column:
    """Round the timestamp down to the start of its fixed-length period."""
    return timestamp_seconds(period_number(time, period_seconds) * period_seconds)


def utc_day(time: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_number(time, DAY_SECONDS).cast("int"))


def utc_hour(time: Column) -> Column:
    """Return the UTC hour of the timestamp (0-23)."""
    return pmod(period_number(time, HOUR_SECONDS), lit(24)).cast("int")


def end_of_hour(time: Column) -> Column:
    """Return the first hour boundary strictly after the timestamp."""
    return timestamp_seconds((period_number(time, HOUR_SECONDS) + 1) * HOUR_SECONDS)


def week_start(day: Column) -> Column:
    """Return the Sunday on or before the date. Spark's built-in weeks start on Monday."""
    return date_sub(next_day(day, "SUN"), 7)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)
