"""UTC date and duration expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    hour = floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return timestamp_seconds(hour * SECONDS_PER_HOUR)


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of a UTC day."""
    return lit(datetime.combine(day, time(), UTC))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional hours, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add a fixed number of hours to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def exported_between(start: date | None, end: date | None) -> Column:
    """Return a predicate for ``start <= exported_at < end``, where None means unbounded.

    Rows with a null ``exported_at`` are treated as older than all others.
    """
    exported_at = col("exported_at")
    before_end = lit(True) if end is None else exported_at < utc_midnight(end)
    if start is None:
        return exported_at.isNull() | before_end
    return exported_at.isNotNull() & (exported_at >= utc_midnight(start)) & before_end
