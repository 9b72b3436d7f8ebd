"""Date and time expressions in UTC.

They operate on epoch offsets, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(value: datetime | Column) -> Column:
    """Convert a datetime to a timestamp literal. Columns are returned unchanged."""
    return value if isinstance(value, Column) else F.lit(as_utc(value))


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, treating every day as 24 hours."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def _micros_to_days(micros: Column) -> Column:
    """Convert microseconds to days using integer floor division.

    Floating-point division could round the last microsecond of a day into the next day.
    """
    return F.call_function(
        "div", micros - F.pmod(micros, MICROS_PER_DAY), F.lit(MICROS_PER_DAY)
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between timestamps, unlike `datediff`, which counts calendar days."""
    return _micros_to_days(F.unix_micros(end) - F.unix_micros(start))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(_micros_to_days(F.unix_micros(timestamp)).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return (F.pmod(F.unix_micros(timestamp), MICROS_PER_DAY) / MICROS_PER_HOUR).cast(
        "int"
    )


def month_key(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    year = F.year(date).cast("string")
    month = F.month(date).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as yyyy-MM."""
    return month_key(utc_date(timestamp))


def month_number(date: Column) -> Column:
    """Return the number of months since January of year 0, for month arithmetic and ranges."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a `month_number` value."""
    return F.make_date((month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1))


def weekday_name(date: Column) -> Column:
    """Return the full English weekday name of a date."""
    return F.lit(list(WEEKDAYS))[F.weekday(date)]
