"""Arithmetic on ``timestamp_ntz`` values that does not depend on the session's time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_sub,
    dayofweek,
    expr,
    hour,
    lit,
    make_date,
    pmod,
    substring,
    to_date,
    trunc,
    when,
)

from veilhouse.functions.sql import literal

LOG_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal column."""
    return expr(literal(timestamp))


def parse_log_time(column: Column) -> Column:
    """Parse a 'yyyy-MM-dd HH:mm:ss' string as a timestamp, returning null for any other input."""
    return when(column.rlike(LOG_TIME_PATTERN), column.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add seconds to a date or timestamp."""
    return timestamp.cast("timestamp_ntz") + seconds * expr("INTERVAL 1 SECOND")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return add_seconds(to_date(timestamp), hour(timestamp) * 3600)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(timestamp), "month")


def hhmmss_to_seconds(hhmmss: Column) -> Column:
    """Convert an HHMMSS duration or time of day to seconds; null unless the input is exactly six digits."""
    hours, minutes, seconds = _split_hhmmss(hhmmss)
    return hours * 3600 + minutes * 60 + seconds


def hhmmss_to_hours(hhmmss: Column) -> Column:
    """Convert an HHMMSS duration to fractional hours; null unless the input is exactly six digits."""
    hours, minutes, seconds = _split_hhmmss(hhmmss)
    return hours + minutes / 60 + seconds / 3600


def nth_weekday(
    year: Column, month: Column, weekday: Column, occurrence: Column
) -> Column:
    """Return the date of the nth ``weekday`` (1 is Sunday) in a month. An ``occurrence`` of 5 means the last one."""
    first_day = make_date(year, month, lit(1))
    last_day = F.last_day(first_day)
    nth_date = date_add(
        first_day, pmod(weekday - dayofweek(first_day), lit(7)) + (occurrence - 1) * 7
    )
    last_occurrence_date = date_sub(
        last_day, pmod(dayofweek(last_day) - weekday, lit(7))
    )
    return when(occurrence == 5, last_occurrence_date).otherwise(nth_date)


def _split_hhmmss(hhmmss: Column) -> list[Column]:
    digits = when(hhmmss.rlike(r"\A\d{6}\z"), hhmmss)
    return [substring(digits, start, 2).cast("int") for start in (1, 3, 5)]
