"""Shot timestamp and calendar helpers. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.functions.columns import ColumnOrName, as_column

# Reference epoch for delta_time, and the mission's date range.
EPOCH = datetime(2018, 1, 1, tzinfo=timezone.utc)
MISSION_START = date(2019, 4, 18)
MISSION_END = date(2023, 3, 16)
MISSION_YEARS = (2019, 2020, 2021, 2022, 2023)

EPOCH_SECONDS = int(EPOCH.timestamp())
DAY_SECONDS = 86_400
WEEK_SECONDS = 7 * DAY_SECONDS
YEAR_SECONDS = 31_557_600
MAX_DELTA_TIME = 10**9

Instant = datetime | date | str


def as_utc(instant: Instant) -> datetime:
    """Convert a date, datetime or ISO 8601 string to a UTC datetime. Naive values are assumed to be UTC."""
    parsed = datetime.fromisoformat(
        instant.replace("Z", "+00:00")
        if isinstance(instant, str)
        else instant.isoformat()
    )
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def month_start(instant: Instant, month_offset: int = 0) -> datetime:
    """Truncate an instant to the start of its month, then add ``month_offset`` months."""
    dt = as_utc(instant)
    year, month = divmod(dt.year * 12 + dt.month - 1 + month_offset, 12)
    return datetime(year, month + 1, 1, tzinfo=timezone.utc)


def is_valid_delta_time(delta_time: ColumnOrName = "delta_time") -> Column:
    """Check that a raw time offset is in the valid range. Null and NaN do not pass."""
    return as_column(delta_time).between(0, MAX_DELTA_TIME)


def shot_time(delta_time: ColumnOrName = "delta_time") -> Column:
    """Return the shot timestamp, truncated to the second."""
    return F.timestamp_seconds(F.floor(delta_time) + EPOCH_SECONDS)


def shot_date(delta_time: ColumnOrName = "delta_time") -> Column:
    return _date_of(F.floor(delta_time) + EPOCH_SECONDS)


def shot_year(delta_time: ColumnOrName = "delta_time") -> Column:
    return F.year(shot_date(delta_time))


def utc_date(timestamp: ColumnOrName) -> Column:
    return _date_of(F.unix_seconds(timestamp))


def month_number(date_col: Column) -> Column:
    """Return the number of months since January of year 0, so month ranges are contiguous across years."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month as ``yyyy-MM``, such as ``2021-06``."""
    return F.format_string("%04d-%02d", year, month)


def in_window(
    timestamp: Column, start: ColumnOrName = "start_ts", end: ColumnOrName = "end_ts"
) -> Column:
    """Check that ``start < timestamp < end``. A null bound leaves that side unbounded."""
    start, end = as_column(start), as_column(end)
    return (start.isNull() | (start < timestamp)) & (end.isNull() | (timestamp < end))


def iso_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC, such as ``2020-07-04T08:05:09Z``."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(DAY_SECONDS))
    time_parts = (
        F.floor(second_of_day / 3600),
        F.floor(second_of_day % 3600 / 60),
        second_of_day % 60,
    )
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.format_string("T%02d:%02d:%02dZ", *time_parts),
    )


def _date_of(unix_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(unix_seconds / DAY_SECONDS).cast("int"))
