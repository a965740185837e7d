"""Date and time arithmetic on epoch seconds, always in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 604_800


def period_index(seconds: Column, period_seconds: int) -> Column:
    """Return the number of whole periods since the epoch, negative for earlier times."""
    return floor(seconds / period_seconds)


def utc_day(seconds: Column) -> Column:
    return date_from_unix_date(period_index(seconds, DAY).cast("int"))


def created_date() -> Column:
    return utc_day(col("created_at"))


def arrival_epoch_seconds() -> Column:
    return unix_seconds("arrived_at")


def epoch_seconds(dt: date | datetime) -> int:
    """Convert `dt` to epoch seconds, treating dates as midnight UTC and naive datetimes as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime(dt.year, dt.month, dt.day)
    return int(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp())


def timestamp_literal(dt: date | datetime) -> Column:
    return timestamp_seconds(lit(epoch_seconds(dt)))


def current_epoch_seconds() -> Column:
    return unix_seconds(current_timestamp())
