"""Date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=value.tzinfo or timezone.utc) - _EPOCH
    return value // timedelta(microseconds=1)


def timestamp_literal(value: datetime | int) -> Column:
    """Create a timestamp literal from a datetime or epoch microseconds."""
    return F.timestamp_micros(
        F.lit(to_micros(value) if isinstance(value, datetime) else value)
    )


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the Unix epoch to the timestamp, rounded down."""
    epoch_micros = F.unix_micros(timestamp)
    return (
        (epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period))))
        / to_micros(period)
    ).cast("long")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def validate_iso_date(text: Column | str) -> Column:
    """Return the trimmed string if it is a valid yyyy-MM-dd date, otherwise null."""
    trimmed = F.trim(text)
    is_iso_format = trimmed.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(is_iso_format & trimmed.try_cast("date").isNotNull(), trimmed)
