"""Date and time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_literal(iso_string: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO 8601 date or timestamp."""
    return F.lit(iso_string).cast("timestamp_ntz")


def truncate_to_day(column: str) -> Column:
    return F.col(column).cast("date")


def truncate_to_week(column: str) -> Column:
    """Return the Monday on or before the timestamp in ``column``."""
    return F.date_sub(truncate_to_day(column), F.weekday(truncate_to_day(column)))


def truncate_to_month(column: str) -> Column:
    return F.trunc(truncate_to_day(column), "month")


def truncate_to_hour(column: str) -> Column:
    """Truncate the timestamp in ``column`` to the start of the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(column), truncate_to_day(column).cast("timestamp_ntz")
    )


def add_interval(column: str, days: int = 0, minutes: int = 0) -> Column:
    return F.col(column) + F.make_dt_interval(F.lit(days), F.lit(0), F.lit(minutes))


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds from 1970-01-01 to ``timestamp``, without time zone conversion."""
    minutes = (
        F.unix_date(timestamp.cast("date")).cast("long") * 1440
        + F.hour(timestamp) * 60
        + F.minute(timestamp)
    )
    return minutes * 60_000_000 + (
        F.extract(F.lit("SECOND"), timestamp) * 1_000_000
    ).cast("long")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), time_literal("1970-01-01")
    )
