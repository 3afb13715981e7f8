"""UTC calendar arithmetic that does not depend on the session time zone.

Dates and hour/second buckets are computed from epoch microseconds, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def floor_micros(ts: Column, unit_micros: int) -> Column:
    """Timestamp truncated to a whole multiple of ``unit_micros`` since the epoch."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(unit_micros)) * F.lit(unit_micros)
    )


def utc_hour(ts: Column) -> Column:
    return floor_micros(ts, MICROS_PER_HOUR)


def utc_second(ts: Column) -> Column:
    return floor_micros(ts, MICROS_PER_SECOND)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_utc_timestamp(value: dt.datetime | str) -> dt.datetime:
    """Parse or normalise a timestamp parameter to an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def end_of_utc_day(day: dt.date | str) -> dt.datetime:
    """First instant after ``day`` in UTC: rows on or before ``day`` are ``< this``."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)


def timestamp_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant (pushed down to Parquet as a constant)."""
    return F.lit(as_utc_timestamp(value))
