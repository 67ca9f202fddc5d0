"""UTC date, hour and duration helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from swapmill.functions.columns import ColumnLike

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def period_index(timestamp: ColumnLike, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(period_index(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return seconds_between(start, end) / HOUR_SECONDS


def window_start_date(end_date: date, num_days: int) -> date:
    """Return the first date of the ``num_days``-day window ending on ``end_date``, inclusive."""
    return end_date - timedelta(days=num_days - 1)


def explode_trailing_days(end_date: date, num_days: int) -> Column:
    """Explode a row into one row per date in the ``num_days``-day window ending on ``end_date``."""
    return F.explode(
        F.sequence(F.lit(window_start_date(end_date, num_days)), F.lit(end_date))
    )


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def run_date(run_time: datetime) -> date:
    """Return the UTC date of a run."""
    return run_time.astimezone(UTC).date()
