"""UTC date and time arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadledger.config import SECONDS_PER_DAY, Lookback

MINUTE = 60
HOUR = 3_600
DAY = SECONDS_PER_DAY


def timestamp_literal(epoch_second: int) -> Column:
    """Return a timestamp literal for the given epoch second."""
    return F.expr(f"timestamp_seconds({epoch_second:d})")


def next_midnight(day: date) -> Column:
    """Return 00:00 UTC on the day after ``day``."""
    return timestamp_literal(Lookback.until(day).end_second + DAY)


def floor_time(ts_col: str, bucket_seconds: int | str) -> Column:
    """Truncate ``ts_col`` to the start of its UTC-aligned bucket. ``bucket_seconds`` is a number or a column name."""
    return F.expr(
        f"timestamp_seconds(unix_seconds({ts_col}) - pmod(unix_seconds({ts_col}), {bucket_seconds}))"
    )


def bucket_number(ts_col: str, bucket_seconds: int, origin: int = 0) -> Column:
    """Return the number of full buckets between the epoch second ``origin`` and ``ts_col``."""
    return F.expr(
        f"floor((unix_seconds({ts_col}) - ({origin:d})) / {bucket_seconds:d})"
    )


def shift_time(ts_col: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts_col) + seconds * 1_000_000)


def utc_date(ts_col: str) -> Column:
    return F.date_from_unix_date(bucket_number(ts_col, DAY).cast("int"))


def hour_of_day(ts_col: str) -> Column:
    return F.pmod(bucket_number(ts_col, HOUR), F.lit(24))


def iso_weekday(ts_col: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(utc_date(ts_col)) + 1).cast("long")


def in_lookback(ts_col: str, lookback: Lookback) -> Column:
    """Check whether ``ts_col`` is in the lookback window, using a plain range filter to allow predicate pushdown."""
    start = lookback.start_second
    end = lookback.end_second
    return F.expr(
        f"{ts_col} >= timestamp_seconds({start}) AND {ts_col} < timestamp_seconds({end})"
    )


def days_covered(first_ts: Column | str, last_ts: Column | str) -> Column:
    """Return the number of full 24-hour periods (not calendar days) between two timestamps, plus one."""
    return F.floor((F.unix_seconds(last_ts) - F.unix_seconds(first_ts)) / DAY) + 1
