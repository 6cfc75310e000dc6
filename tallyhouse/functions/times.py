"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `date_format` and `unix_micros` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers do not depend on that zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, date_sub, expr, lit, weekday

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta())


def floor_current_time(period: timedelta) -> datetime:
    """Return the current UTC time, rounded down to a multiple of `period`."""
    now = to_naive_utc(datetime.now(timezone.utc))
    return now - (now - EPOCH) % period


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Timezone-aware input is converted to UTC."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(timestamp)}'")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp."""
    return timestamp_literal(EPOCH) + interval_literal(SECOND) * seconds


def periods_between(start: Column, end: Column, period: timedelta) -> Column:
    """Count complete periods between two timestamps. `period` must be a whole number of seconds."""
    return call_function("div", (end - start).cast("bigint"), lit(period // SECOND))


def epoch_periods(time: Column, period: timedelta) -> Column:
    """Count complete periods since the Unix epoch. The count is non-decreasing in `time`."""
    return periods_between(timestamp_literal(EPOCH), time, period)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def floor_time(time: Column, period: timedelta) -> Column:
    """Round a timestamp down to a multiple of `period`, measured from midnight of the same day."""
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + interval_literal(period) * periods_between(midnight, time, period)


def day_of(time: str) -> Column:
    """Return the date of a timestamp column, aliased as `day`."""
    return col(time).cast("date").alias("day")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def in_window(time: str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp column is in [start, end). Supports predicate pushdown."""
    return (col(time) >= timestamp_literal(start)) & (
        col(time) < timestamp_literal(end)
    )
