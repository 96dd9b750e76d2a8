"""Time buckets and the exchange calendar.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
EARLIEST = datetime.min.replace(tzinfo=UTC)
LATEST = datetime.max.replace(tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The exchange time zone, and its regular trading hours as offsets from local midnight.
EXCHANGE_ZONE = "America/New_York"
MARKET_OPEN_TIME = timedelta(hours=9)
MARKET_CLOSE_TIME = timedelta(hours=16)


class Period(NamedTuple):
    """A time range."""

    start: datetime
    end: datetime


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def from_epoch_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + epoch_micros * MICROSECOND


def floor_to_bucket(ts: datetime, width: timedelta) -> datetime:
    """Return the start of the epoch-aligned bucket containing `ts`."""
    return ts - (ts - EPOCH) % width


def get_time_range(df: DataFrame, column: str) -> Period | None:
    """Return the min and max of a timestamp column, or None if `df` is empty. Runs one aggregation."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(column)), unix_micros(F.max(column))
    ).collect()[0]
    return (
        None
        if min_micros is None
        else Period(from_epoch_micros(min_micros), from_epoch_micros(max_micros))
    )


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the max of a timestamp column, or None if `df` is empty."""
    period = get_time_range(df, column)
    return period.end if period else None


def in_period(ts: str, period: Period) -> Column:
    """Check whether a timestamp column falls within a period. The end is exclusive unless it is `LATEST`."""
    start, end = (timestamp_micros(lit(to_micros(bound - EPOCH))) for bound in period)
    return (col(ts) >= start) & (
        col(ts) <= end if period.end == LATEST else col(ts) < end
    )


def in_any_period(ts: str, periods: Iterable[Period]) -> Column:
    """Check whether a timestamp column falls within any of the periods. Supports Parquet predicate pushdown."""
    return reduce(lambda acc, period: acc | in_period(ts, period), periods, lit(False))


def extend_period(period: Period, before: timedelta, after: timedelta) -> Period:
    """Extend a period at both ends, clamping it to the supported datetime range."""
    return Period(
        period.start - min(before, period.start - EARLIEST),
        period.end + min(after, LATEST - period.end),
    )


def get_covering_periods(
    df: DataFrame, column: str, width: timedelta, limit: int = 16
) -> list[Period]:
    """Return up to `limit` bucket-aligned periods that cover all values of a column, skipping the largest gaps.

    An outlier timestamp adds only a few buckets to a scan instead of the entire gap. Collects one row per date.
    """
    start = unix_micros(bucket_start(column, width))
    days = sorted(
        row[1:]
        for row in df.groupBy(bucket_index(column, DAY))
        .agg(F.min(start), F.max(start))
        .collect()
    )
    gap_indices = sorted(range(1, len(days)), key=lambda i: days[i - 1][1] - days[i][0])
    splits = [0, *sorted(gap_indices[: limit - 1]), len(days)] if days else []
    periods = (
        Period(from_epoch_micros(days[first][0]), from_epoch_micros(days[stop - 1][1]))
        for first, stop in pairwise(splits)
    )
    return [extend_period(period, timedelta(0), width) for period in periods]


def offset_in_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the offset of `ts` within its epoch-aligned bucket, in microseconds."""
    return pmod(unix_micros(ts), lit(to_micros(width)))


def bucket_start(ts: Column | str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket containing `ts`. Buckets are end-exclusive."""
    return timestamp_micros(unix_micros(ts) - offset_in_bucket(ts, width))


def bucket_index(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the bucket containing `ts`, counted from the epoch and negative before it."""
    return call_function(
        "div", unix_micros(ts) - offset_in_bucket(ts, width), lit(to_micros(width))
    )


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Shift `ts` by a fixed duration, unaffected by DST transitions."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if `end` precedes `start`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if `end` precedes `start`."""
    return micros_between(start, end) / 1e6


def utc_date(ts: Column | str) -> Column:
    """Return the calendar date of `ts` in UTC."""
    return date_from_unix_date(bucket_index(ts, DAY).cast("int"))


def trading_day(ts: Column | str, zone: str = EXCHANGE_ZONE) -> Column:
    """Return the calendar date of `ts` in the exchange time zone."""
    return utc_date(from_utc_timestamp(ts, zone))


def exchange_time_of_day(ts: Column | str, zone: str = EXCHANGE_ZONE) -> Column:
    """Return the exchange's wall-clock time, in microseconds since midnight."""
    return offset_in_bucket(from_utc_timestamp(ts, zone), DAY)


def market_session(
    ts: Column | str,
    open_time: timedelta = MARKET_OPEN_TIME,
    close_time: timedelta = MARKET_CLOSE_TIME,
    zone: str = EXCHANGE_ZONE,
) -> Column:
    """Classify `ts` as `weekend`, `pre_market`, `open` or `after_hours` in exchange time. Ignores holidays."""
    time_of_day = exchange_time_of_day(ts, zone)
    return (
        when(weekday(trading_day(ts, zone)) >= 5, "weekend")
        .when(time_of_day < to_micros(open_time), "pre_market")
        .when(time_of_day >= to_micros(close_time), "after_hours")
        .otherwise("open")
    )
