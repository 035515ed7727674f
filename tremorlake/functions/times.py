"""UTC date and time arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    timestamp_add,
    trunc,
    unix_date,
)

from tremorlake.functions import ColumnOrName, as_column
from tremorlake.functions.numbers import floor_div
from tremorlake.schemas import BIGINT, DATE, INT, TIMESTAMP

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

EPOCH = datetime(1970, 1, 1)


def to_naive_utc(value: date) -> datetime:
    """Convert a date or datetime to a naive UTC datetime. Dates map to midnight."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def epoch_ms(value: date) -> int:
    """Convert a date or datetime to epoch milliseconds."""
    return (to_naive_utc(value) - EPOCH) // timedelta(milliseconds=1)


def timestamp_literal(value: date) -> Column:
    """Build a timestamp_ntz literal from a date or datetime; `F.lit` would assume local time."""
    return lit(to_naive_utc(value).isoformat()).cast(TIMESTAMP)


def from_epoch_ms(milliseconds: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC timestamp_ntz, preserving millisecond precision."""
    return timestamp_add("MILLISECOND", milliseconds, timestamp_literal(EPOCH))


def ms_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in milliseconds, rounded down, for two timestamp_ntz columns."""
    interval = as_column(end) - as_column(start)
    return floor_div(
        call_function("div", interval, expr("INTERVAL 1 MICROSECOND")), 1000
    )


def to_epoch_ms(timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp_ntz to epoch milliseconds."""
    return ms_between(timestamp_literal(EPOCH), timestamp)


def day_of(milliseconds: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(milliseconds, DAY_MS).cast(INT))


def month_start(value: ColumnOrName) -> Column:
    """Truncate a date or timestamp_ntz to the first day of its month."""
    return trunc(as_column(value).cast(DATE), "month")


def midnight_ms(day: ColumnOrName) -> Column:
    """Return the start of a UTC date in epoch milliseconds."""
    return unix_date(day).cast(BIGINT) * DAY_MS


def in_window(
    milliseconds: ColumnOrName,
    start: ColumnOrName = "window_start",
    end: ColumnOrName = "window_end",
) -> Column:
    """Check whether epoch milliseconds fall in the half-open date range [start, end)."""
    time_ms = as_column(milliseconds)
    return (time_ms >= midnight_ms(start)) & (time_ms < midnight_ms(end))
