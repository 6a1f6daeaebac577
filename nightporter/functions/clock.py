"""Arithmetic on wall-clock (``timestamp_ntz``) timestamps.

``date_trunc``, ``date_format`` and ``unix_seconds`` convert a ``timestamp_ntz`` using the session
time zone, which shifts times that fall in a daylight-saving gap. These functions use offsets from
0001-01-01 instead, which are independent of the time zone and never negative.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lpad, timestamp_add

from nightporter.functions.columns import (
    ColumnOrName,
    as_column,
    integer_divide,
    reusable,
)

SECONDS_PER_DAY = 24 * 60 * 60


@reusable
def moment(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


@reusable
def duration(value: timedelta) -> Column:
    """Create an interval literal."""
    return F.expr(f"INTERVAL '{value.total_seconds():.6f}' SECOND")


@reusable
def to_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since 0001-01-01, rounded down."""
    return (as_column(timestamp) - moment(datetime.min)).cast("long")


@reusable
def to_seconds_up(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since 0001-01-01, rounded up."""
    return to_seconds(as_column(timestamp) + duration(timedelta(microseconds=999_999)))


def second_number(value: datetime) -> int:
    """Convert a Python datetime to seconds since 0001-01-01, matching :func:`to_seconds`."""
    return (value - datetime.min) // timedelta(seconds=1)


def from_seconds(seconds: Column) -> Column:
    return timestamp_add("SECOND", seconds, moment(datetime.min))


@reusable
def whole_seconds(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return from_seconds(to_seconds(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("long")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return integer_divide(
        as_column(end) - as_column(start), duration(timedelta(microseconds=1))
    )


def to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


@reusable
def midnight(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its day."""
    return to_date(timestamp).cast("timestamp_ntz")


@reusable
def second_of_day(value: ColumnOrName | time) -> Column:
    """Return the seconds since midnight for a timestamp column or a Python ``time``."""
    if isinstance(value, time):
        return lit(value.hour * 3600 + value.minute * 60 + value.second)
    return to_seconds(value) % SECONDS_PER_DAY


def zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


@reusable
def clock_text(seconds_after_midnight: ColumnOrName) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    seconds = as_column(seconds_after_midnight)
    parts = (
        integer_divide(seconds, 3600),
        integer_divide(seconds, 60) % 60,
        seconds % 60,
    )
    hour, minute, second = (zero_pad(part, 2) for part in parts)
    return concat(hour, lit(":"), minute, lit(":"), second)


@reusable
def time_of(timestamp: ColumnOrName) -> Column:
    """Format a timestamp's time of day as ``HH:mm:ss``."""
    return clock_text(second_of_day(timestamp))


def collect_timestamps(df: DataFrame, *agg_exprs: Column) -> list[datetime | None]:
    """Collect timestamp aggregates, going through strings to bypass the driver's time zone."""
    row = df.select(*[expr.cast("string") for expr in agg_exprs]).first()
    return [value and datetime.fromisoformat(value) for value in row]
