"""Map timestamps to scheduled detection runs."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, window

from nightporter.functions.clock import from_seconds, to_seconds, to_seconds_up
from nightporter.functions.columns import ColumnOrName, integer_divide
from nightporter.settings import Schedule


def covering_runs(timestamp: ColumnOrName, schedule: Schedule) -> Column:
    """Return the time of each run whose lookback window contains the timestamp, one row per run."""
    interval = schedule.interval_minutes
    lookback = schedule.lookback_minutes
    offset = -lookback % interval
    return window(timestamp, *(f"{n} minutes" for n in (lookback, interval, offset)))[
        "end"
    ]


def first_covering_run(timestamp: ColumnOrName, schedule: Schedule) -> Column:
    """Return the time of the first run strictly after the timestamp."""
    interval = schedule.interval_minutes * 60
    return from_seconds(
        (integer_divide(to_seconds(timestamp), interval) + 1) * interval
    )


def last_covering_run(timestamp: ColumnOrName, schedule: Schedule) -> Column:
    """Return the time of the last run whose lookback window contains the timestamp."""
    interval = schedule.interval_minutes * 60
    lookback = schedule.lookback_minutes * 60
    return from_seconds(
        integer_divide(to_seconds(timestamp) + lookback, interval) * interval
    )


def count_covering_runs(
    timestamp: ColumnOrName,
    available_at: ColumnOrName,
    interval_minutes: int,
    lookback_minutes: Column,
) -> Column:
    """Count the runs at or after ``available_at`` whose lookback window contains the timestamp."""
    interval = interval_minutes * 60
    first_second = greatest(to_seconds(timestamp) + 1, to_seconds_up(available_at))
    last_second = to_seconds(timestamp) + lookback_minutes * 60
    run_count = integer_divide(last_second, interval) - integer_divide(
        first_second - 1, interval
    )
    return greatest(run_count, lit(0))
