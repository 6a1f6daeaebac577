"""Time-range filtering with partition pruning and data skipping."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from nightporter.functions.clock import second_number
from nightporter.sources.tables import format_hour_partition

# A half-open interval [start, end). None leaves that side unbounded.
Period = tuple[datetime | None, datetime | None]
ALL_TIME: tuple[Period, ...] = ((None, None),)


def _to_inclusive_bounds(periods: Sequence[Period]) -> list[tuple[datetime, datetime]]:
    return [
        (start or datetime.min, end - timedelta.resolution if end else datetime.max)
        for start, end in periods
    ]


def overlaps_hour(periods: Sequence[Period], hour: str) -> bool:
    """Return whether any of the periods overlaps the given hour partition."""
    return any(
        format_hour_partition(lower) <= hour <= format_hour_partition(upper)
        for lower, upper in _to_inclusive_bounds(periods)
    )


def filter_by_periods(
    df: DataFrame, time_col: str, periods: Sequence[Period]
) -> DataFrame:
    """Return the rows whose ``time_col`` falls within any of the periods.

    Spark cannot skip files using a TIMESTAMP_NTZ predicate, so the periods are also applied to
    ``log_date``, ``log_hour`` and ``log_second`` where present. These columns must be derived from
    ``time_col``.
    """
    if tuple(periods) == ALL_TIME:
        return df
    literal_formatters = {
        time_col: lambda bound: f"TIMESTAMP_NTZ '{bound}'",
        "log_date": lambda bound: f"'{bound.date()}'",
        "log_hour": lambda bound: f"'{format_hour_partition(bound)}'",
        "log_second": second_number,
    }
    for column, to_literal in literal_formatters.items():
        if column in df.columns:
            predicates = (
                f"{column} >= {to_literal(lower)} AND {column} <= {to_literal(upper)}"
                for lower, upper in _to_inclusive_bounds(periods)
            )
            df = df.filter(" OR ".join(predicates) or "false")
    return df
