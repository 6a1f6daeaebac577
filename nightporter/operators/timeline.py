"""Skew-resistant, time-ordered window operations per key.

A window partitioned by login would sort all rows of a hot key in a single task. Here each key's
rows are bucketed into short time slices. Slices are processed independently, and only their
boundary rows are combined across slices. No window partition holds more than one slice of one key,
or two rows per slice over the full time range. The input is read once, and the results are exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from nightporter.functions.clock import SECONDS_PER_DAY, to_seconds
from nightporter.functions.columns import ColumnOrName, as_column, integer_divide
from nightporter.operators.joins import shuffle_width

# Lower this if a single key's rows are concentrated in bursts of a few minutes.
LONGEST_SLICE_OPTION = "spark.nightporter.timeline.longestSliceSeconds"


def _slice_seconds(df: DataFrame) -> int:
    """Return a slice length short enough to spread one day of one key across all shuffle tasks."""
    max_seconds = int(df.sparkSession.conf.get(LONGEST_SLICE_OPTION, "300"))
    return max(1, min(max_seconds, SECONDS_PER_DAY // shuffle_width(df)))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be merged. Nulls are ignored."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class Timeline:
    """A per-key ordering by the non-null timestamp ``time``, with ``ties`` as tie-breakers."""

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    backwards: bool = False

    def _window(self, df: DataFrame, partition_col: Column) -> WindowSpec:
        # Break ties on the remaining columns so that a retried task picks the same boundary rows.
        other_cols = [
            name
            for name in df.columns
            if name not in (*self.keys, self.time, *self.ties)
        ]
        time_order = desc(self.time) if self.backwards else asc(self.time)
        return Window.partitionBy(*self.keys, partition_col).orderBy(
            time_order, *self.ties, *other_cols
        )

    def _windows(self, df: DataFrame) -> tuple[DataFrame, WindowSpec, WindowSpec]:
        """Return ``df`` with ``_slice``, the per-slice window and the window over boundary rows."""
        slice_id = col("_slice")
        return (
            df.withColumn(
                "_slice", integer_divide(to_seconds(self.time), _slice_seconds(df))
            ),
            self._window(df, slice_id),
            self._window(df, when(~col("_is_edge"), slice_id)),
        )

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of ``columns`` from the key's preceding row (null if none)."""
        value = struct(*columns)
        df, slice_window, edge_window = self._windows(df)
        is_edge = (
            lag(lit(1)).over(slice_window).isNull()
            | lead(lit(1)).over(slice_window).isNull()
        )
        return (
            df.withColumns(
                {"previous": lag(value).over(slice_window), "_is_edge": is_edge}
            )
            .withColumn("previous", coalesce("previous", lag(value).over(edge_window)))
            .drop("_slice", "_is_edge")
        )

    def with_running(
        self,
        df: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        inclusive: bool = True,
    ) -> DataFrame:
        """Add running aggregates per key, including the current row if ``inclusive``."""
        df, slice_window, edge_window = self._windows(df)
        cumulative = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        frame = (
            cumulative
            if inclusive
            else slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_slices = edge_window.rowsBetween(Window.unboundedPreceding, -1)
        whole_slice = Window.partitionBy(*self.keys, "_slice")

        # Each slice's last row supplies the slice total and receives the total of all prior slices.
        partials = {"_is_edge": lead(lit(1)).over(slice_window).isNull()}
        carried, combined = {}, {}
        for name, agg in aggregates.items():
            carry_col = f"_carried_{name}"
            partials[name] = agg.aggregate(agg.value).over(frame)
            partials[carry_col] = agg.aggregate(agg.value).over(cumulative)
            carried[carry_col] = when(
                col("_is_edge"), agg.aggregate(carry_col).over(prior_slices)
            )
            combined[name] = agg.combine(col(name), F.max(carry_col).over(whole_slice))
        df = df.withColumns(partials).withColumns(carried).withColumns(combined)
        return df.drop("_slice", "_is_edge", *carried)


def aggregate_as_of(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    as_of: ColumnOrName,
    aggregates: Mapping[str, RunningAggregate],
    backwards: bool = False,
) -> DataFrame:
    """Add aggregates over each key's facts up to ``as_of``, or from it onward if ``backwards``.

    ``facts`` must contain the keys, a timestamp column ``at`` and the aggregates' input columns.
    The time bound is inclusive. The inputs are unioned into one sorted timeline instead of joined.
    """
    probes = df.select(*keys, as_column(as_of).alias("at"), struct("*").alias("_row"))
    values = [
        as_column(agg.value).alias(f"_fact_{name}") for name, agg in aggregates.items()
    ]
    merged = probes.unionByName(
        facts.select(*keys, "at", *values), allowMissingColumns=True
    )
    fact_aggs = {
        name: replace(agg, value=f"_fact_{name}") for name, agg in aggregates.items()
    }
    # Nulls sort first, so facts (null ``_row``) precede probe rows with the same timestamp.
    timeline = Timeline(keys, "at", ties=["_row"], backwards=backwards)
    return (
        timeline.with_running(merged, fact_aggs)
        .filter(col("_row").isNotNull())
        .select("_row.*", *aggregates)
    )


def with_range_totals(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    count_cols: Sequence[str],
) -> DataFrame:
    """Add the sums of ``count_cols`` over the facts from ``start`` to ``end``, both inclusive.

    ``first_at`` is the earliest fact timestamp in the range. Rows of ``df`` must be distinct. Each
    sum is the difference of two running totals, so cost doesn't grow with the facts per range.
    """
    exclusive_end = end + expr("INTERVAL 1 MICROSECOND")
    bounds = array(
        struct(start.alias("_bound"), lit(1).alias("_sign")),
        struct(exclusive_end.alias("_bound"), lit(-1).alias("_sign")),
    )
    aggregates = {f"_later_{name}": running_sum(name) for name in count_cols}
    aggregates["_next_at"] = running_min("at")
    probes = df.select("*", inline(bounds))
    totals_at_bounds = aggregate_as_of(
        probes, facts, keys, "_bound", aggregates, backwards=True
    )
    return totals_at_bounds.groupBy(*df.columns).agg(
        *[
            F.sum(col("_sign") * col(f"_later_{name}")).alias(name)
            for name in count_cols
        ],
        F.min(when(col("_next_at") <= end, col("_next_at"))).alias("first_at"),
    )
