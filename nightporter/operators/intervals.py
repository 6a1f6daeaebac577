"""Point-in-interval range join that avoids comparing every point with every interval.

An interval is split into aligned blocks of 1, 2, 4, ... seconds, at most two of each length. A
point falls in exactly one block of each length, so the range join becomes an equi-join that only
produces matching pairs, however many intervals and points share a key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    when,
)

from nightporter.functions.clock import to_seconds, to_seconds_up
from nightporter.functions.columns import integer_divide
from nightporter.operators.joins import skew_join

# A block of 2 ** 39 seconds covers the entire timestamp range.
_BLOCK_LENGTHS = [2**power for power in range(40)]


def _split_into_blocks(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each interval into the fewest aligned blocks that cover it exactly, one per row."""
    length = col("_length")
    first = integer_divide(
        coalesce(to_seconds_up(start_col), lit(0)) + length - 1, length
    )
    stop = integer_divide(
        coalesce(to_seconds_up(end_col), lit(_BLOCK_LENGTHS[-1])), length
    )
    # Full blocks merge in pairs into blocks of twice the length, leaving at most one at each end.
    unpaired = array(when(first % 2 == 1, first), when(stop % 2 == 1, stop - 1))
    lengths = expr(f"array({', '.join(map(str, _BLOCK_LENGTHS))})")
    return (
        intervals.withColumn("_length", explode(lengths))
        .filter(first < stop)
        .withColumn("_block", explode(unpaired))
        .filter(col("_block").isNotNull())
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to every interval with the same key and ``start_col <= time_col < end_col``.

    Points must be whole seconds. A null start or end is unbounded. ``intervals`` is read twice.
    """
    blocks = _split_into_blocks(intervals, start_col, end_col)
    lengths_by_key = blocks.groupBy(*keys).agg(collect_set("_length").alias("_lengths"))
    probes = (
        skew_join(points, lengths_by_key, keys)
        .withColumn("_length", explode("_lengths"))
        .withColumn("_block", integer_divide(to_seconds(time_col), col("_length")))
    )
    # Both sides are many times larger than Spark estimates, so neither may be broadcast.
    joined = skew_join(probes, blocks.hint("merge"), [*keys, "_length", "_block"])
    return joined.drop("_lengths", "_length", "_block")
