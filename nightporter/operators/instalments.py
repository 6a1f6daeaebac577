"""Split a stored table into time-ordered batches to simulate incremental loads."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, percentile_approx

from nightporter.functions.clock import to_seconds


def split_by_time(df: DataFrame, time_col: str, num_batches: int) -> list[DataFrame]:
    """Split all rows into consecutive batches of similar size. Null timestamps come first."""
    seconds = coalesce(to_seconds(time_col), lit(0))
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    (quantiles,) = df.select(percentile_approx(seconds, fractions, 100)).first()
    boundaries = [0, *(quantiles or [0] * num_batches)[:-1], float("inf")]
    return [
        df.filter((seconds >= start) & (seconds < end))
        for start, end in pairwise(boundaries)
    ]
