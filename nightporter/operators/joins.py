"""Join and partitioning helpers for skewed data."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys``, plus ``where`` if given, letting Spark split skewed keys in ``df``.

    Spark broadcasts the lookup if it measures it as small. Otherwise adaptive query execution (AQE)
    spreads a hot key over many tasks, but only if both sides come directly from a shuffle that no
    later step reuses. An upstream ``distinct``, or a downstream ``groupBy`` or join, on the same
    keys silently disables this. Adding a hash of the keys to the condition, seeded by the join type
    and lookup columns, forces a dedicated shuffle.

    Equal values of different types hash differently, so keys are cast to a common type for hashing.
    """
    lookup_keys = [f"_lookup_{key}" for key in keys]
    seed = zlib.crc32(f"{how} {lookup.columns}".encode())
    key_types = _common_types(df, lookup, keys)

    def with_hash(names: Sequence[str]) -> list[str]:
        casts = ", ".join(
            f"CAST({name} AS {dtype})" for name, dtype in zip(names, key_types)
        )
        return [*names, f"xxhash64({seed}, {casts})"]

    key_pairs = zip(with_hash(keys), with_hash(lookup_keys))
    condition = expr(" AND ".join(f"{left} = {right}" for left, right in key_pairs))
    if where is not None:
        condition &= where
    lookup = lookup.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    return df.join(lookup, condition, how).drop(*lookup_keys)


def _common_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[str]:
    def get_key_types(df: DataFrame) -> list[str]:
        return [df.schema[key].dataType.simpleString() for key in keys]

    types_match = get_key_types(left) == get_key_types(right)
    return get_key_types(
        left if types_match else left.select(*keys).union(right.select(*keys))
    )


def disable_broadcast(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast through the driver.

    Spark decides by a table's size on disk, where names take far less space than in memory, and it
    broadcasts the table again for every join.
    """
    return lookup.hint("merge")


def shuffle_width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition across all shuffle partitions before a step that multiplies the row count.

    Without an explicit partition count, AQE would coalesce the partitions because the input is
    still small.
    """
    return df.repartition(shuffle_width(df), *keys)
