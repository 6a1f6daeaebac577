"""Running numpy code over the texts of a DataFrame, a bounded number of bytes at a time."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightporter.llm.shipping import ensure_package_shipped
from nightporter.operators.joins import shuffle_width

Columns = Mapping[str, Any]

SLICE_BYTES = 2 << 20
_CELLS_PER_ROW = 1 << 16


def text_or_empty() -> Column:
    """The ``text`` column with null as the empty text and broken UTF-8 as U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose ``text`` values, without the last one, are at most ``limit`` bytes."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        _, firsts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
        for first, end in pairwise([*firsts.tolist(), len(batch)]):
            yield batch.slice(first, end - first)
    # A worker outlives its task, and would sit idle on all that it once needed.
    pa.default_memory_pool().release_unused()


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """The rows, any number of them, that the function makes of each slice of the table."""
    columns = ddl_to_arrow_schema(schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.RecordBatch.from_pydict(function(batch), columns)

    return (
        ensure_package_shipped(rows)
        .withColumn("text", text_or_empty())
        .mapInArrow(task, schema)
    )


def with_computed_columns(
    rows: DataFrame,
    function: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    inputs: Sequence[Column] = (),
) -> DataFrame:
    """Add the columns that the function computes from the texts and any further ``inputs``.

    Only these leave the JVM.
    """
    columns = ddl_to_arrow_schema(schema)
    names = ["text", *map(str, range(len(inputs)))]

    @arrow_udf(StructType.fromDDL(schema))
    def results(*given: pa.Array) -> pa.Array:
        parts = slice_batches([pa.record_batch(list(given), names)], slice_bytes)
        found = [
            pa.RecordBatch.from_pydict(function(*part.columns), columns)
            for part in parts
        ]
        return pa.Table.from_batches(found, columns).to_struct_array().combine_chunks()

    # As a generator the call is never copied into a filter on its results.
    others = ensure_package_shipped(rows).drop(*columns.names)
    return others.select("*", inline(array(results(text_or_empty(), *inputs))))


def compute_histogram(
    rows: DataFrame,
    cells_in: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """How often each of ``size`` cells is named, over all rows.

    Every task counts into one dense array and sends it off in compressed stripes. These are added
    up in two levels, so that no task meets those of all others. Neither memory nor the result grows
    with the corpus.
    """
    # Stripes are interleaved, which spreads the busy cells over all of them.
    stride = math.ceil(size / _CELLS_PER_ROW)
    length = math.ceil(size / stride)

    def packed(stripes: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if filled := {
            first: counts for first, counts in stripes.items() if counts.any()
        }:
            counts = [
                zstandard.compress(counts.tobytes(), 1) for counts in filled.values()
            ]
            yield pa.record_batch({"first": list(filled), "counts": counts})

    def unpacked(counts: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(counts), np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(stride * length, np.int64)
        for cells in cells_in(batches):
            place = cells // stride
            np.add.at(counts, (cells - place * stride) * length + place, 1)
        yield from packed(dict(enumerate(counts.reshape(stride, length))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["first"]] = sums.get(row["first"], 0) + unpacked(row["counts"])
        yield from packed(sums)

    schema = "first long, counts binary"
    partial = ensure_package_shipped(rows).mapInArrow(count, schema)
    lane = pmod(F.hash("counts"), math.isqrt(shuffle_width(rows)))
    for keys in (["first", lane], ["first"]):
        partial = partial.repartition(*keys).mapInArrow(add, schema)
    total = np.zeros(stride * length, np.int64)
    for first, counts in partial.collect():
        total[first::stride] = unpacked(counts)
    return total[:size]
