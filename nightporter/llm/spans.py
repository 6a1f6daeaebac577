"""Column expressions for arrays of spans, each a struct of ``start`` and exclusive ``end``.

A text may contain any number of spans, so no operation is quadratic in span count or text length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    log2,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride at each step."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)

        def combine_at(value: Column, i: Column) -> Column:
            return when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            )

        return transform(acc, combine_at)

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(F.size(values) + 1).cast("int"))
        return aggregate(exponents, values, scan_step)

    return let(values, scan)


def span(start: Column, end: Column, **extra_fields: Column) -> Column:
    fields = {"start": start.cast("long"), "end": end.cast("long"), **extra_fields}
    return struct(*[value.alias(name) for name, value in fields.items()])


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    def build_merged(starts: Column, max_ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(max_ends, i - 1))
        )
        merged_ends = F.filter(
            max_ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, lambda start, end: span(start, end))

    def merge_sorted(ordered: Column) -> Column:
        boundaries = struct(
            ordered["start"].alias("starts"),
            prefix_scan(ordered["end"], greatest).alias("reach"),
        )
        return let(
            boundaries, lambda bounds: build_merged(bounds["starts"], bounds["reach"])
        )

    return let(sort_array(spans), merge_sorted)


def _splice_spans(
    get_slice: Callable[[Column, Column], Column],
    size: Column,
    spans: Column,
    replacement: Callable[[Column], Column],
) -> Column:
    def get_gap(start: Column, end: Column) -> Column:
        start = coalesce(start, lit(0))
        return get_slice((start + 1).cast("int"), (end - start).cast("int"))

    def concat_segments(spans: Column) -> Column:
        def build_segment(curr: Column, i: Column) -> Column:
            return concat(
                get_gap(get(spans, i - 1)["end"], curr["start"]), replacement(curr)
            )

        tail = get_gap(try_element_at(spans, lit(-1))["end"], size)
        return concat(array_join(transform(spans, build_segment), ""), tail)

    return let(spans, concat_segments)


def replace_spans(
    text: Column,
    spans: Column,
    replacement: Callable[[Column], Column] = lambda _: lit(""),
) -> Column:
    """Replace each span in the text with ``replacement(span)``.

    Spans must be sorted and disjoint, with offsets in code points.
    """

    def splice(characters: Column) -> Column:
        def get_slice(start: Column, length: Column) -> Column:
            return array_join(F.slice(characters, start, length), "")

        return _splice_spans(get_slice, F.size(characters), spans, replacement)

    return when(F.size(spans) > 0, let(split(text, ""), splice)).otherwise(text)


def remove_bytes(data: Column, spans: Column) -> Column:
    """Remove byte spans from binary data. Spans must be sorted and disjoint."""

    def splice(data: Column) -> Column:
        def get_slice(start: Column, length: Column) -> Column:
            return substring(data, start, length).cast("string")

        return _splice_spans(get_slice, F.length(data), spans, lambda _: lit("")).cast(
            "binary"
        )

    return when(F.size(spans) > 0, let(data, splice)).otherwise(data)
