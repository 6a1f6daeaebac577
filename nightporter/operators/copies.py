"""Represent duplicate rows as counts for as long as possible, since one may dominate a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightporter.operators.joins import repartition_for_fanout

_COPIES_PER_CHUNK = 10_000


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, first splitting large counts across tasks to avoid skew."""
    chunks = df.selectExpr(
        "*", f"explode(sequence(copies, 1, -{_COPIES_PER_CHUNK})) _remaining"
    )
    return (
        repartition_for_fanout(chunks, *chunks.columns)
        .selectExpr(
            "*", f"explode(sequence(1, least(_remaining, {_COPIES_PER_CHUNK}))) _copy"
        )
        .drop("copies", "_remaining", "_copy")
    )


def diff_row_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with ``copies`` set to the expected minus actual count."""
    signed = expected.selectExpr("*", "1 _sign").unionByName(
        actual.selectExpr("*", "-1 _sign")
    )
    return (
        signed.groupBy(*expected.columns)
        .agg(F.sum("_sign").alias("copies"))
        .filter("copies <> 0")
    )


def find_missing_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute ``expected.exceptAll(actual)`` without building all copies of a row in one task."""
    return replicate_rows(diff_row_counts(expected, actual).filter("copies > 0"))
