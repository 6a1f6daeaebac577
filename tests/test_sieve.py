"""Tests for the Bloom filter used to prefilter join inputs."""

import pytest
from pyspark.sql.functions import col

from nightporter.operators.sieve import build_bloom_filter
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("keys", "most_cells", "most_strangers"),
    [(0, 500, 0), (500, 500, 20), (500, 20, 10_000)],
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, keys, most_cells, most_strangers
):
    might_contain = build_bloom_filter(spark.range(keys), most_cells)
    matched_ids = {
        row.id for row in spark.range(20_000).filter(might_contain(col("id"))).collect()
    }
    assert matched_ids >= set(range(keys))
    assert len(matched_ids) - keys <= most_strangers


def test_plan_size_does_not_grow_with_bloom_filter_key_count(spark):
    few_keys_df, many_keys_df = (
        spark.range(9).filter(build_bloom_filter(spark.range(n))(col("id")))
        for n in (10, 20_000)
    )
    assert (
        len(get_physical_plan(many_keys_df))
        < len(get_physical_plan(few_keys_df)) + 1000
    )
