"""Compare timeline operators with plain Python loops, using skewed keys and many timestamp ties."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from nightporter.operators.intervals import interval_join
from nightporter.operators.timeline import (
    Timeline,
    aggregate_as_of,
    running_max,
    running_sum,
    with_range_totals,
)
from tests.support import at, to_multiset, create_df, collect_rows

TIMESTAMP_TYPE = "timestamp_ntz"
COLUMNS = {"key": "string", "at": TIMESTAMP_TYPE, "id": "int", "amount": "int"}


@pytest.fixture(autouse=True, params=[8, 2000, 100_000])
def cluster_width(request, monkeypatch):
    """Results must not depend on the time bucket size, derived from the shuffle partition count."""
    monkeypatch.setattr(
        "nightporter.operators.timeline.shuffle_width", lambda df: request.param
    )


def sample(seed, size=400):
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "hot", "b", f"rare{row_id % 40}"]),
            at("23:30") + timedelta(seconds=rng.randrange(0, 7200, 50)),
            row_id,
            rng.choice([None, *range(-3, 9)]),
        )
        for row_id in range(size)
    ]


def non_null_amounts(rows):
    return [amount for *_, amount in rows if amount is not None]


def test_with_previous_adds_previous_row_per_key(spark):
    rows = sample(1)
    result_df = Timeline(["key"], "at", ["id"]).with_previous(
        create_df(spark, rows, **COLUMNS), "id"
    )
    preceding = {
        row: [other for other in rows if other[0] == row[0] and other < row]
        for row in rows
    }
    assert collect_rows(
        result_df, "id", col("previous.id").alias("previous")
    ) == to_multiset(
        (row[2], max(preceding[row])[2] if preceding[row] else None) for row in rows
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates(spark, inclusive):
    rows = sample(2)
    aggregates = {"total": running_sum("amount"), "most": running_max("amount")}
    timeline = Timeline(["key"], "at", ["id"])
    result_df = timeline.with_running(
        create_df(spark, rows, **COLUMNS), aggregates, inclusive
    )
    expected = []
    for row in rows:
        preceding = [
            other for other in rows if other[0] == row[0] and other[:3] < row[:3]
        ]
        values = non_null_amounts(preceding + [row] * inclusive)
        expected.append((*row, sum(values), max(values, default=None)))
    assert collect_rows(result_df) == to_multiset(expected)


@pytest.mark.parametrize("backwards", [False, True])
def test_aggregate_as_of_includes_equal_timestamps(spark, backwards):
    rows, facts = sample(3), sample(4)
    input_dfs = (create_df(spark, data, **COLUMNS) for data in (rows, facts))
    result_df = aggregate_as_of(
        *input_dfs, ["key"], "at", {"total": running_sum("amount")}, backwards
    )

    def matches_as_of(fact, row):
        return fact[0] == row[0] and (
            fact[1] >= row[1] if backwards else fact[1] <= row[1]
        )

    assert collect_rows(result_df) == to_multiset(
        (
            *row,
            sum(non_null_amounts(fact for fact in facts if matches_as_of(fact, row))),
        )
        for row in rows
    )


def test_range_totals_include_both_bounds(spark):
    rows = sample(5)
    facts = sample(6)
    duration = timedelta(minutes=10)
    probes_df, facts_df = (create_df(spark, data, **COLUMNS) for data in (rows, facts))
    result_df = with_range_totals(
        probes_df.drop("amount"),
        facts_df,
        ["key"],
        col("at"),
        col("at") + duration,
        ["amount"],
    )
    expected = []
    for key, start, row_id, _ in rows:
        facts_in_range = [
            fact
            for fact in facts
            if fact[0] == key and start <= fact[1] <= start + duration
        ]
        first_timestamp = min((fact[1] for fact in facts_in_range), default=None)
        expected.append(
            (key, start, row_id, sum(non_null_amounts(facts_in_range)), first_timestamp)
        )
    assert collect_rows(result_df) == to_multiset(expected)


def test_interval_join_finds_each_pair_once(spark):
    rng = random.Random(7)
    events = [row[:3] for row in sample(8)]

    def sample_bound(timestamp):
        return rng.choice(
            [
                timestamp,
                timestamp,
                timestamp,
                timestamp + timedelta(microseconds=1),
                None,
            ]
        )

    intervals = [
        (
            key,
            sample_bound(timestamp),
            sample_bound(timestamp + timedelta(seconds=rng.choice([0, 1, 50, 1000]))),
            interval_id,
        )
        for key, timestamp, interval_id, _ in sample(9, size=120)
    ]
    result_df = interval_join(
        create_df(spark, events, key="string", at=TIMESTAMP_TYPE, id="int"),
        create_df(
            spark,
            intervals,
            key="string",
            start=TIMESTAMP_TYPE,
            end=TIMESTAMP_TYPE,
            period="int",
        ),
        ["key"],
        "at",
        "start",
        "end",
    )
    assert collect_rows(result_df, "id", "period") == to_multiset(
        (event_id, interval_id)
        for event_key, timestamp, event_id in events
        for interval_key, start, end, interval_id in intervals
        if event_key == interval_key
        and (start is None or start <= timestamp)
        and (end is None or timestamp < end)
    )
