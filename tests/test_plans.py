"""Tests for the physical plan properties that scalability depends on."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from nightporter import Detection
from nightporter.functions.clock import SECONDS_PER_DAY, from_seconds, moment
from nightporter.operators.attendance import with_presence
from nightporter.operators.joins import skew_join
from nightporter.operators.sessions import SOURCE_KEY
from nightporter.operators.throttle import throttle
from nightporter.operators.timeline import LONGEST_SLICE_OPTION, Timeline
from nightporter.queries import reports
from nightporter.sources.schemas import create_empty_df
from nightporter.streaming.alerts import SMS_STATE_LAYOUT
from tests.support import at, to_multiset, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large(spark):
    """Return a Spark session that plans as if every table were too large to broadcast."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(name, value)
    return session


def test_audit_log_uses_pushdown_and_is_parsed_once_in_jvm(large, data_root, plan_of):
    plan = plan_of(Detection.over(large, str(data_root / "sf0.001")).run_alerts())
    assert plan.count("audit_log.parquet") == 1
    assert "EqualTo(provider_name,MSSQL$NODE), EqualTo(windows_event_id,33205)" in plan
    assert "collected_at" not in plan and "record_id" not in plan
    assert plan.count("upper(message") == 1
    for forbidden in ("Python", "Broadcast", "Cartesian", "SinglePartition"):
        assert forbidden not in plan


def test_logins_are_sessionized_before_any_join_shuffle(large, data_root, plan_of):
    plan = plan_of(Detection.over(large, str(data_root / "sf0.001")).daily_sessions())
    first_shuffle = plan[plan.index("Arguments: hashpartitioning") :]
    assert first_shuffle.startswith("Arguments: hashpartitioning(batch_time")


def test_rank_limit_is_applied_before_shuffle(large, data_root, plan_of):
    plan = plan_of(reports.top_alert_sources(large, str(data_root / "sf0.001")))
    assert "row_number(), 6, Partial" in plan


def make_skewed_rows_and_lookup(session):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    df = session.range(120_000, numPartitions=12).select(
        key, xxhash64("id").alias("payload")
    )
    return df, session.range(10_000).groupBy((col("id") % 5000).alias("key")).count()


def max_partition_share(df):
    partition_ids = df.select("*", spark_partition_id().alias("task")).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_distributes_hot_key_across_partitions(large, how):
    df, lookup_df = make_skewed_rows_and_lookup(large)
    assert max_partition_share(df.join(lookup_df, "key", how)) > 1 / 3
    assert max_partition_share(skew_join(df, lookup_df, ["key"], how)) < 1 / 10


def test_chained_skew_joins_on_same_key_both_split_hot_partition(large):
    df, lookup_df = make_skewed_rows_and_lookup(large)
    joined_df = skew_join(
        skew_join(df, lookup_df, ["key"], "left_semi"), lookup_df, ["key"], "left"
    )
    assert max_partition_share(joined_df) < 1 / 10


@pytest.mark.parametrize(("burst", "longest_slice"), [(SECONDS_PER_DAY, 300), (240, 1)])
def test_timeline_distributes_hot_key_across_partitions(large, burst, longest_slice):
    large.conf.set(LONGEST_SLICE_OPTION, longest_slice)
    df, _ = make_skewed_rows_and_lookup(large)
    df = df.withColumn("at", from_seconds(pmod("payload", lit(burst))))
    ordered_df = Timeline(["key"], "at").with_previous(df, "payload")
    assert max_partition_share(ordered_df.select("previous.payload")) < 1 / 10


def test_skew_join_matches_join_keys_of_different_types(large):
    df = large.range(5).selectExpr("CAST(id AS INT) key")
    assert skew_join(df, large.range(5).toDF("key"), ["key"]).count() == 5


def test_sessions_with_null_personnel_id_do_not_cause_skew(large):
    large.conf.set("spark.sql.adaptive.enabled", "false")
    df, _ = make_skewed_rows_and_lookup(large)
    time_columns = dict.fromkeys(["start_ts", "finish_ts"], moment(at("09:00")))
    sessions_df = df.withColumns(time_columns | {"personnel_id": nullif("key", lit(0))})
    presence_df = large.range(9).selectExpr(
        "id personnel_id", "'1403/12/20' jalali_date"
    )
    assert max_partition_share(with_presence(sessions_df, presence_df)) < 1 / 10


def test_throttle_scales_to_two_years_of_runs_for_one_source(spark):
    num_runs = 260_000
    source = {name: lit("A") for name in SOURCE_KEY}
    alerts_df = spark.range(num_runs).withColumns(
        source | {"run_time": from_seconds(col("id") * 240)}
    )
    throttled_df = throttle(
        alerts_df,
        create_empty_df(spark, SMS_STATE_LAYOUT.columns),
        timedelta(minutes=50),
    )
    assert collect_rows(
        throttled_df.groupBy("is_sms", "held_back").count()
    ) == to_multiset(
        [(1, 0, 1), (1, 12, num_runs // 13 - 1), (0, 0, num_runs - num_runs // 13)]
    )
