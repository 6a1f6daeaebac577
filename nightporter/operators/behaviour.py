"""Detect signs of stolen or shared credentials without allow-list or attendance data.

Unless stated otherwise, ``logins`` must already be deduplicated.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from nightporter.functions.clock import to_date, duration, seconds_between, to_seconds
from nightporter.functions.columns import evaluate_once, integer_divide
from nightporter.functions.names import extract_machine_name
from nightporter.operators.events import EVENT_COLUMNS
from nightporter.operators.graphs import find_roots
from nightporter.operators.joins import skew_join
from nightporter.operators.roster import ACCOUNT_KEY
from nightporter.operators.sessions import SOURCE_KEY
from nightporter.operators.timeline import (
    Timeline,
    aggregate_as_of,
    running_max,
    with_range_totals,
)
from nightporter.sources.scratch import materialize

HOURS_PER_DAY = 24


def client_switches(
    logins: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find events where a login changes client within ``max_gap`` of its previous event."""
    timeline = Timeline(["login"], "logon_time", ties=["record_id"])
    return (
        timeline.with_previous(logins, "record_id", "client", "logon_time")
        .select(
            *logins.columns,
            col("previous.record_id").alias("previous_record_id"),
            col("previous.client").alias("previous_client"),
            seconds_between("previous.logon_time", "logon_time").alias("gap_seconds"),
        )
        .filter(col("client") != col("previous_client"))
        .filter(col("gap_seconds") <= max_gap.total_seconds())
    )


def instance_sweeps(batches: DataFrame, min_instances: int = 5) -> DataFrame:
    """Find login and client pairs that accessed at least ``min_instances`` instances in a batch.

    Rows are pre-aggregated per instance, so the collected list is bounded by the instance count.
    """
    sweep_key = ["batch_time", "login", "client"]
    per_instance = batches.groupBy(*sweep_key, "instance").agg(
        F.count("*").alias("logins"),
        F.min("logon_time").alias("start_ts"),
        F.max("logon_time").alias("finish_ts"),
    )
    return (
        per_instance.groupBy(*sweep_key)
        .agg(
            sort_array(collect_list("instance")).alias("instances"),
            F.count("*").alias("instance_count"),
            F.sum("logins").alias("logins"),
            F.min("start_ts").alias("start_ts"),
            F.max("finish_ts").alias("finish_ts"),
        )
        .filter(col("instance_count") >= min_instances)
    )


def success_after_failures(
    successes: DataFrame,
    failures: DataFrame,
    lookback: timedelta = timedelta(minutes=10),
    min_failures: int = 5,
) -> DataFrame:
    """Find successful logins preceded by at least ``min_failures`` failures on the same account.

    With time buckets of length ``lookback``, the relevant failures fall in the success's bucket or
    the previous one. Few accounts reach the threshold across two buckets, so exact counts are
    computed only for their successes. ``failures`` is read three times.
    """
    bucket = integer_divide(to_seconds("logon_time"), int(lookback.total_seconds()))
    candidate_buckets = (
        failures.select(*ACCOUNT_KEY, explode(array(bucket, bucket + 1)).alias("slot"))
        .groupBy(*ACCOUNT_KEY, "slot")
        .count()
        .filter(col("count") >= min_failures)
    )
    candidates = successes.withColumn("slot", bucket)
    candidates = skew_join(
        candidates, candidate_buckets, [*ACCOUNT_KEY, "slot"], "left_semi"
    ).drop("slot")

    def with_failure_count(
        df: DataFrame, keys: tuple[str, ...], name: str
    ) -> DataFrame:
        logon_time = col("logon_time")
        per_second = failures.groupBy(*keys, logon_time.alias("at")).agg(
            F.count("*").alias(name)
        )
        return with_range_totals(
            df, per_second, keys, logon_time - duration(lookback), logon_time, [name]
        )

    flagged = (
        with_failure_count(candidates, ACCOUNT_KEY, "failures")
        .filter(col("failures") >= min_failures)
        .withColumnRenamed("first_at", "first_failure")
    )
    return with_failure_count(flagged, SOURCE_KEY, "same_client_failures").select(
        *successes.columns, "failures", "same_client_failures", "first_failure"
    )


def detect_volume_spikes(
    logins: DataFrame, baseline_days: int = 7, factor: int = 5, min_logins: int = 20
) -> DataFrame:
    """Find days when a login's volume is at least ``factor`` times its trailing daily average."""
    daily = materialize(
        logins.groupBy("login", to_date("logon_time").alias("login_date")).agg(
            F.count("*").alias("logins")
        )
    )
    first_day_with_baseline = daily.select(
        date_add(F.min("login_date"), baseline_days)
    ).scalar()
    date_window = Window.partitionBy("login").orderBy(unix_date("login_date"))
    baseline_total = F.sum("logins").over(date_window.rangeBetween(-baseline_days, -1))
    scaled_count = col("logins") * baseline_days
    return (
        daily.withColumn("previous_logins", coalesce(baseline_total, lit(0)))
        .filter(col("login_date") >= first_day_with_baseline)
        .filter(
            (col("logins") >= min_logins)
            & (scaled_count >= col("previous_logins") * factor)
        )
        .withColumn("ratio", try_divide(scaled_count, "previous_logins"))
    )


def hourly_counts(condition: Column | None = None) -> Column:
    """Aggregate the rows matching ``condition`` into an array of 24 counts, one per ``hour``."""
    hour = col("hour") if condition is None else when(condition, col("hour"))
    return array(*[count_if(hour == value) for value in range(HOURS_PER_DAY)])


def compute_usual_hours(
    logins: DataFrame, cutoff: date, percent: int = 90, min_history_logins: int = 20
) -> DataFrame:
    """Find each login's shortest hour range covering ``percent`` of its events before ``cutoff``.

    ``later_outside`` counts the events on or after ``cutoff`` that fall outside this range.
    """

    def sum_range(
        counts: str, start: Column | int = 0, span: Column | int = HOURS_PER_DAY
    ) -> Column:
        range_counts = F.slice(concat(counts, counts), lit(start) + 1, lit(span))
        return aggregate(
            range_counts, lit(0).cast("long"), lambda acc, count: acc + count
        )

    def find_shortest_range(start: Column) -> Column:
        """Return the shortest qualifying range from ``start`` as a struct that sorts best first."""

        def build_range(span: Column, excluded: Column) -> Column:
            return struct(
                span.alias("span"), excluded.alias("left_out"), start.alias("start")
            )

        def extend_range(acc: Column, count: Column) -> Column:
            meets_coverage = acc["left_out"] * 100 <= col("history_logins") * (
                100 - percent
            )
            extended = build_range(acc["span"] + 1, acc["left_out"] - count)
            return when(meets_coverage, acc).otherwise(extended)

        rotated_counts = F.slice(concat("history", "history"), start + 1, HOURS_PER_DAY)
        return aggregate(
            rotated_counts, build_range(lit(0), col("history_logins")), extend_range
        )

    is_history = col("is_history")
    best_range = array_min(
        transform(sequence(lit(0), lit(HOURS_PER_DAY - 1)), find_shortest_range)
    )
    start = col("best.start")
    span = col("best.span")
    return (
        logins.withColumn("hour", F.hour("logon_time"))
        .withColumn("is_history", to_date("logon_time") < lit(cutoff))
        .groupBy("login")
        .agg(
            hourly_counts(is_history).alias("history"),
            hourly_counts(~is_history).alias("later"),
            count_if(is_history).alias("history_logins"),
        )
        .filter(col("history_logins") >= min_history_logins)
        .select("*", evaluate_once(best=best_range, later_logins=sum_range("later")))
        .select(
            "login",
            "history_logins",
            start.alias("start_hour"),
            span.alias("span_hours"),
            "later_logins",
            (col("later_logins") - sum_range("later", start, span)).alias(
                "later_outside"
            ),
        )
    )


def trace_hop_chains(
    logins: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Trace logins made from a database machine back to the client where the chain began.

    An event's parent is the latest earlier event for the same login on its source machine.
    """
    logins = materialize(logins)
    inbound = logins.groupBy(
        "login",
        extract_machine_name("instance").alias("client"),
        col("logon_time").alias("at"),
    ).agg(F.max("record_id").alias("record_id"))
    visited = logins.select(
        "login", extract_machine_name("instance").alias("client")
    ).distinct()
    outbound = skew_join(logins, visited, ["login", "client"], "left_semi")

    as_of_time = col("logon_time") - duration(timedelta(seconds=1))
    aggregates = {"parent": running_max(struct("at", "record_id"))}
    hops = materialize(
        aggregate_as_of(outbound, inbound, ["login", "client"], as_of_time, aggregates)
        .filter(col("parent.at") >= col("logon_time") - duration(max_gap))
        .selectExpr(*EVENT_COLUMNS, "parent.record_id parent_record_id")
    )
    chains = find_roots(hops.selectExpr("record_id node", "parent_record_id parent"))
    origins = logins.selectExpr("record_id root", "client origin_client")
    chains = skew_join(chains, origins, ["root"]).selectExpr(
        "node record_id", "root root_record_id", "origin_client", "hops"
    )
    return hops.join(chains, "record_id")
