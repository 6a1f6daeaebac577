"""SMS rate limiting, so that a long-running incident doesn't send a message every few minutes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from nightporter.functions.clock import to_date, duration
from nightporter.functions.columns import evaluate_once
from nightporter.operators.sessions import SOURCE_KEY


def _compute_sms_decisions(daily_runs: DataFrame, quiet_period: Column) -> DataFrame:
    """Explode each source's daily ``runs`` into one row per run, flagged with ``is_sms``.

    Each decision depends on the previous one, but a day has few possible outcomes: its first SMS
    must come from one of its earliest runs and determines the rest. The outcomes are therefore
    precomputed for each day independently, and only they are folded sequentially across days.
    """

    def is_due(last_sent: Column, run_time: Column) -> Column:
        return last_sent.isNull() | (run_time >= last_sent + quiet_period)

    def compute_send_times(last_sent: Column) -> Column:
        def append_if_due(acc: Column, run: Column) -> Column:
            due = is_due(element_at(acc, -1), run["run_time"])
            return when(due, array_append(acc, run["run_time"])).otherwise(acc)

        return aggregate("runs", array(last_sent), append_if_due)

    def can_be_first_sms(_: Column, index: Column) -> Column:
        first, previous = (get("runs", i)["run_time"] for i in (0, index - 1))
        return (index == 0) | (previous < first + quiet_period)

    def compute_outcome(first_sms_run: Column) -> Column:
        first = first_sms_run["run_time"]
        return struct(
            first.alias("first"),
            element_at(compute_send_times(first), -1).alias("last"),
        )

    def append_last_sent(acc: Column, day: Column) -> Column:
        last_sent = element_at(acc, -1)
        outcome = get(F.filter(day["ways"], lambda x: is_due(last_sent, x["first"])), 0)
        return concat(acc, array(coalesce(outcome["last"], last_sent)))

    outcomes = transform(F.filter("runs", can_be_first_sms), compute_outcome).alias(
        "ways"
    )
    daily_outcomes = sort_array(collect_list(struct("day", outcomes))).alias("days")
    outcomes_by_source = daily_runs.groupBy(*SOURCE_KEY, "last_message").agg(
        daily_outcomes
    )
    prior_sends = aggregate("days", array("last_message"), append_last_sent).alias(
        "before"
    )
    day_start_state = outcomes_by_source.select(
        *SOURCE_KEY, inline(arrays_zip(col("days.day").alias("day"), prior_sends))
    )
    return (
        daily_runs.join(day_start_state.hint("merge"), [*SOURCE_KEY, "day"])
        .select(
            "*", evaluate_once(sent=array_compact(compute_send_times(col("before"))))
        )
        .select(*SOURCE_KEY, "last_message", "waiting", "sent", inline("runs"))
        .withColumn("is_sms", array_contains("sent", col("run_time")).cast("int"))
    )


def throttle(alerts: DataFrame, state: DataFrame, quiet_period: timedelta) -> DataFrame:
    """Rate-limit SMS for ``alerts``, returning ``is_sms`` and ``held_back`` per source and run.

    ``state`` holds, per source, the ``last_run`` processed, the ``last_message`` time and the count
    of alerts ``waiting`` since then. Already processed runs are skipped, and each output row holds
    the updated ``last_message`` and ``waiting``. Both inputs are read twice.
    """
    daily_runs = (
        alerts.groupBy(*SOURCE_KEY, "run_time")
        .agg(count("*").alias("alerts"))
        .join(state, list(SOURCE_KEY), "left")
        .filter("last_run IS NULL OR run_time > last_run")
        .groupBy(
            *SOURCE_KEY, "last_message", "waiting", to_date("run_time").alias("day")
        )
        .agg(sort_array(collect_list(struct("run_time", "alerts"))).alias("runs"))
    )

    # The running total starts at the state's last SMS; each SMS clears the backlog through its run.
    run_window = Window.partitionBy(*SOURCE_KEY).orderBy("run_time")
    preceding_runs = run_window.rowsBetween(Window.unboundedPreceding, -1)
    is_sms = col("is_sms") == 1
    total = col("total")
    backlog = total - coalesce(F.max(when(is_sms, total)).over(preceding_runs), lit(0))
    last_message = F.max(when(is_sms, col("run_time"))).over(run_window)
    return (
        _compute_sms_decisions(daily_runs, duration(quiet_period))
        .withColumn("total", zeroifnull("waiting") + F.sum("alerts").over(run_window))
        .select(
            *SOURCE_KEY,
            "run_time",
            "alerts",
            "is_sms",
            when(is_sms, backlog - col("alerts")).otherwise(0).alias("held_back"),
            coalesce(last_message, "last_message").alias("last_message"),
            when(is_sms, 0).otherwise(backlog).alias("waiting"),
        )
    )
