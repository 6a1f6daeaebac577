"""Summary reports on alerts and verdicts, for alert handling and detection tuning."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping,
    min_by,
    unix_date,
    upper,
    when,
)

from nightporter.functions.clock import to_date, duration, to_seconds
from nightporter.functions.columns import integer_divide
from nightporter.functions.jalali import jalali_month, to_jalali
from nightporter.functions.runs import covering_runs
from nightporter.operators.alerts import ABSENT, EXPECTED, MODULE_NAME, OFF_HOURS
from nightporter.operators.events import EVENT_COLUMNS
from nightporter.operators.sessions import DAILY_SESSION_KEY, SOURCE_KEY
from nightporter.operators.timeline import with_range_totals
from nightporter.settings import Schedule


def traceable_run_sessions(logins: DataFrame, schedule: Schedule) -> DataFrame:
    """Build each run's sessions, counting ``new_records`` apart from those an earlier run covered.

    The two counts give the number of distinct records across consecutive runs without storing IDs.
    """
    is_new = col("logon_time") >= col("run_time") - duration(schedule.interval)
    return (
        logins.groupBy(*EVENT_COLUMNS)
        .count()
        .withColumn("run_time", covering_runs("logon_time", schedule))
        .groupBy("run_time", *SOURCE_KEY)
        .agg(
            F.min("logon_time").alias("start_ts"),
            F.max("logon_time").alias("finish_ts"),
            F.sum("count").alias("login_attempts"),
            count_if(is_new).alias("new_records"),
            count_if(~is_new).alias("carried_records"),
        )
    )


def group_into_incidents(alerts: DataFrame, schedule: Schedule) -> DataFrame:
    """Merge alerts on :func:`traceable_run_sessions` from consecutive runs into incidents.

    Each window partition has at most one row per run, so its size is bounded by the schedule rather
    than by log volume.
    """
    session_cols = ["start_ts", "finish_ts", "new_records", "carried_records"]
    run_number = integer_divide(to_seconds("run_time"), schedule.interval_minutes * 60)
    row_number = F.row_number().over(
        Window.partitionBy(*SOURCE_KEY).orderBy("run_time")
    )
    return (
        alerts.groupBy(*SOURCE_KEY, "run_time", *session_cols)
        .count()
        .withColumn("series", run_number - row_number)
        .groupBy(*SOURCE_KEY, "series")
        .agg(
            F.min("run_time").alias("first_run"),
            F.max("run_time").alias("last_run"),
            count("*").alias("runs"),
            F.sum("count").alias("alerts"),
            F.min("start_ts").alias("start_ts"),
            F.max("finish_ts").alias("finish_ts"),
            (F.sum("new_records") + min_by("carried_records", "run_time")).alias(
                "logins"
            ),
        )
        .drop("series")
    )


def rollup(alerts: DataFrame) -> DataFrame:
    """Count alerts per Jalali month, day and instance, with subtotals marked ``ALL``."""
    levels = ["jalali_month", "jalali_date", "instance"]
    grain = (
        when(grouping("instance") == 0, "instance")
        .when(grouping("jalali_date") == 0, "day")
        .when(grouping("jalali_month") == 0, "month")
        .otherwise("total")
    )
    date_cols = {
        "jalali_month": jalali_month("start_ts"),
        "jalali_date": to_jalali("start_ts"),
    }
    measures = {
        "alerts": count("*"),
        "unknown_alerts": count_if(col("personnel_id").isNull()),
        "off_hours_alerts": count("personnel_id"),
        "logins": count_distinct("login"),
        "clients": count_distinct("client"),
    }
    return (
        alerts.withColumns(date_cols)
        .rollup(*levels)
        .agg(
            grain.alias("grain"),
            *[value.alias(name) for name, value in measures.items()]
        )
        .select("grain", *levels, *measures)
        .fillna("ALL", levels)
    )


def get_top_sources(alerts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each instance's ``top_n`` login-client pairs by alert count, with their alert share.

    The instance total is ranked along with its pairs and always comes first. Spark applies the rank
    limit before the shuffle, so no task collects all of an instance's pairs.
    """
    instance_window = Window.partitionBy("instance")
    rank_window = instance_window.orderBy(desc("alerts"), "login", "client")
    return (
        alerts.groupingSets([list(SOURCE_KEY), ["instance"]], *SOURCE_KEY)
        .agg(
            count("*").alias("alerts"),
            count_distinct(to_date("start_ts")).alias("alert_days"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(col("rank") <= top_n + 1)
        .withColumn(
            "alert_share", col("alerts") / F.max("alerts").over(instance_window)
        )
        .filter("rank > 1")
        .selectExpr(
            "instance",
            "rank - 1 place",
            "login",
            "client",
            "alerts",
            "alert_days",
            "alert_share",
        )
    )


def find_followup_events(
    verdicts: DataFrame,
    monitor_events: DataFrame,
    lookahead: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Count the events that other modules reported on each suspicious session's instance.

    The time range runs from the start of the session until ``lookahead`` after its end.
    """
    event_counts = (
        monitor_events.filter(
            "event_source IS NOT NULL AND event_timestamp IS NOT NULL"
        )
        .filter(~col("module_name").eqNullSafe(MODULE_NAME))
        .groupBy(
            upper("event_source").alias("instance"), col("event_timestamp").alias("at")
        )
        .agg(
            count("*").alias("event_count"),
            count_if(col("severity") == "ERR").alias("error_count"),
        )
    )
    suspicious = verdicts.filter(col("verdict") != EXPECTED)
    count_cols = ["event_count", "error_count"]
    return with_range_totals(
        suspicious.select(*DAILY_SESSION_KEY, "verdict", "start_ts", "finish_ts"),
        event_counts,
        ["instance"],
        col("start_ts"),
        col("finish_ts") + duration(lookahead),
        count_cols,
    ).selectExpr(*DAILY_SESSION_KEY, "verdict", *count_cols, "first_at first_event_at")


def off_hours_by_person(verdicts: DataFrame) -> DataFrame:
    """Compute flagged session and day counts and the longest streak per person and Jalali month."""
    count_cols = ["sessions", "off_hours_sessions", "absent_sessions"]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    group_keys = ["personnel_id", "jalali_month"]
    cumulative_flagged = F.sum("flagged").over(
        Window.partitionBy(*group_keys).orderBy("day")
    )
    return (
        verdicts.filter(col("personnel_id").isNotNull())
        .groupBy("personnel_id", to_date("batch_time").alias("day"))
        .agg(
            count("*").alias("sessions"),
            count_if(col("verdict") == OFF_HOURS).alias("off_hours_sessions"),
            count_if(col("verdict") == ABSENT).alias("absent_sessions"),
        )
        .withColumn("jalali_month", jalali_month("day"))
        .withColumn(
            "flagged", expr("CAST(off_hours_sessions + absent_sessions > 0 AS INT)")
        )
        .withColumn("streak", unix_date("day") - cumulative_flagged)
        .groupBy(*group_keys, "streak")
        .agg(*sum_exprs, F.sum("flagged").alias("days"))
        .groupBy(*group_keys)
        .agg(
            *sum_exprs,
            F.sum("days").alias("flagged_days"),
            F.max("days").alias("longest_streak")
        )
    )
