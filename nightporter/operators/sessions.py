"""Sessions: the logins of one login, from one client, on one instance, within one period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window

from nightporter.functions.clock import midnight, time_of
from nightporter.functions.jalali import to_jalali
from nightporter.functions.runs import covering_runs, first_covering_run
from nightporter.operators.events import deduplicate_events
from nightporter.settings import Settings

SOURCE_KEY = ("instance", "login", "client")
DAILY_SESSION_KEY = ("batch_time", *SOURCE_KEY)


def sessions(
    logins: DataFrame, *period: str | Column, copies: str | None = None
) -> DataFrame:
    """One row per period and source, with its first and last login and its number of rows.

    ``copies`` names a column that says for how many rows each one stands. The aggregate is partial,
    so a source that floods the log shuffles one row per task.
    """
    return logins.groupBy(*period, *SOURCE_KEY).agg(
        F.min("logon_time").alias("start_ts"),
        F.max("logon_time").alias("finish_ts"),
        (F.sum(copies) if copies else count("*")).alias("login_attempts"),
    )


def daily_sessions(logins: DataFrame, days: int = 1) -> DataFrame:
    """Sessions per calendar day, or per block of ``days`` counted from 1970, as ``batch_time``."""
    start = (
        midnight("logon_time")
        if days == 1
        else window("logon_time", f"{days} days")["start"]
    )
    return sessions(logins.withColumn("batch_time", start), "batch_time")


def assign_runs(events: DataFrame, settings: Settings) -> DataFrame:
    """One row per event and run that counts it, with ``run_time`` added."""
    if settings.count_once:
        first_run = first_covering_run("logon_time", settings.schedule)
        return deduplicate_events(events).withColumn("run_time", first_run)
    return events.withColumn("run_time", covering_runs("logon_time", settings.schedule))


def assign_live_runs(events: DataFrame, settings: Settings) -> DataFrame:
    """One row per event and run that covers it and by whose time the record had arrived.

    With ``count_once`` that is only the first such run. Re-sent records stay repeated.
    """
    schedule = settings.schedule
    in_runs = events.withColumn("run_time", covering_runs("logon_time", schedule))
    in_runs = in_runs.filter(col("collected_at") <= col("run_time"))
    if not settings.count_once:
        return in_runs
    previous_run = col("run_time") - lit(schedule.interval)
    seen_before = (col("logon_time") < previous_run) & (
        col("collected_at") <= previous_run
    )
    return in_runs.filter(~seen_before)


def with_local_times(rows: DataFrame) -> DataFrame:
    """Add a session's start and finish as the staff clock writes them."""
    return rows.withColumns(
        {
            "start_time": time_of("start_ts"),
            "finish_time": time_of("finish_ts"),
            "start_jalali": to_jalali("start_ts"),
            "finish_jalali": to_jalali("finish_ts"),
        }
    )
