"""Daily session features for the models. No feature uses data from after the session's day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    lit,
    log2,
    max_by,
    row_number,
    when,
)

from nightporter.functions.clock import to_date, midnight
from nightporter.operators.events import FAILED_LOGIN, LOGIN, parse_events
from nightporter.operators.joins import skew_join
from nightporter.operators.sessions import DAILY_SESSION_KEY, SOURCE_KEY
from nightporter.plans.detection import Detection
from nightporter.sources.scratch import materialize


def is_before(cutoff: date) -> Column:
    return to_date("batch_time") < lit(cutoff)


def build_session_features(detection: Detection) -> DataFrame:
    """Build the daily sessions in a single pass over the log, with two extra per-day features.

    ``failures`` counts the source's failed logins, and ``instances`` counts the instances accessed
    by the same login and client.
    """
    succeeded_at = when(col("action") == LOGIN, col("logon_time"))
    sessions = (
        parse_events(detection.log(), detection.settings, [LOGIN, FAILED_LOGIN])
        .groupBy(midnight("logon_time").alias("batch_time"), *SOURCE_KEY)
        .agg(
            F.min(succeeded_at).alias("start_ts"),
            F.max(succeeded_at).alias("finish_ts"),
            count(succeeded_at).alias("login_attempts"),
            count_if(col("action") == FAILED_LOGIN).alias("failures"),
        )
    )
    # Each window partition has at most one row per instance in the fleet.
    instance_count = count("*").over(
        Window.partitionBy("batch_time", "login", "client")
    )
    candidates = detection.possible_admins(sessions.filter("login_attempts > 0"))
    return materialize(candidates.withColumn("instances", instance_count))


def count_prior_days(
    sessions: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """For each key and day, count the earlier days on which the key had a session."""
    window = Window.partitionBy(*keys).orderBy("batch_time")
    active_days = sessions.select(*keys, "batch_time").distinct()
    return active_days.withColumn(output_col, row_number().over(window) - 1)


def with_prior_day_counts(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add counts of prior active days as ``login_days``, ``client_days`` and ``pair_days``."""
    for output_col, keys in {
        "login_days": ["login"],
        "client_days": ["client"],
        "pair_days": ["login", "client"],
    }.items():
        df = skew_join(
            df, count_prior_days(sessions, keys, output_col), [*keys, "batch_time"]
        )
    return df


def log2_bucket(count_col: str) -> Column:
    """Bucket a count on a log2 scale: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, and so on."""
    return ceil(log2(col(count_col) + 0.75)).cast("int")


def labels(reviews: DataFrame) -> DataFrame:
    """Return each reviewed session's latest verdict as ``label``, ignoring undecided reviews."""
    return (
        reviews.filter(col("is_threat").isNotNull())
        .groupBy(midnight("session_date").alias("batch_time"), *SOURCE_KEY)
        .agg(max_by("is_threat", "review_id").alias("verdict"))
        .select(*DAILY_SESSION_KEY, (col("verdict") == 1).cast("double").alias("label"))
    )
