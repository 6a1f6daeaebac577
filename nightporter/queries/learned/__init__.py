"""Queries that train models on historical log data and apply them to later days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from nightporter.models.anomalies import anomaly_scores
from nightporter.models.forecast import HALF_LIFE, forecast_week
from nightporter.models.rhythms import cluster_logins
from nightporter.models.triage import triage
from nightporter.plans.detection import Detection
from nightporter.queries import HISTORY_END
from nightporter.sources.scratch import new_scratch_path


def alert_triage_model(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_END
) -> DataFrame:
    """Predict each post-cutoff session's threat probability from earlier analyst verdicts."""
    return triage(Detection.over(spark, data_dir), cutoff, new_scratch_path(spark))


def session_anomaly_scores(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_END
) -> DataFrame:
    """Score post-cutoff sessions for anomalies without the allow-list, attendance or verdicts."""
    return anomaly_scores(
        Detection.over(spark, data_dir), cutoff, new_scratch_path(spark)
    )


def login_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logins into at most five clusters by daily activity pattern."""
    return cluster_logins(
        Detection.over(spark, data_dir).distinct_logins(), new_scratch_path(spark)
    )


def login_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HISTORY_END,
    half_life: timedelta = HALF_LIFE,
) -> DataFrame:
    """Return forecast and actual daily logins per instance for the week starting at ``cutoff``."""
    return forecast_week(
        Detection.over(spark, data_dir).distinct_logins(), cutoff, half_life
    )
