"""Queries that replay each streaming job over the stored feeds, including a stop and restart."""

from pyspark.sql import DataFrame, SparkSession

from nightporter.operators.alerts import ALERT_COLUMNS
from nightporter.plans.detection import Detection
from nightporter.sources.scratch import new_scratch_path
from nightporter.streaming.alerts import LiveDetection, SmsThrottle
from nightporter.streaming.attendance import LivePresence, UnbadgedLogins
from nightporter.streaming.connections import AdminConnections
from nightporter.streaming.live_job import LiveJob
from nightporter.streaming.logins import ActivitySessions, CandidateLogins, NewClients
from nightporter.streaming.replay import replay
from nightporter.streaming.sprays import FailedLoginSprays


def _replay_job(
    job_type: type[LiveJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return replay(
        job_type, Detection.over(spark, data_dir), new_scratch_path(spark)
    ).result()


def stream_admin_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's streaming alerts, based on the records that had arrived by its run time."""
    return _replay_job(LiveDetection, spark, data_dir).select(
        "run_time", *ALERT_COLUMNS
    )


def stream_sms_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-limit streaming alerts to one SMS an hour per instance, login and client."""
    return _replay_job(SmsThrottle, spark, data_dir)


def stream_candidate_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated streaming table of candidate sysadmin logins."""
    return _replay_job(CandidateLogins, spark, data_dir)


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize logins using a five-minute inactivity gap rather than run or day boundaries."""
    return _replay_job(ActivitySessions, spark, data_dir)


def stream_new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each candidate sysadmin login on each client."""
    return _replay_job(NewClients, spark, data_dir)


def stream_admin_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each candidate sysadmin login to its logout, if one follows within twelve hours."""
    return _replay_job(AdminConnections, spark, data_dir)


def stream_failed_login_sprays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect password spraying: clients with failures for ten or more distinct logins in a run."""
    return _replay_job(FailedLoginSprays, spark, data_dir)


def stream_attendance_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the presence table from punches and corrections, flagging open shifts."""
    return _replay_job(LivePresence, spark, data_dir)


def stream_unbadged_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins by known administrators with no punch in the preceding twelve hours."""
    return _replay_job(UnbadgedLogins, spark, data_dir)
