"""Queries for each pipeline stage from the raw log to candidate sysadmin sessions."""

from pyspark.sql import DataFrame, SparkSession

from nightporter.operators import events
from nightporter.operators.events import EVENT_COLUMNS
from nightporter.plans.detection import Detection

_RECORD_COLUMNS = ("record_id", "time_created", "machine_name")


def scan_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitored provider's audit records without parsing their messages."""
    return Detection.over(spark, data_dir).audit_records().select(*_RECORD_COLUMNS)


def wildcard_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit records matching the successful login pattern, including unparseable ones."""
    records = events.with_normalized_text(
        Detection.over(spark, data_dir).audit_records()
    )
    return records.filter(events.has_keys_in_order(events.LOGIN)).select(
        *_RECORD_COLUMNS
    )


def parse_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the time, login, instance and client of each successful login."""
    return Detection.over(spark, data_dir).logins().select(*EVENT_COLUMNS)


def exclude_service_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful logins, excluding the database's own service accounts."""
    detection = Detection.over(spark, data_dir)
    return detection.without_services(detection.logins()).select(*EVENT_COLUMNS)


def candidate_admin_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins, excluding service accounts and each instance's known non-sysadmin accounts."""
    return Detection.over(spark, data_dir).candidates().select(*EVENT_COLUMNS)


def logon_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate candidate sysadmin logins into one session per day, instance, login and client."""
    return Detection.over(spark, data_dir).daily_sessions()


def logon_sessions_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions per scheduled run. Run windows overlap, so a login can appear in two."""
    return Detection.over(spark, data_dir).run_sessions()
