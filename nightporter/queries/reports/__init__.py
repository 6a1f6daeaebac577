"""Alert reports for incident handling, management and tuning."""

from pyspark.sql import DataFrame, SparkSession

from nightporter.jobs.evidence import write_evidence
from nightporter.models.features import labels
from nightporter.operators import alert_quality, alert_reports, alerts, events, sessions
from nightporter.plans.detection import Detection
from nightporter.sources.scratch import materialize, new_scratch_path


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts from consecutive runs into incidents so related alerts are handled once."""
    detection = Detection.over(spark, data_dir)
    schedule = detection.settings.schedule
    run_sessions = alert_reports.traceable_run_sessions(
        detection.candidates(), schedule
    )
    return alert_reports.group_into_incidents(
        detection.alerts_on(run_sessions), schedule
    )


def alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily alerts by Jalali month, day and instance, with subtotals."""
    return alert_reports.rollup(Detection.over(spark, data_dir).daily_alerts())


def top_alert_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (login, client) pairs per instance by scheduled alert count."""
    return alert_reports.get_top_sources(Detection.over(spark, data_dir).run_alerts())


def alert_followup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return other monitoring modules' events during and shortly after each suspicious session."""
    detection = Detection.over(spark, data_dir)
    monitor_events = detection.inputs.read("monitor_events")
    return alert_reports.find_followup_events(
        detection.daily_verdicts(), monitor_events
    )


def off_hours_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions outside clocked hours or without attendance, per admin and month."""
    return alert_reports.off_hours_by_person(
        Detection.over(spark, data_dir).daily_verdicts()
    )


def alert_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert latency and the number of suspicious logins missed by all runs, per instance."""
    detection = Detection.over(spark, data_dir)
    logins = materialize(detection.distinct_candidates("collected_at"))

    def compute_first_alerts(run_logins: DataFrame) -> DataFrame:
        run_alerts = detection.alerts_on(sessions.sessions(run_logins, "run_time"))
        return alert_quality.find_first_alerts(run_logins, run_alerts)

    return alert_quality.compute_alert_delays(
        compute_first_alerts(sessions.assign_runs(logins, detection.settings)),
        compute_first_alerts(sessions.assign_live_runs(logins, detection.settings)),
    )


def alert_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report false positives by rule, and missed confirmed threats by rule or filter."""
    detection = Detection.over(spark, data_dir)
    read = detection.inputs.read
    daily_sessions = materialize(sessions.daily_sessions(detection.logins()))
    candidates = detection.possible_admins(daily_sessions)
    verdicts = alerts.assign_verdicts(
        candidates, read("known_admins"), detection.presence()
    )
    is_service = events.is_service_login(detection.settings.service_logins)
    return alert_quality.compute_rule_quality(
        daily_sessions, verdicts, labels(read("session_reviews")), is_service
    )


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suspicious session's logins, nearby failed logins and connection activity."""
    evidence = write_evidence(Detection.over(spark, data_dir), new_scratch_path(spark))
    return evidence.read().drop("message")
