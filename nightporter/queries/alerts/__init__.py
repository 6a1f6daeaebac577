"""Alert queries: the daily report, a single scheduled run and a replay of the full schedule."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightporter.jobs import alerting
from nightporter.jobs.catch_up import CatchUpJob
from nightporter.jobs.logon_store import LogonStore
from nightporter.jobs.monitor import Monitor
from nightporter.operators.alerts import ALERT_COLUMNS, OFF_HOURS, UNKNOWN_ADMIN
from nightporter.plans.detection import Detection
from nightporter.settings import Settings
from nightporter.sources.scratch import new_scratch_path
from nightporter.streaming.alerts import LiveDetection
from nightporter.streaming.replay import replay

HARDENED_SETTINGS = Settings(
    strip_carriage_returns=True, count_once=True, alert_on_absence=True
)


def admin_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report of unknown administrators, unknown clients and off-hours logins."""
    return alerting.write_daily_report(
        Detection.over(spark, data_dir), new_scratch_path(spark)
    ).read()


def unknown_admin_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alerts for sessions that the allow-list does not attribute to a person."""
    alerts = Detection.over(spark, data_dir).daily_alerts()
    return alerts.filter(col("verdict") == UNKNOWN_ADMIN).select(*ALERT_COLUMNS)


def off_hours_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alerts for known administrators who logged in outside their clocked hours."""
    alerts = Detection.over(spark, data_dir).daily_alerts()
    return alerts.filter(col("verdict") == OFF_HOURS).select(*ALERT_COLUMNS)


def admin_login_alerts_multiday(
    spark: SparkSession, data_dir: str, days: int = 3
) -> DataFrame:
    """Return alerts over multi-day windows, checking each session against every date it spans."""
    return Detection.over(spark, data_dir).daily_alerts(days).select(*ALERT_COLUMNS)


def session_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each daily session, including absences that raise no alert."""
    return Detection.over(spark, data_dir).daily_verdicts()


def admin_login_alert_run(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 3, 21, 0, 4)
) -> DataFrame:
    """Execute one scheduled run against a copy of the logon store and return its alerts."""
    detection = Detection.over(spark, data_dir)
    store_path = new_scratch_path(spark)
    LogonStore(spark, store_path).table.append(detection.inputs.read("logon_records"))
    monitor = Monitor(detection, new_scratch_path(spark), new_scratch_path(spark))
    return alerting.execute_scheduled_run(
        detection, run_time, store_path, monitor
    ).select(*ALERT_COLUMNS)


def admin_login_alerts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for all scheduled runs (four-minute interval, five-minute lookback)."""
    table = alerting.replay_schedule(
        Detection.over(spark, data_dir), new_scratch_path(spark)
    )
    return table.read().select("run_time", *ALERT_COLUMNS)


def admin_login_alerts_hardened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the schedule with ``HARDENED_SETTINGS``: one alert per session, with its verdict."""
    detection = Detection.over(spark, data_dir, HARDENED_SETTINGS)
    return alerting.replay_schedule(detection, new_scratch_path(spark)).read()


def admin_login_alerts_as_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time alerts for each past run, using only the data available to it."""
    alerts = Detection.over(spark, data_dir).run_alerts_as_known()
    return alerts.select("run_time", *ALERT_COLUMNS)


def analyze_logon_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the records in the logon store, without reading the audit log."""
    return alerting.analyze_store(
        Detection.over(spark, data_dir), new_scratch_path(spark)
    ).read()


def _copy_monitor(detection: Detection) -> Monitor:
    events_path, progress_path = (
        new_scratch_path(detection.inputs.spark) for _ in range(2)
    )
    detection.inputs.read("monitor_events").write.parquet(events_path)
    return Monitor(detection, events_path, progress_path)


def resume_alert_runs(
    spark: SparkSession, data_dir: str, stopped_at: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Simulate crash recovery on a copy of the shared monitoring table and return the copy.

    The first catch-up job stops after writing its last week of alerts but before committing its
    progress. A second job resumes from the persisted state and processes all remaining runs.
    """
    detection = Detection.over(spark, data_dir)
    monitor = _copy_monitor(detection)
    interrupted_job = CatchUpJob(detection, monitor)
    interrupted_job.run(until=stopped_at - timedelta(weeks=1))
    if pending_runs := interrupted_job.outstanding(until=stopped_at):
        interrupted_job.write_alerts(pending_runs)
    CatchUpJob(detection, monitor).run()
    return monitor.events.read().select(*ALERT_COLUMNS)


def fill_missed_runs(
    spark: SparkSession,
    data_dir: str,
    live_until: datetime = datetime(2025, 3, 15),
    scheduled_runs: tuple[datetime, ...] = (
        datetime(2025, 3, 21),
        datetime(2025, 3, 21, 0, 8),
    ),
) -> DataFrame:
    """Return a copy of the shared monitoring table after streaming, scheduled and catch-up runs.

    The streaming job runs until ``live_until``. The scheduler then repeats the last run and
    triggers ``scheduled_runs``, and a catch-up job backfills the rest.
    """
    detection = Detection.over(spark, data_dir)
    store_path = new_scratch_path(spark)
    monitor = _copy_monitor(detection)
    job_factory = partial(LiveDetection, monitor=monitor, first_run=datetime.min)
    replay(
        job_factory, detection, new_scratch_path(spark), deliveries=1, until=live_until
    )
    for run_time in (live_until, *scheduled_runs):
        alerting.execute_scheduled_run(detection, run_time, store_path, monitor)
    CatchUpJob(detection, monitor).run()
    return monitor.events.read().select("run_time", "done_by", *ALERT_COLUMNS)
