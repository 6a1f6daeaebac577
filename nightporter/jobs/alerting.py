"""Alerting jobs: a single scheduled run, a replay of all runs, and the daily report."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from nightporter.functions.clock import moment
from nightporter.jobs.logon_store import LogonStore
from nightporter.jobs.monitor import SCHEDULED, Monitor, RunRange
from nightporter.operators.events import EVENT_COLUMNS
from nightporter.operators.sessions import sessions
from nightporter.plans.detection import Detection
from nightporter.settings import END_OF_DAY
from nightporter.sources.schemas import ALERT_SCHEMA, RUN_DETAILS_SCHEMA
from nightporter.sources.scratch import materialize
from nightporter.sources.tables import TableLayout, Partitioning, Table

SESSION_ALERTS_LAYOUT = TableLayout(
    ALERT_SCHEMA,
    Partitioning.by_day("alert_date", "event_timestamp"),
    sort_by=("event_source",),
)
RUN_ALERTS_LAYOUT = TableLayout(
    RUN_DETAILS_SCHEMA | ALERT_SCHEMA,
    Partitioning.by_day("run_date", "run_time"),
    sort_by=("run_time",),
)


def execute_scheduled_run(
    detection: Detection, run_time: datetime, store_path: str, monitor: Monitor
) -> DataFrame:
    """Store the logins in a run's lookback window, purge older ones, and append the run's alerts.

    Only instances with a login in this run are updated. Nothing is written if the run has already
    completed. Returns the run's alerts.
    """
    if detection.settings.schedule.last_run_until(run_time) != run_time:
        raise ValueError(f"the schedule has no run at {run_time}")
    detection.inputs.check("known_admins", "attendance")
    if pending_runs := monitor.unfinished(RunRange(run_time, run_time)):
        store = LogonStore(detection.inputs.spark, store_path)
        monitor.report(
            _store_logins_and_detect(detection, run_time, store),
            pending_runs,
            SCHEDULED,
        )
    return monitor.alerts(RunRange(run_time, run_time))


def _store_logins_and_detect(
    detection: Detection, run_time: datetime, store: LogonStore
) -> DataFrame | None:
    settings = detection.settings
    if settings.count_once:
        interval_detection = detection.between(
            run_time - settings.schedule.interval, run_time
        )
        logins_df = interval_detection.distinct_candidates()
    else:
        logins_df = detection.between(
            run_time - settings.schedule.lookback, run_time
        ).candidates()
    run_time_col = moment(run_time).alias("run_time")
    batch_df = materialize(
        detection.with_batch_time(logins_df.select(*EVENT_COLUMNS, run_time_col))
    )
    if batch_df.isEmpty():
        return None
    store.apply(batch_df)
    stored_df = store.table.read(store.table.partitions_of(batch_df))
    return detection.spanning(stored_df).alerts_on(sessions(stored_df, run_time_col))


def replay_schedule(
    detection: Detection, alerts_path: str, format: str = "parquet"
) -> Table:
    """Write alerts for every run whose lookback window overlaps the log, in a single pass."""
    alerts_table = Table(
        detection.inputs.spark, alerts_path, replace(RUN_ALERTS_LAYOUT, format=format)
    )
    alerts_table.append_missing(detection.run_alerts(), lookup="run_time")
    return alerts_table


def get_report_table(spark: SparkSession, path: str, format: str = "parquet") -> Table:
    """Return the daily report table at ``path``."""
    return Table(spark, path, replace(SESSION_ALERTS_LAYOUT, format=format))


def write_daily_report(
    detection: Detection,
    alerts_path: str,
    day: date | None = None,
    format: str = "parquet",
    also_to: Sequence[Table] = (),
) -> Table:
    """Write daily alerts for one day, or every day in the log, overwriting existing reports.

    The same alerts are written to each table in ``also_to`` (see :func:`get_report_table`), with
    only one pass over the inputs.
    """
    alerts_table = get_report_table(detection.inputs.spark, alerts_path, format)
    tables = [alerts_table, *also_to]
    overwrite_partitions = []
    if day:
        start = datetime.combine(day, time.min)
        detection = detection.between(start, start + timedelta(days=1))
        overwrite_partitions = [str(day)]
    elif any(table.partitions() for table in tables):
        overwrite_partitions = alerts_table.partitions_of(
            detection.log().selectExpr("time_created event_timestamp")
        )
    alerts_df = detection.daily_alerts()
    if also_to:
        alerts_df = materialize(alerts_df.select(*ALERT_SCHEMA))
    for table in tables:
        table.replace(alerts_df, overwrite_partitions)
    return alerts_table


def analyze_store(
    detection: Detection,
    alerts_path: str,
    now: time = END_OF_DAY,
    format: str = "parquet",
) -> Table:
    """Append alerts for the current contents of the ``logon_records`` input, if it exists."""
    logons_df = detection.inputs.read_if_present("logon_records")
    alerts_table = Table(
        detection.inputs.spark,
        alerts_path,
        replace(SESSION_ALERTS_LAYOUT, format=format),
    )
    alerts_table.append_missing(
        detection.alerts_on(sessions(logons_df), now), lookup="event_timestamp"
    )
    return alerts_table
