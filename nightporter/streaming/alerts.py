"""Streaming jobs for continuous detection and SMS alert throttling."""

from abc import ABC
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from nightporter.functions.clock import duration
from nightporter.jobs.logon_store import LogonStore
from nightporter.jobs.monitor import LIVE, Monitor, RunRange
from nightporter.operators.events import parse_events
from nightporter.operators.sessions import SOURCE_KEY, sessions
from nightporter.operators.throttle import throttle
from nightporter.plans.detection import Detection
from nightporter.sources.schemas import LOGIN_SOURCE_SCHEMA
from nightporter.sources.scratch import materialize
from nightporter.sources.tables import DEFAULT_BUCKETS, TableLayout, Partitioning
from nightporter.streaming.run_job import RunJob

SMS_DECISIONS_LAYOUT = TableLayout(
    LOGIN_SOURCE_SCHEMA
    | {
        "run_time": "timestamp_ntz",
        "alerts": "bigint",
        "is_sms": "int",
        "held_back": "bigint",
    },
    Partitioning.by_day("run_date", "run_time"),
)
SMS_STATE_LAYOUT = TableLayout(
    LOGIN_SOURCE_SCHEMA
    | {
        "last_run": "timestamp_ntz",
        "last_message": "timestamp_ntz",
        "waiting": "bigint",
    },
    Partitioning.by_hash(*SOURCE_KEY, buckets=DEFAULT_BUCKETS),
)


class _DetectionRuns(RunJob, ABC):
    def events(self, audit_log_df: DataFrame) -> DataFrame:
        return self.detection.without_services(
            parse_events(audit_log_df, self.settings)
        )

    def candidates(self, events_df: DataFrame) -> DataFrame:
        """Return the candidate logins to count for completed runs, using the current roster."""
        candidates_df = self.detection.possible_admins(events_df)
        return candidates_df.distinct() if self.settings.count_once else candidates_df

    def alerts(self, candidates_df: DataFrame, runs: RunRange) -> DataFrame:
        scoped_detection = self.detection.between(
            runs.first - self.settings.schedule.lookback, runs.last
        )
        return scoped_detection.alerts_on(sessions(candidates_df, "run_time"))


class LiveDetection(_DetectionRuns):
    """Reports every run to a monitor and stores each instance's latest batch in ``logons``.

    Pass a ``monitor`` to share it with scheduled and catch-up runs. Otherwise the job creates its
    own, which writes to the ``alerts`` table. Runs already completed by another job are skipped.
    The job is responsible for all runs from ``first_run`` onward, which defaults to the first run
    with a login in the feed.
    """

    def __init__(
        self,
        detection: Detection,
        folder: str,
        monitor: Monitor | None = None,
        first_run: datetime | None = None,
    ) -> None:
        super().__init__(detection, folder)
        self.monitor = monitor or Monitor(
            detection, f"{folder}/alerts", f"{folder}/progress"
        )
        self.first_run = first_run

    def release(self, events_df: DataFrame, runs: RunRange) -> None:
        if unfinished_runs := self.monitor.unfinished(
            RunRange(self.first_run or runs.first, runs.last)
        ):
            candidates_df = materialize(
                self.detection.with_batch_time(self.candidates(events_df))
            )
            self.logon_store().apply(candidates_df)
            self.monitor.report(self.alerts(candidates_df, runs), unfinished_runs, LIVE)

    def logon_store(self) -> LogonStore:
        return LogonStore(self.inputs.spark, f"{self.folder}/logons")

    def result(self) -> DataFrame:
        return self.monitor.alerts().filter(col("done_by") == LIVE).drop("done_by")


class SmsThrottle(_DetectionRuns):
    """Records in ``decisions``, per source and run, whether alerts are sent by SMS or throttled.

    ``last_messages`` stores each source's last message time and the alerts throttled since then.
    """

    quiet_period = timedelta(hours=1)

    def release(self, events_df: DataFrame, runs: RunRange) -> None:
        alerts_df = materialize(
            self.alerts(self.candidates(events_df), runs).select(
                *SOURCE_KEY, "run_time"
            )
        )
        state_table = self.table("last_messages", SMS_STATE_LAYOUT)
        decisions_df = materialize(
            throttle(
                alerts_df,
                state_table.matching(alerts_df, SOURCE_KEY),
                self.quiet_period,
            )
        )
        self.table("decisions", SMS_DECISIONS_LAYOUT).append_missing(
            decisions_df, "run_time", is_stored=True
        )
        state_table.merge(
            decisions_df.withColumnRenamed("run_time", "last_run"), self._latest_state
        )

    def _latest_state(
        self, existing_df: DataFrame, decisions_df: DataFrame
    ) -> DataFrame:
        """Return the latest state for each source.

        A source is evicted once its quiet period has expired and it has no pending alerts.
        """
        earliest_run = decisions_df.select(F.min("last_run")).scalar()
        in_quiet_period = (
            col("last_message") + duration(self.quiet_period) > earliest_run
        )
        active_df = existing_df.filter(in_quiet_period | (col("waiting") > 0))
        latest_state = F.max(struct("last_run", "last_message", "waiting")).alias(
            "latest"
        )
        states_df = active_df.unionByName(decisions_df.select(*existing_df.columns))
        return (
            states_df.groupBy(*SOURCE_KEY)
            .agg(latest_state)
            .select(*SOURCE_KEY, "latest.*")
        )

    def result(self) -> DataFrame:
        return self.table("decisions", SMS_DECISIONS_LAYOUT).read()
