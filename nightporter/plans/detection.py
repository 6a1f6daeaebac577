"""The detection pipeline from raw tables to alerts, exposing each intermediate stage."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from nightporter.functions.clock import (
    duration,
    collect_timestamps,
    moment,
    second_of_day,
)
from nightporter.functions.jalali import to_jalali
from nightporter.functions.names import canonical_name
from nightporter.operators import (
    alerts,
    attendance,
    catalog,
    events,
    rights,
    roster,
    sessions,
)
from nightporter.settings import DEFAULT_SETTINGS, END_OF_DAY, Settings
from nightporter.sources.inputs import Inputs, Source
from nightporter.sources.periods import ALL_TIME, Period, filter_by_periods
from nightporter.sources.schemas import INGESTED_LOGIN_SCHEMA


@dataclass(frozen=True)
class Detection:
    """The detection pipeline for records created in any of the ``periods``.

    All instances are processed together. The roster filter uses only session grouping keys, so it
    is applied after aggregation: raw logins are pre-aggregated map-side, and only sessions are
    joined.

    If ``ingested_logins`` is set to the path of the ingest job's output table, successful logins
    are read from it instead of being parsed again. That table is already deduplicated.
    """

    inputs: Inputs
    settings: Settings = DEFAULT_SETTINGS
    periods: tuple[Period, ...] = ALL_TIME
    ingested_logins: str | None = None

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Detection:
        """Create a pipeline that reads each input table from ``<data_dir>/<name>.parquet``."""
        return cls(Inputs(spark, data_dir), settings)

    def during(self, periods: Iterable[Period]) -> Detection:
        return replace(self, periods=tuple(periods))

    def between(self, start: datetime | None, end: datetime | None) -> Detection:
        """Return a copy scoped to records created in ``[start, end)``."""
        return self.during([(start, end)])

    def spanning(self, logins: DataFrame) -> Detection:
        """Return a copy scoped to the time range of ``logins``, to scan less attendance data."""
        exclusive_end = F.max("logon_time") + duration(timedelta(seconds=1))
        return self.between(
            *collect_timestamps(logins, F.min("logon_time"), exclusive_end)
        )

    def log(self) -> DataFrame:
        return self.inputs.audit_log(self.periods)

    def audit_records(self) -> DataFrame:
        return self.log().filter(events.is_audit_record(self.settings.provider))

    def logins(self) -> DataFrame:
        """Return all successful logins, without deduplicating re-sent records."""
        if self.ingested_logins is None:
            return events.parse_events(self.log(), self.settings)
        ingested = Source(self.ingested_logins).read(
            self.inputs.spark, INGESTED_LOGIN_SCHEMA
        )
        return filter_by_periods(ingested, "time_created", self.periods).select(
            *INGESTED_LOGIN_SCHEMA
        )

    def distinct_logins(self) -> DataFrame:
        return events.deduplicate_events(self.logins())

    def roster(self) -> DataFrame:
        """Return the known non-sysadmin accounts, re-reading the source tables on each call."""
        read = self.inputs.read
        return roster.build_non_admin_roster(
            read("server_principals"), read("group_members")
        )

    def named_roster(self) -> DataFrame:
        """Return the roster with a ``canonical_name`` built from the configured domain and port."""
        name = canonical_name("instance", self.settings.domain, self.settings.port)
        return self.roster().withColumn("canonical_name", name)

    def without_services(self, df: DataFrame) -> DataFrame:
        return df.filter(~events.is_service_login(self.settings.service_logins))

    def possible_admins(self, df: DataFrame) -> DataFrame:
        """Filter out the logins or sessions of service accounts and known non-sysadmin accounts."""
        return roster.exclude_roster_accounts(self.without_services(df), self.roster())

    def candidates(self) -> DataFrame:
        """Return candidate sysadmin logins, without deduplicating re-sent records."""
        return self.possible_admins(self.logins())

    def distinct_candidates(self, *extra_columns: str) -> DataFrame:
        return events.deduplicate_events(self.candidates(), *extra_columns)

    def candidate_sources(self) -> DataFrame:
        """Return the distinct (instance, login, client) combinations among candidate logins."""
        return self.possible_admins(
            self.logins().select(*sessions.SOURCE_KEY).distinct()
        )

    def in_batches(self, logins: DataFrame) -> DataFrame:
        """Return one row per login and assigned run; ``batch_time`` is the lookback start."""
        return self.with_batch_time(sessions.assign_runs(logins, self.settings))

    def with_batch_time(self, df: DataFrame) -> DataFrame:
        lookback = duration(self.settings.schedule.lookback)
        return df.withColumn("batch_time", col("run_time") - lookback)

    def daily_sessions(self, days: int = 1) -> DataFrame:
        return self.possible_admins(sessions.daily_sessions(self.logins(), days))

    def run_sessions(self) -> DataFrame:
        """Return the sessions for each scheduled run."""
        run_logins = sessions.assign_runs(self.logins(), self.settings)
        return self.possible_admins(sessions.sessions(run_logins, "run_time"))

    def presence(self) -> DataFrame:
        """Return staff presence intervals, applying the date filter in the scan."""
        punches = self.inputs.read("attendance")
        bounds = [bound for period in self.periods for bound in period]
        if bounds and all(bounds):
            dates = (to_jalali(moment(bound)) for bound in (min(bounds), max(bounds)))
            punches = punches.filter(col("jalali_date").between(*dates))
        return attendance.presence(punches)

    def daily_verdicts(self) -> DataFrame:
        known_admins = self.inputs.read("known_admins")
        return alerts.assign_verdicts(
            self.daily_sessions(), known_admins, self.presence()
        )

    def alerts_on(
        self, sessions_df: DataFrame, now: time | str = "run_time"
    ) -> DataFrame:
        """Return alerts for the given sessions; ``now`` is a time of day or a column name."""
        return self._alerts(sessions_df, self.presence(), second_of_day(now))

    def daily_alerts(self, days: int = 1) -> DataFrame:
        return self.alerts_on(self.daily_sessions(days), END_OF_DAY)

    def run_alerts(self) -> DataFrame:
        """Return alerts for each scheduled run, treating late-arriving data as on time."""
        return self.alerts_on(self.run_sessions())

    def run_alerts_as_known(self) -> DataFrame:
        """Return point-in-time alerts from the records, catalog and punches known at each run."""
        read = self.inputs.read
        logins = self.without_services(self.logins())
        if self.settings.count_once:
            logins = events.deduplicate_events(logins, "collected_at")
        live_sessions = sessions.sessions(
            sessions.assign_live_runs(logins, self.settings), "run_time"
        )
        history = catalog.history(read("server_principals"), read("principal_changes"))
        return self._alerts(
            rights.exclude_roster_accounts_as_of(
                live_sessions, "run_time", history, read("group_members")
            ),
            attendance.build_presence_versions(read("attendance")),
            second_of_day("run_time"),
            is_known=expr("known_from <= run_time AND run_time < known_until"),
        )

    def _alerts(
        self,
        sessions_df: DataFrame,
        presence_df: DataFrame,
        now: Column,
        is_known: Column | None = None,
    ) -> DataFrame:
        known_admins = self.inputs.read("known_admins")
        return alerts.raise_alerts(
            sessions_df, known_admins, presence_df, now, self.settings, is_known
        )
