"""Streaming jobs for the attendance feed, where corrections can arrive days late."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set

from nightporter.functions.clock import duration
from nightporter.operators import attendance
from nightporter.operators.allow_list import attribute_to_personnel, entries
from nightporter.operators.attendance import WORKING_DAY_KEY
from nightporter.operators.events import EVENT_COLUMNS, parse_events
from nightporter.operators.joins import skew_join
from nightporter.operators.timeline import aggregate_as_of, running_max
from nightporter.sources.schemas import LOGIN_EVENT_SCHEMA
from nightporter.sources.tables import (
    TableLayout,
    Partitioning,
    get_day_partitions,
    get_hour_partitions,
)
from nightporter.streaming.live_job import LiveJob

PRESENCE_LAYOUT = TableLayout(
    {
        "personnel_id": "bigint",
        "jalali_date": "string",
        "in_time": "string",
        "out_time": "string",
        "punches": "bigint",
        "is_open": "boolean",
        "last_recorded_at": "timestamp_ntz",
        "seconds": "array<int>",
        "filing_day": "date",
    },
    Partitioning.by_day("day", "filing_day"),
    sort_by=("personnel_id",),
)
PUNCH_TIMES_LAYOUT = TableLayout(
    {"personnel_id": "bigint", "punch_ts": "timestamp_ntz"},
    Partitioning.by_day("punch_date", "punch_ts"),
)
UNBADGED_LOGINS_LAYOUT = TableLayout(
    LOGIN_EVENT_SCHEMA | {"personnel_id": "bigint"},
    Partitioning.by_hour("login_hour", "logon_time"),
)


def _merge_punches(existing: DataFrame, punches: DataFrame) -> DataFrame:
    """Merge new punches into the existing presence rows.

    Each row stores its distinct punch times (at most 1,440), so the merge is idempotent.
    """
    existing_punches = existing.selectExpr(
        *WORKING_DAY_KEY, "explode(seconds) second", "last_recorded_at recorded_at"
    )
    return (
        existing_punches.unionByName(punches.drop("filing_day"))
        .groupBy(*WORKING_DAY_KEY)
        .agg(
            collect_set("second").alias("seconds"),
            F.min("second").alias("in_second"),
            F.max("second").alias("out_second"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
        .selectExpr("*", "size(seconds) punches", "in_second = out_second is_open")
        .withColumn("filing_day", attendance.filing_day("jalali_date"))
        .transform(attendance.with_clock_times)
    )


class LivePresence(LiveJob):
    """Maintains the ``presence`` table, with one row per person and date.

    A shift with only one distinct punch time is flagged ``is_open``.
    """

    feeds = ("attendance",)

    def source(self) -> DataFrame:
        punches = attendance.normalize_punches(self.inputs.stream("attendance"))
        return punches.withColumn("filing_day", attendance.filing_day("jalali_date"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table("presence", PRESENCE_LAYOUT).merge(batch, _merge_punches)

    def result(self) -> DataFrame:
        return (
            self.table("presence", PRESENCE_LAYOUT).read().drop("seconds", "filing_day")
        )


class UnbadgedLogins(LiveJob):
    """Maintains the ``findings`` table of logins by known administrators with no recent punch.

    A finding is recorded immediately and retracted if a matching punch arrives later.
    """

    feeds = ("audit_log", "attendance")
    punch_lasts = timedelta(hours=12)

    def source(self) -> DataFrame:
        logins = parse_events(self.inputs.stream("audit_log"), self.settings)
        punches = attendance.with_punch_status(self.inputs.stream("attendance"))
        punches = punches.filter("punch_ts IS NOT NULL").select(
            *PUNCH_TIMES_LAYOUT.columns
        )
        return logins.select(*EVENT_COLUMNS).unionByName(
            punches, allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        punches_table = self.table("punches", PUNCH_TIMES_LAYOUT)
        # Filtering on personnel_id lets Spark skip login files; a timestamp_ntz filter would not.
        new_punches = batch.filter("personnel_id IS NOT NULL").select(
            *PUNCH_TIMES_LAYOUT.columns
        )
        # A replayed micro-batch appends duplicates, which don't affect the latest punch time.
        punches_table.append(new_punches.distinct())

        # Only a new punch can clear an existing finding; a new login can match any recent punch.
        event_time = coalesce("logon_time", "punch_ts")
        lookback = duration(self.punch_lasts)
        findings_table = self.table("findings", UNBADGED_LOGINS_LAYOUT)
        window_end = coalesce("logon_time", col("punch_ts") + lookback)
        punch_hours, finding_hours = get_hour_partitions(
            batch, (event_time - lookback, event_time), (event_time, window_end)
        )
        existing_findings = findings_table.read(finding_hours)
        candidates = existing_findings.unionByName(
            self._attributed_logins(batch)
        ).distinct()
        recent_punches = punches_table.read(get_day_partitions(punch_hours))
        punch_times = recent_punches.toDF("personnel_id", "at")
        aggs = {"punch": running_max("at")}
        enriched = aggregate_as_of(
            candidates, punch_times, ["personnel_id"], "logon_time", aggs
        )
        has_recent_punch = col("punch") >= col("logon_time") - lookback
        findings_table.update(
            existing_findings, enriched.filter(~has_recent_punch.eqNullSafe(True))
        )

    def _attributed_logins(self, batch: DataFrame) -> DataFrame:
        """Return the batch's candidate admin logins, with one row per matching person.

        Patterns are evaluated once per distinct (login, client) pair.
        """
        logins = batch.filter("record_id IS NOT NULL").select(*EVENT_COLUMNS)
        join_keys = logins.select("login", "client").distinct()
        personnel = attribute_to_personnel(
            join_keys, entries(self.inputs.read("known_admins")).distinct()
        )
        personnel = personnel.filter("personnel_id IS NOT NULL").distinct()
        return self.detection.possible_admins(
            skew_join(logins, personnel, ["login", "client"])
        )

    def result(self) -> DataFrame:
        return self.table("findings", UNBADGED_LOGINS_LAYOUT).read()
