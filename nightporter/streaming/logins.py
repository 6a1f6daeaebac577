"""Streaming jobs over possible sysadmin logins: records, new clients and activity sessions."""

from abc import ABC
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    expr,
    lit,
    struct,
    when,
)

from nightporter.functions.clock import duration, collect_timestamps, to_seconds
from nightporter.functions.columns import integer_divide
from nightporter.operators.events import EVENT_COLUMNS, parse_events
from nightporter.operators.joins import skew_join
from nightporter.operators.sessions import SOURCE_KEY, sessions
from nightporter.operators.timeline import Timeline, running_sum
from nightporter.plans.detection import Detection
from nightporter.sources.schemas import LOGIN_EVENT_SCHEMA, LOGIN_SOURCE_SCHEMA
from nightporter.sources.scratch import materialize
from nightporter.sources.tables import (
    DEFAULT_BUCKETS,
    TableLayout,
    Partitioning,
    format_hour_partition,
)
from nightporter.streaming.live_job import LiveJob

_COLLECTED_LOGIN_SCHEMA = LOGIN_EVENT_SCHEMA | {"collected_at": "timestamp_ntz"}
_BY_LOGIN_DATE = Partitioning.by_day("login_date", "logon_time")

# ``batch_id`` records which micro-batch wrote a row, so a retry can identify its own output.
CANDIDATE_LOGINS_LAYOUT = TableLayout(
    _COLLECTED_LOGIN_SCHEMA, _BY_LOGIN_DATE, sort_by=("record_id",)
)
_FIRST_SIGHTING_SCHEMA = _COLLECTED_LOGIN_SCHEMA | {
    "earlier_clients": "bigint",
    "batch_id": "bigint",
}
COUNTED_RECORDS_LAYOUT = TableLayout(
    {"record_id": "bigint", "logon_time": "timestamp_ntz", "batch_id": "bigint"},
    _BY_LOGIN_DATE,
    sort_by=("record_id",),
)
ACTIVITY_SESSIONS_LAYOUT = TableLayout(
    {
        **LOGIN_SOURCE_SCHEMA,
        "start_ts": "timestamp_ntz",
        "finish_ts": "timestamp_ntz",
        "logins": "bigint",
        "batch_id": "bigint",
    },
    Partitioning.by_hour("finish_hour", "finish_ts"),
    sort_by=SOURCE_KEY,
)


class _LoginJob(LiveJob, ABC):
    def source(self) -> DataFrame:
        logins_df = parse_events(self.inputs.stream("audit_log"), self.settings)
        return self.detection.without_services(logins_df).select(
            *EVENT_COLUMNS, "collected_at"
        )


class CandidateLogins(_LoginJob):
    """Appends every possible sysadmin login to ``logins``, deduplicating redelivered records."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = self.detection.possible_admins(batch_df).distinct()
        self.table("logins", CANDIDATE_LOGINS_LAYOUT).append_missing(
            candidates_df, lookup="record_id"
        )

    def result(self) -> DataFrame:
        return self.table("logins", CANDIDATE_LOGINS_LAYOUT).read()


class NewClients(_LoginJob):
    """Appends the first record to arrive for each (login, client) pair to ``first_sightings``.

    Spark's state store holds one row per pair, so only new pairs are emitted. The table is read
    only to count each login's earlier clients, and the scan is pruned to those logins' ``buckets``.
    """

    output_mode = "update"

    def __init__(
        self, detection: Detection, folder: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__(detection, folder)
        login_partitioning = Partitioning.by_hash("login", buckets=buckets)
        self.sightings = self.table(
            "first_sightings",
            TableLayout(_FIRST_SIGHTING_SCHEMA, login_partitioning, ("login",)),
        )

    def source(self) -> DataFrame:
        # current_timestamp() is the micro-batch timestamp, which stays the same on retry.
        logins_df = self.detection.possible_admins(super().source())
        pairs = logins_df.withColumn("seen", current_timestamp()).groupBy(
            "login", "client"
        )
        first_record = F.min(
            struct("collected_at", "record_id", "logon_time", "instance")
        )
        pairs = pairs.agg(
            first_record.alias("first"),
            (F.min("seen") == F.max("seen")).alias("is_new"),
        )
        return pairs.filter("is_new").select("login", "client", "first.*")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.sightings.matching(batch_df, ["login"]).filter(
            col("batch_id") < batch_id
        )
        arrival_timeline = Timeline(["login"], "collected_at", ties=["record_id"])
        ranked_df = arrival_timeline.with_running(
            batch_df, {"place": running_sum(lit(1))}, inclusive=False
        )
        new_clients_df = skew_join(
            ranked_df, existing_df.groupBy("login").count(), ["login"], "left"
        ).withColumns(
            {
                "earlier_clients": expr("zeroifnull(count) + place"),
                "batch_id": lit(batch_id),
            }
        )
        self.sightings.append_missing(new_clients_df, lookup="record_id")

    def result(self) -> DataFrame:
        return self.sightings.read().drop("batch_id")


class ActivitySessions(_LoginJob):
    """Sessionizes each source's logins into ``sessions``, splitting on gaps over ``longest_pause``.

    A late record may extend a session or merge two. ``counted`` tracks already processed records.
    """

    longest_pause = timedelta(minutes=5)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counted_table = self.table("counted", COUNTED_RECORDS_LAYOUT)
        processed_df = counted_table.matching(batch_df, ["record_id"]).filter(
            col("batch_id") < batch_id
        )
        new_logins_df = self.detection.possible_admins(batch_df).distinct()
        new_logins_df = materialize(
            new_logins_df.join(processed_df, "record_id", "left_anti")
        )
        (min_finish_ts,) = collect_timestamps(
            new_logins_df, F.min("logon_time") - duration(self.longest_pause)
        )
        if min_finish_ts is None:
            return
        tagged_logins_df = new_logins_df.withColumn("batch_id", lit(batch_id))
        counted_table.append_missing(tagged_logins_df, "record_id", is_stored=True)

        sessions_table = self.table("sessions", ACTIVITY_SESSIONS_LAYOUT)
        existing_df = sessions_table.read(
            hour
            for hour in sessions_table.partitions()
            if hour >= format_hour_partition(min_finish_ts)
        )
        existing_df = materialize(
            skew_join(
                existing_df,
                new_logins_df.select(*SOURCE_KEY).distinct(),
                SOURCE_KEY,
                "left_semi",
            )
        )
        sessions_table.update(
            existing_df, self._fused(existing_df, new_logins_df, batch_id)
        )

    def _fused(
        self, existing_df: DataFrame, new_logins_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge new logins with the existing sessions.

        Logins within one time bucket of length ``longest_pause`` always share a session, so they
        are pre-aggregated. Each source then adds at most one partial session per bucket to the
        window, regardless of its volume. On retry, a session already written by this micro-batch
        keeps its count, which includes all the partial sessions it overlaps.
        """
        time_bucket = integer_divide(
            to_seconds("logon_time"), int(self.longest_pause.total_seconds())
        )
        partial_sessions_df = existing_df.unionByName(
            sessions(new_logins_df, time_bucket.alias("slot")), allowMissingColumns=True
        )
        source_window = Window.partitionBy(*SOURCE_KEY).orderBy("start_ts")
        prev_finish_ts = F.max("finish_ts").over(
            source_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        committed_count = F.max(when(col("batch_id") == batch_id, col("logins")))
        login_count = coalesce(
            committed_count, F.sum(coalesce("logins", "login_attempts"))
        )
        return (
            partial_sessions_df.withColumn(
                "opens", col("start_ts") > prev_finish_ts + duration(self.longest_pause)
            )
            .withColumn("session", count_if("opens").over(source_window))
            .groupBy(*SOURCE_KEY, "session")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("finish_ts").alias("finish_ts"),
                login_count.alias("logins"),
                F.max(coalesce("batch_id", lit(batch_id))).alias("batch_id"),
            )
        )

    def result(self) -> DataFrame:
        return self.table("sessions", ACTIVITY_SESSIONS_LAYOUT).read().drop("batch_id")
