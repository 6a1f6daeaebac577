"""Match possible sysadmin logins to their logouts, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, least, sequence, when

from nightporter.functions.clock import to_date, duration, seconds_between
from nightporter.operators.events import EVENT_COLUMNS, LOGIN, LOGOUT, parse_events
from nightporter.operators.joins import skew_join
from nightporter.operators.timeline import aggregate_as_of, running_min
from nightporter.sources.schemas import LOGIN_EVENT_SCHEMA
from nightporter.sources.scratch import materialize
from nightporter.sources.tables import (
    TableLayout,
    Partitioning,
    get_day_partitions,
    get_hour_partitions,
)
from nightporter.streaming.live_job import LiveJob

_CONNECTION_KEY = ["instance", "connection_id"]

LOGOUTS_LAYOUT = TableLayout(
    {"instance": "string", "connection_id": "string", "logout_time": "timestamp_ntz"},
    Partitioning.by_day("logout_date", "logout_time"),
)
CONNECTIONS_LAYOUT = TableLayout(
    LOGIN_EVENT_SCHEMA
    | {
        "connection_id": "string",
        "logout_time": "timestamp_ntz",
        "duration_seconds": "bigint",
    },
    Partitioning.by_hour("login_hour", "logon_time"),
    sort_by=("instance", "login"),
)


def _close_connections(
    connections_df: DataFrame, logouts_df: DataFrame, max_duration: timedelta
) -> DataFrame:
    """Close each connection at its first logout within ``max_duration``, unless closed earlier."""
    logout_times_df = logouts_df.withColumnRenamed("logout_time", "at")
    aggregations = {"next_logout": running_min("at")}
    is_in_range = col("next_logout") <= col("logon_time") + duration(max_duration)
    return (
        aggregate_as_of(
            connections_df,
            logout_times_df,
            _CONNECTION_KEY,
            "logon_time",
            aggregations,
            backwards=True,
        )
        .withColumn(
            "logout_time", least("logout_time", when(is_in_range, col("next_logout")))
        )
        .withColumn("duration_seconds", seconds_between("logon_time", "logout_time"))
        .drop("next_logout")
    )


def _select_lookup_events(
    batch_df: DataFrame, logout_days: list[str], max_duration: timedelta
) -> DataFrame:
    """Return the distinct logouts, plus the logins that may have ended on one of ``logout_days``.

    Any other login can only be closed by a logout in the same batch, which already supplies the
    connection key.
    """
    event_time = col("logon_time")
    candidate_days = sequence(
        to_date(event_time), to_date(event_time + duration(max_duration))
    )
    may_have_ended = exists(
        candidate_days, lambda day: day.cast("string").isin(logout_days)
    )
    return (
        batch_df.filter(col("connection_id").isNotNull())
        .filter((col("action") == LOGOUT) | may_have_ended)
        .select("action", *_CONNECTION_KEY, "logon_time")
        .distinct()
    )


class AdminConnections(LiveJob):
    """Maintains one row per login in ``connections``; each stays open until its logout arrives.

    ``logouts`` stores every logout so that late-arriving logins can be matched.
    """

    longest_connection = timedelta(hours=12)

    def source(self) -> DataFrame:
        events_df = parse_events(
            self.inputs.stream("audit_log"), self.settings, [LOGIN, LOGOUT]
        )
        return events_df.select("action", *EVENT_COLUMNS, "connection_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = col("logon_time")
        max_duration = duration(self.longest_connection)
        logouts_table = self.table("logouts", LOGOUTS_LAYOUT)
        lookup_df = materialize(
            _select_lookup_events(
                batch_df, logouts_table.partitions(), self.longest_connection
            )
        )
        is_logout = col("action") == LOGOUT
        new_logouts_df = lookup_df.filter(is_logout)
        # A retried micro-batch appends duplicate logouts, which doesn't affect the earliest logout.
        logouts_table.append(
            new_logouts_df.selectExpr(*_CONNECTION_KEY, "logon_time logout_time")
        )

        def filter_by_connection(df: DataFrame, events_df: DataFrame) -> DataFrame:
            return skew_join(
                df,
                events_df.select(*_CONNECTION_KEY).distinct(),
                _CONNECTION_KEY,
                "left_semi",
            )

        # Only a new logout can close an existing connection; any later logout can close a new one.
        logout_lookback = (when(is_logout, event_time - max_duration), event_time)
        login_hours, logout_hours = get_hour_partitions(
            lookup_df, logout_lookback, (event_time, event_time + max_duration)
        )
        connections_table = self.table("connections", CONNECTIONS_LAYOUT)
        existing_df = materialize(
            filter_by_connection(connections_table.read(login_hours), new_logouts_df)
        )
        logins_df = batch_df.filter(col("action") == LOGIN).drop("action")
        new_logins_df = self.detection.possible_admins(logins_df).distinct()
        new_logins_df = new_logins_df.join(
            connections_table.matching(logins_df, ["record_id"]),
            "record_id",
            "left_anti",
        )
        updated_df = _close_connections(
            existing_df.unionByName(new_logins_df, allowMissingColumns=True),
            filter_by_connection(
                logouts_table.read(get_day_partitions(logout_hours)), lookup_df
            ),
            self.longest_connection,
        )
        connections_table.update(existing_df, updated_df)

    def result(self) -> DataFrame:
        return self.table("connections", CONNECTIONS_LAYOUT).read()
