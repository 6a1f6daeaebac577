"""Extract the raw audit records an analyst needs to investigate each suspicious daily session."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from nightporter.functions.clock import duration, midnight, whole_seconds
from nightporter.operators import events
from nightporter.operators.alerts import EXPECTED, assign_verdicts
from nightporter.operators.joins import disable_broadcast, skew_join
from nightporter.operators.sessions import DAILY_SESSION_KEY, SOURCE_KEY, daily_sessions
from nightporter.operators.timeline import Timeline, running_sum
from nightporter.plans.detection import Detection
from nightporter.sources.schemas import LOGIN_SOURCE_SCHEMA
from nightporter.sources.scratch import materialize
from nightporter.sources.tables import TableLayout, Partitioning, Table

EVIDENCE_LAYOUT = TableLayout(
    {
        "batch_time": "timestamp_ntz",
        **LOGIN_SOURCE_SCHEMA,
        "verdict": "string",
        "record_id": "bigint",
        "time_created": "timestamp_ntz",
        "link": "string",
        "place": "int",
        "message": "string",
    },
    Partitioning.by_day("session_date", "batch_time"),
    sort_by=(*SOURCE_KEY, "place"),
)
# In priority order: if a record has several links to a session, only the first is reported.
LINK_TYPES = ["login", "failure", "connection"]
_CASE_COLUMNS = [*DAILY_SESSION_KEY, "verdict"]
_CONNECTION_KEY = ["machine_name", "connection_id"]
_LINK_COLUMNS = ["case_id", "record_id", "time_created"]


def _parse_records(detection: Detection) -> DataFrame:
    """Parse the audit records once, dropping the raw message but keeping redelivered records."""
    records_df = events.with_fields(
        events.with_normalized_text(detection.audit_records(), detection.settings)
    )
    return materialize(
        records_df.select(
            "record_id",
            "time_created",
            whole_seconds("time_created").alias("logon_time"),
            *SOURCE_KEY,
            *_CONNECTION_KEY,
            events.is_event(events.LOGIN).alias("is_login"),
            events.is_event(events.FAILED_LOGIN).alias("is_failure"),
        )
    )


def _find_login_attempts(
    records_df: DataFrame, cases_df: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return the successful and failed logins for each ``case_id``, with the link type's ``rank``."""
    event_time = col("logon_time")
    is_failure = col("is_failure")
    # A failed login shortly before midnight may belong to a session on the next day.
    latest_start = when(is_failure, event_time + duration(lookback)).otherwise(
        event_time
    )
    candidate_days = explode(
        array_distinct(array(midnight(event_time), midnight(latest_start)))
    )
    attempts_df = records_df.filter("is_login OR is_failure").withColumn(
        "batch_time", candidate_days
    )

    event_time = whole_seconds("time_created")
    is_session_login = col("is_login") & (midnight(event_time) == col("batch_time"))
    is_related_failure = is_failure & event_time.between(
        col("start_ts") - duration(lookback), col("finish_ts")
    )
    linked_df = skew_join(
        attempts_df,
        disable_broadcast(cases_df),
        DAILY_SESSION_KEY,
        where=is_session_login | is_related_failure,
    )
    rank = when(is_session_login, LINK_TYPES.index("login")).otherwise(
        LINK_TYPES.index("failure")
    )
    return materialize(
        linked_df.select(*_LINK_COLUMNS, rank.alias("rank"), *_CONNECTION_KEY)
    )


def _link_records_to_cases(
    records_df: DataFrame, cases_df: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return one row per ``case_id`` and evidence record, with the top-priority link's ``rank``."""
    attempts_df = _find_login_attempts(records_df, cases_df, lookback)
    logins_df = attempts_df.filter(col("rank") == LINK_TYPES.index("login"))
    connections_df = logins_df.groupBy("case_id", *_CONNECTION_KEY).agg(
        F.min("time_created").alias("opened_at"),
        min_by("record_id", "time_created").alias("opened_by"),
    )
    # Exclude the login that opened the connection, since it is already linked.
    is_opening_login = expr("time_created = opened_at AND record_id <=> opened_by")
    is_subsequent = (col("time_created") >= col("opened_at")) & ~is_opening_login
    subsequent_df = skew_join(
        records_df,
        disable_broadcast(connections_df),
        _CONNECTION_KEY,
        where=is_subsequent,
    )
    subsequent_df = subsequent_df.select(
        *_LINK_COLUMNS, lit(LINK_TYPES.index("connection"))
    )

    ranked_df = attempts_df.select(*_LINK_COLUMNS, "rank").union(subsequent_df)
    return ranked_df.groupBy(*_LINK_COLUMNS).agg(F.min("rank").alias("rank"))


def _with_messages(
    df: DataFrame, record_ids_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Add the raw ``message`` to each row. Each row's record ID must be in ``record_ids_df``.

    Messages dominate the data volume. Plain joins let the semi join, the deduplication and the
    final join share a single shuffle of the messages by ``record_id``.
    """
    messages_df = log_df.select("record_id", "message")
    messages_df = messages_df.join(
        disable_broadcast(record_ids_df), "record_id", "left_semi"
    ).distinct()
    return messages_df.join(disable_broadcast(df), "record_id")


def write_evidence(
    detection: Detection, path: str, lookback: timedelta = timedelta(minutes=10)
) -> Table:
    """Write evidence for every unexpected daily session, overwriting that day's partition.

    Evidence includes the session's logins, failed logins from the same source between ``lookback``
    before the session starts and its end, and all subsequent records on its logins' connections.
    Each row includes the raw message and its chronological position (``place``).
    """
    records_df = _parse_records(detection)
    sessions_df = detection.possible_admins(
        daily_sessions(records_df.filter("is_login"))
    )
    verdicts_df = assign_verdicts(
        sessions_df, detection.inputs.read("known_admins"), detection.presence()
    )
    # Use a surrogate key in place of each case's name columns until its evidence is numbered.
    cases_df = verdicts_df.filter(col("verdict") != EXPECTED).select(
        *_CASE_COLUMNS, "start_ts", "finish_ts"
    )
    cases_df = materialize(
        cases_df.withColumn("case_id", monotonically_increasing_id())
    )
    links_df = _link_records_to_cases(records_df, cases_df, lookback)
    timeline = Timeline(["case_id"], "time_created", ties=["record_id"])
    numbered_df = materialize(
        timeline.with_running(links_df, {"place": running_sum(lit(1))})
    )

    enriched_df = skew_join(numbered_df, disable_broadcast(cases_df), ["case_id"])
    evidence_df = _with_messages(
        enriched_df, numbered_df.select("record_id"), detection.audit_records()
    )
    table = Table(detection.inputs.spark, path, EVIDENCE_LAYOUT)
    table.replace(evidence_df.withColumn("link", lit(LINK_TYPES)[col("rank")]))
    return table
