"""Detect unexpected sessions and format them as alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, greatest, least, lit, when

from nightporter.functions.clock import second_of_day, time_of
from nightporter.operators.allow_list import (
    attribute_to_personnel,
    entries,
    with_is_listed,
)
from nightporter.operators.attendance import shift_end, with_presence
from nightporter.settings import DEFAULT_SETTINGS, END_OF_DAY, Settings
from nightporter.sources.scratch import materialize

ALERT_COLUMNS = (
    "event_source",
    "module_name",
    "event_timestamp",
    "severity",
    "description",
    "is_sms",
)

# How alerts appear in the shared monitoring table.
MODULE_NAME = "AdminLogins"
SEVERITY = "WRN"
DESCRIPTION_TEMPLATE = "Unexpected Login as sysadmin from {} client with {} login between {} and {} for {} times."

UNKNOWN_ADMIN = "unknown_admin"
UNKNOWN_LOGIN = "unknown_login"
UNKNOWN_CLIENT = "unknown_client"
ABSENT = "absent"
OFF_HOURS = "off_hours"
EXPECTED = "expected"


def _is_within_shift(now: Column) -> Column:
    """Check that the session starts and finishes within the shift; null without attendance."""
    start = second_of_day("start_ts")
    finish = second_of_day("finish_ts")
    return (least(start, finish) >= col("in_second")) & (
        greatest(start, finish) <= shift_end(now)
    )


def find_entry_violations(
    attributed: DataFrame,
    presences: DataFrame,
    now: Column,
    presence_filter: Column | None = None,
) -> DataFrame:
    """Return one row per violation for each session and ``personnel_id``, with a ``verdict``.

    Each matching allow-list entry is checked independently. A null ``personnel_id`` yields
    ``unknown_admin``. Otherwise, each attendance date on which the session starts or finishes
    outside the shift yields ``off_hours``. A person with no attendance yields no rows.

    ``now`` is the time of day in seconds. ``presence_filter`` restricts which presence records
    are joined to a session.
    """
    is_unknown = col("personnel_id").isNull()
    verdict = when(is_unknown, UNKNOWN_ADMIN).otherwise(OFF_HOURS)
    return (
        with_presence(attributed, presences, presence_filter)
        .filter(is_unknown | ~_is_within_shift(now))
        .select(*attributed.columns, verdict.alias("verdict"))
    )


def assign_verdicts(
    sessions: DataFrame,
    known_admins: DataFrame,
    presences: DataFrame,
    presence_filter: Column | None = None,
) -> DataFrame:
    """Return one row per session, with its ``verdict`` and lowest matching ``personnel_id``.

    A session is expected if any matching person was at work for its whole duration. An open shift
    lasts until the end of the day.
    """
    attributed = attribute_to_personnel(sessions, entries(known_admins).distinct())
    session_attendance = (
        with_presence(attributed, presences, presence_filter)
        .groupBy(*sessions.columns)
        .agg(
            F.min("personnel_id").alias("personnel_id"),
            bool_or(_is_within_shift(second_of_day(END_OF_DAY))).alias("at_work"),
        )
    )
    verdict = (
        when(~col("is_listed"), UNKNOWN_LOGIN)
        .when(col("personnel_id").isNull(), UNKNOWN_CLIENT)
        .when(col("at_work").isNull(), ABSENT)
        .when(col("at_work"), EXPECTED)
        .otherwise(OFF_HOURS)
    )
    return with_is_listed(session_attendance, known_admins).select(
        *sessions.columns, "personnel_id", verdict.alias("verdict")
    )


def with_alert_text(sessions: DataFrame) -> DataFrame:
    """Add the monitoring table columns. ``description`` is null when ``client`` is null."""
    values = (
        col("client"),
        col("login"),
        time_of("start_ts"),
        time_of("finish_ts"),
        col("login_attempts").cast("string"),
    )
    prefix, *literals = map(lit, DESCRIPTION_TEMPLATE.split("{}"))
    parts = [part for pair in zip(values, literals, strict=True) for part in pair]
    return sessions.withColumns(
        {
            "event_source": col("instance"),
            "module_name": lit(MODULE_NAME),
            "event_timestamp": col("start_ts"),
            "severity": lit(SEVERITY),
            "description": concat(prefix, *parts),
            "is_sms": lit(1),
        }
    )


def raise_alerts(
    sessions: DataFrame,
    known_admins: DataFrame,
    presences: DataFrame,
    now: Column,
    settings: Settings = DEFAULT_SETTINGS,
    presence_filter: Column | None = None,
) -> DataFrame:
    """Build alerts for the sessions according to ``settings``, keeping the session columns."""

    def filter_by_verdict(*verdicts: str) -> DataFrame:
        classified = assign_verdicts(sessions, known_admins, presences, presence_filter)
        return classified.filter(col("verdict").isin(*verdicts))

    if settings.count_once:
        absence_verdicts = [ABSENT] if settings.alert_on_absence else []
        violations = filter_by_verdict(
            UNKNOWN_LOGIN, UNKNOWN_CLIENT, OFF_HOURS, *absence_verdicts
        )
    elif settings.alert_on_absence:
        sessions = materialize(sessions)
        violations = find_entry_violations(
            attribute_to_personnel(sessions, known_admins),
            presences,
            now,
            presence_filter,
        )
        violations = violations.unionByName(filter_by_verdict(ABSENT))
    else:
        violations = find_entry_violations(
            attribute_to_personnel(sessions, known_admins),
            presences,
            now,
            presence_filter,
        )
    return with_alert_text(violations)
