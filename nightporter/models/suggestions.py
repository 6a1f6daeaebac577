"""Allow-list suggestions for alerts that analysts repeatedly dismiss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    regexp_replace,
    when,
)

from nightporter.functions.clock import second_of_day
from nightporter.models.features import labels
from nightporter.operators.alerts import find_entry_violations
from nightporter.operators.allow_list import (
    attribute_to_personnel,
    entries,
    with_client_owners,
)
from nightporter.operators.joins import skew_join
from nightporter.operators.sessions import DAILY_SESSION_KEY
from nightporter.plans.detection import Detection
from nightporter.settings import END_OF_DAY
from nightporter.sources.scratch import materialize

_PAIR_KEY = ["login", "client"]
_ENTRY_KEY = ["login", "client_pattern"]


def _exact_pattern() -> Column:
    """Build a pattern that matches only ``client`` by escaping its wildcards with brackets."""
    return regexp_replace("client", r"[%_\[]", "[$0]")


def _series_pattern() -> Column:
    """Build a pattern that matches ``client`` with any digit in place of its trailing digit."""
    return regexp_replace(_exact_pattern(), r"[0-9]\z", "[0-9]")


def _unique_or_null(col_name: str) -> Column:
    return when(F.min(col_name) == F.max(col_name), F.min(col_name))


def _find_trusted_clients(
    sessions: DataFrame, reviews: DataFrame, min_days: int
) -> DataFrame:
    """Return the trusted login-client pairs, each with its proposed ``client_pattern``."""
    is_harmless = col("label") == 0
    pair_stats = (
        sessions.join(labels(reviews), list(DAILY_SESSION_KEY), "left")
        .groupBy(*_PAIR_KEY)
        .agg(
            count("*").alias("sessions"),
            count_if(is_harmless).alias("harmless_sessions"),
            count_distinct(when(is_harmless, col("batch_time"))).alias("harmless_days"),
            F.max("finish_ts").alias("last_seen"),
        )
    )
    threats = reviews.filter("is_threat = 1").select(*_PAIR_KEY, "is_threat").distinct()
    is_trusted = col("is_threat").isNull() & (col("harmless_days") >= min_days)

    # A series has at most ten clients, which bounds each window partition.
    series_window = Window.partitionBy("login", _series_pattern())
    is_trusted_series = (count_if(is_trusted).over(series_window) > 1) & (
        count("is_threat").over(series_window) == 0
    )
    pattern = when(is_trusted_series, _series_pattern()).otherwise(_exact_pattern())
    pairs = pair_stats.join(threats, _PAIR_KEY, "full").withColumn(
        "client_pattern", pattern
    )
    return materialize(pairs.filter(is_trusted))


def _build_proposals(trusted_pairs: DataFrame, known_admins: DataFrame) -> DataFrame:
    """Build one row per entry, assigned to the login's sole owner or else its clients' sole owner."""
    proposals = (
        with_client_owners(trusted_pairs, known_admins)
        .groupBy(*_ENTRY_KEY)
        .agg(
            when(every(col("owners") == 1), _unique_or_null("personnel_id")).alias(
                "of_clients"
            ),
            count("*").alias("clients"),
            F.sum("sessions").alias("sessions"),
            F.sum("harmless_sessions").alias("harmless_sessions"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    login_owners = (
        entries(known_admins)
        .groupBy("login")
        .agg(_unique_or_null("personnel_id").alias("of_login"))
    )
    personnel_id = coalesce("of_login", "of_clients")
    return skew_join(proposals, login_owners, ["login"], "left").select(
        "login",
        personnel_id.alias("personnel_id"),
        "client_pattern",
        personnel_id.isNull().alias("needs_person"),
        *proposals.columns[3:],
    )


def _count_avoided_alerts(
    sessions: DataFrame, proposals: DataFrame, presences: DataFrame
) -> DataFrame:
    """Count the alerts each entry would suppress on unmatched sessions, minus any it would raise."""
    candidate_patterns = explode(
        array_distinct(array(_exact_pattern(), _series_pattern()))
    )
    covered_sessions = skew_join(
        sessions.withColumn("client_pattern", candidate_patterns),
        proposals.select(*_ENTRY_KEY, "personnel_id"),
        _ENTRY_KEY,
    )
    suppressed = covered_sessions.filter("NOT is_matched").selectExpr(
        *_ENTRY_KEY, "1 spared"
    )
    raised = find_entry_violations(
        covered_sessions, presences, second_of_day(END_OF_DAY)
    )
    deltas = suppressed.union(raised.selectExpr(*_ENTRY_KEY, "-1 spared"))
    return deltas.groupBy(*_ENTRY_KEY).agg(F.sum("spared").alias("alerts_spared"))


def suggest_entries(detection: Detection, min_days: int = 2) -> DataFrame:
    """Suggest new entries, each with the daily alerts it would have avoided (``alerts_spared``).

    A login-client pair is trusted if no entry attributes its ``sessions`` to a person, they were
    reviewed as harmless on at least ``min_days`` days, and no review, even a superseded one, marked
    the pair as a threat. Two or more trusted clients in a numbered series are merged into a single
    pattern, unless that pattern would match a threat.

    Only entries with a person can avoid alerts, and they are suggested only if they do. If the
    allow-list doesn't identify the person, the entry is flagged ``needs_person`` for an analyst.
    """
    known_admins, reviews = map(
        detection.inputs.read, ("known_admins", "session_reviews")
    )
    daily_sessions = detection.daily_sessions()
    sessions = materialize(
        attribute_to_personnel(daily_sessions, known_admins, keep_pattern=True)
        .groupBy(*daily_sessions.columns)
        .agg(
            (count("client_pattern") > 0).alias("is_matched"),
            (count("personnel_id") > 0).alias("is_explained"),
        )
    )
    trusted_pairs = _find_trusted_clients(
        sessions.filter("NOT is_explained"), reviews, min_days
    )
    proposals = materialize(_build_proposals(trusted_pairs, known_admins))
    avoided_alerts = _count_avoided_alerts(sessions, proposals, detection.presence())
    scored = skew_join(proposals, avoided_alerts, _ENTRY_KEY, "left").fillna(
        {"alerts_spared": 0}
    )
    return scored.filter("needs_person OR alerts_spared > 0")
