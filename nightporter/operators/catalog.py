"""Track the change history of each instance's catalog of principals.

A *version* is a principal's full state plus the timestamp and ID of the change that produced it.
Both are null in the initial snapshot, so it sorts before every change. Drops are kept as tombstone
versions so that an older, late-arriving change can't restore the principal.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, when

from nightporter.functions.clock import moment
from nightporter.operators.timeline import Timeline, running_max, running_sum

PRINCIPAL_KEY = ("server_name", "principal_id")
STATE_COLUMNS = ("principal_name", "principal_type", "is_sysadmin")


def get_initial_versions(principals: DataFrame) -> DataFrame:
    return principals.selectExpr(
        *PRINCIPAL_KEY,
        "CAST(NULL AS TIMESTAMP_NTZ) changed_at",
        "CAST(NULL AS BIGINT) change_id",
        "false is_dropped",
        *STATE_COLUMNS,
    )


def get_change_versions(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        *PRINCIPAL_KEY,
        "changed_at",
        "change_id",
        "change_kind = 'DROP' is_dropped",
        *STATE_COLUMNS,
    )


def get_latest_versions(versions: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return each principal's latest version, regardless of row order or duplicates."""
    latest = F.max(struct("changed_at", "change_id", "is_dropped", *STATE_COLUMNS))
    grouped = versions.groupBy(*PRINCIPAL_KEY, *extra_keys).agg(latest.alias("newest"))
    return grouped.select("*", "newest.*").drop("newest")


def filter_existing_principals(latest_versions: DataFrame) -> DataFrame:
    return latest_versions.filter("NOT is_dropped").select(
        *PRINCIPAL_KEY, *STATE_COLUMNS
    )


def build_current_catalog(principals: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the catalog with all changes applied."""
    versions = get_initial_versions(principals).unionByName(
        get_change_versions(changes)
    )
    return filter_existing_principals(get_latest_versions(versions))


def _build_validity_periods(
    principals: DataFrame, changes: DataFrame, tracked_value: Column
) -> DataFrame:
    """Build maximal periods in which a principal exists with the same non-null ``tracked_value``.

    Each period carries its initial state and is emitted by the transition that closes it. A
    sentinel drop at ``datetime.max`` is therefore added to close each principal's last period.
    """
    min_ts = moment(datetime.min)
    max_ts = moment(datetime.max)
    versions = get_initial_versions(principals).unionByName(
        get_change_versions(changes)
    )
    sentinel_drops = versions.withColumns(
        {"changed_at": max_ts, "is_dropped": lit(True)}
    )
    states = get_latest_versions(
        versions.unionByName(sentinel_drops), coalesce("changed_at", min_ts).alias("at")
    ).select(
        *PRINCIPAL_KEY,
        "at",
        *STATE_COLUMNS,
        when(~col("is_dropped"), tracked_value).alias("trait"),
    )

    timeline = Timeline(PRINCIPAL_KEY, "at")
    transitions = timeline.with_previous(states, "trait").filter(
        "NOT trait <=> previous.trait"
    )
    aggregates = {
        "opening": running_max(struct("at", *STATE_COLUMNS)),
        "opened": running_sum(col("trait").isNotNull().cast("int")),
    }
    return (
        timeline.with_running(transitions, aggregates, inclusive=False)
        .filter("previous.trait IS NOT NULL")
        .select(
            *PRINCIPAL_KEY,
            col("opened").cast("int").alias("version_no"),
            *[f"opening.{name}" for name in STATE_COLUMNS],
            nullif("opening.at", min_ts).alias("valid_from"),
            nullif("at", max_ts).alias("valid_to"),
        )
    )


def history(principals: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per principal and state period, numbered by ``version_no``.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded.
    """
    return _build_validity_periods(principals, changes, struct(*STATE_COLUMNS))


def build_sysadmin_periods(principals: DataFrame, changes: DataFrame) -> DataFrame:
    """Build continuous sysadmin periods in :func:`history` format. A rename doesn't end one."""
    return _build_validity_periods(
        principals, changes, when(col("is_sysadmin") == 1, True)
    )
