"""Resolve effective sysadmin rights, including nested groups and point-in-time lookups."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    rtrim,
    struct,
    upper,
    when,
)

from nightporter.functions.clock import (
    duration,
    from_seconds,
    moment,
    seconds_between,
    to_seconds_up,
)
from nightporter.operators import roster
from nightporter.operators.allow_list import with_is_listed
from nightporter.operators.catalog import PRINCIPAL_KEY
from nightporter.operators.graphs import compute_shortest_distances
from nightporter.operators.intervals import interval_join
from nightporter.operators.joins import disable_broadcast, skew_join
from nightporter.operators.roster import ACCOUNT_KEY, GROUP_KEY
from nightporter.operators.timeline import aggregate_as_of, running_max, running_sum
from nightporter.sources.scratch import materialize

_SMALL_TIMELINE_THRESHOLD = 16


def aggregate_account_activity(logins: DataFrame) -> DataFrame:
    """Compute the ``logins`` count and ``last_login`` per instance and login."""
    return logins.groupBy(*ACCOUNT_KEY).agg(
        count("*").alias("logins"), F.max("logon_time").alias("last_login")
    )


def _with_activity(accounts: DataFrame, logins: DataFrame) -> DataFrame:
    return accounts.join(
        aggregate_account_activity(logins), list(ACCOUNT_KEY), "left"
    ).fillna({"logins": 0})


def resolve_nested_members(
    principals: DataFrame, members: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Return each group principal's transitive members (``login``) with their minimum ``depth``.

    Only group-to-group edges are traversed. The far more numerous leaf members, restricted to
    ``accounts`` if given, are joined once at the end.
    """
    memberships = (
        roster.get_memberships(members).toDF("instance", "node", "login").distinct()
    )
    parent_groups = disable_broadcast(
        memberships.selectExpr("instance", "node login").distinct()
    )
    group_edges = skew_join(memberships, parent_groups, ACCOUNT_KEY, "left_semi").toDF(
        "instance", "node", "child"
    )
    origins = roster.get_groups(principals).toDF("instance", "origin")
    nested_groups = compute_shortest_distances(
        origins, materialize(group_edges), scope=["instance"]
    )
    if accounts is not None:
        memberships = skew_join(
            memberships,
            disable_broadcast(accounts.select(*ACCOUNT_KEY)),
            ACCOUNT_KEY,
            "left_semi",
        )
    return (
        skew_join(memberships, disable_broadcast(nested_groups), ["instance", "node"])
        .filter("login <> origin")
        .groupBy("instance", col("origin").alias("group_name"), "login")
        .agg((F.min("depth") + 1).alias("depth"))
    )


def compute_effective_rights(
    logins: DataFrame, principals: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute the ``rights`` and nearest sysadmin grant of each account that logged in."""
    accounts = materialize(aggregate_account_activity(logins).drop("last_login"))
    direct = roster.logins(principals, ["is_sysadmin"]).selectExpr(
        "*", "login group_name", "0 depth"
    )
    inherited = skew_join(
        resolve_nested_members(principals, members, accounts),
        disable_broadcast(roster.get_groups(principals, ["is_sysadmin"]).distinct()),
        GROUP_KEY,
    )
    is_sysadmin = col("is_sysadmin")
    grants = direct.unionByName(inherited).groupBy(*ACCOUNT_KEY)
    grants = grants.agg(
        F.min(when(is_sysadmin == 1, struct("depth", "group_name"))).alias("nearest"),
        bool_and(is_sysadmin.eqNullSafe(0)).alias("is_cleared"),
    )
    rights = (
        when(col("is_cleared").isNull(), "uncatalogued")
        .when(col("nearest").isNotNull(), "sysadmin")
        .when(col("is_cleared"), "non_admin")
        .otherwise("unknown")
    )
    return accounts.join(disable_broadcast(grants), list(ACCOUNT_KEY), "left").select(
        *accounts.columns,
        rights.alias("rights"),
        col("nearest.group_name").alias("granted_by"),
        "nearest.depth",
    )


def build_access_review(
    logins: DataFrame,
    principals: DataFrame,
    members: DataFrame,
    known_admins: DataFrame,
) -> DataFrame:
    """List sysadmin logins and direct members of sysadmin groups, with their login activity.

    ``is_masked`` flags accounts that are also on the non-admin roster and so never raise an alert.
    """
    sysadmins = principals.filter(col("is_sysadmin") == 1)
    user_memberships = roster.get_memberships(
        members.filter(~rtrim("account_type").eqNullSafe("group"))
    )
    indirect = skew_join(
        user_memberships,
        roster.get_groups(sysadmins).distinct(),
        GROUP_KEY,
        "left_semi",
    )
    accounts = (
        roster.logins(sysadmins)
        .selectExpr(*ACCOUNT_KEY, "true is_direct")
        .unionByName(indirect.selectExpr(*ACCOUNT_KEY, "false is_direct"))
        .groupBy(*ACCOUNT_KEY)
        .agg(bool_or("is_direct").alias("is_direct"))
    )
    masked = roster.build_non_admin_roster(principals, members).withColumn(
        "is_masked", lit(True)
    )
    accounts = with_is_listed(accounts, known_admins).join(
        masked, list(ACCOUNT_KEY), "left"
    )
    return _with_activity(accounts.fillna({"is_masked": False}), logins)


def roster_drift(
    logins: DataFrame, old_roster: DataFrame, new_roster: DataFrame
) -> DataFrame:
    """Return the accounts that ``left`` or ``entered`` the roster, with their login activity."""
    changed_accounts = (
        old_roster.withColumn("drift", lit("left"))
        .unionByName(new_roster.withColumn("drift", lit("entered")))
        .groupBy(*ACCOUNT_KEY)
        .agg(F.min("drift").alias("drift"), count("*").alias("rosters"))
        .filter("rosters = 1")
        .drop("rosters")
    )
    return _with_activity(changed_accounts, logins)


def _compute_period_deltas(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the net change (``step``) in the number of open periods per key and time ``at``.

    When one period starts exactly as another ends, the deltas cancel out and no row is returned.
    """
    boundaries = array(
        struct(
            coalesce("valid_from", moment(datetime.min)).alias("at"), lit(1).alias("n")
        ),
        struct(col("valid_to").alias("at"), lit(-1).alias("n")),
    )
    deltas = periods.select(*keys, inline(boundaries)).filter(col("at").isNotNull())
    return deltas.groupBy(*keys, "at").agg(F.sum("n").alias("step")).filter("step <> 0")


def exclude_roster_accounts_as_of(
    df: DataFrame, time_col: str, history: DataFrame, members: DataFrame
) -> DataFrame:
    """Drop rows whose account was on the non-admin roster as of ``time_col``.

    Each non-admin period contributes +1 at its start and -1 at its end, so an account is on the
    roster while the running sum is positive. A group with few deltas has them copied to each of its
    members present in ``df``. A frequently changing group keeps a single timeline, which its
    members' rows are looked up against.
    """
    df = materialize(df)
    period_cols = ["valid_from", "valid_to"]
    non_admins = materialize(roster.filter_non_admins(history))
    open_periods = {"open": running_sum("step")}
    memberships = roster.get_memberships(roster.filter_unprivileged_members(members))
    memberships = skew_join(
        memberships, df.select(*ACCOUNT_KEY).distinct(), ACCOUNT_KEY, "left_semi"
    ).distinct()
    group_deltas = materialize(
        _compute_period_deltas(roster.get_groups(non_admins, period_cols), GROUP_KEY)
    )
    volatile_groups = (
        group_deltas.groupBy(*GROUP_KEY)
        .count()
        .filter(col("count") > _SMALL_TIMELINE_THRESHOLD)
    )

    stable_deltas = skew_join(group_deltas, volatile_groups, GROUP_KEY, "left_anti")
    inherited = skew_join(memberships, stable_deltas, GROUP_KEY).drop("group_name")
    deltas = _compute_period_deltas(
        roster.logins(non_admins, period_cols), ACCOUNT_KEY
    ).unionByName(inherited)
    deltas = deltas.groupBy(*ACCOUNT_KEY, "at").agg(F.sum("step").alias("step"))
    candidates = (
        aggregate_as_of(df, deltas, ACCOUNT_KEY, time_col, open_periods)
        .filter("open = 0")
        .drop("open")
    )
    if volatile_groups.isEmpty():
        return candidates

    volatile_memberships = skew_join(
        memberships, volatile_groups, GROUP_KEY, "left_semi"
    )
    probes = skew_join(
        df.select(*ACCOUNT_KEY, time_col).distinct(), volatile_memberships, ACCOUNT_KEY
    )
    on_roster = aggregate_as_of(
        probes, group_deltas, GROUP_KEY, time_col, open_periods
    ).filter("open > 0")
    return skew_join(
        candidates,
        on_roster.select(*ACCOUNT_KEY, time_col),
        [*ACCOUNT_KEY, time_col],
        "left_anti",
    )


def _build_rights_timeline(history: DataFrame) -> DataFrame:
    """Return each account's ``rights`` effective from each second ``at``, or null if it has none.

    If principals share a name, the highest ``is_sysadmin`` takes precedence, then the lowest ID.
    """
    rank = struct(
        "is_sysadmin", bitwise_not("principal_id").alias("order"), "principal_id"
    )
    periods = materialize(
        roster.logins(
            history, [*PRINCIPAL_KEY, "is_sysadmin", "valid_from", "valid_to"]
        )
        .select(
            *ACCOUNT_KEY,
            struct(*PRINCIPAL_KEY).alias("holder"),
            rank.alias("rights"),
            from_seconds(coalesce(to_seconds_up("valid_from"), lit(0))).alias("start"),
            from_seconds(to_seconds_up("valid_to")).alias("end"),
        )
        .filter("end IS NULL OR start < end")
    )
    transitions = periods.selectExpr(
        *ACCOUNT_KEY, "stack(2, start, rights, end, NULL) AS (at, rights)"
    )
    transitions = transitions.filter(col("at").isNotNull())

    # A principal's periods never overlap, so a period can only span a transition if the name is shared.
    account_names = periods.groupBy(*ACCOUNT_KEY).agg(
        expr("min(holder) <> max(holder) AS is_shared")
    )
    shared_name_periods = skew_join(
        periods, account_names.filter("is_shared"), ACCOUNT_KEY, "left_semi"
    )
    transition_times = transitions.select(*ACCOUNT_KEY, "at").distinct()
    active_periods = interval_join(
        transition_times, shared_name_periods, ACCOUNT_KEY, "at", "start", "end"
    )
    return (
        transitions.unionByName(active_periods.select(*transitions.columns))
        .groupBy(*ACCOUNT_KEY, "at")
        .agg(F.max("rights").alias("rights"))
    )


def with_rights_at_login(logins: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``principal_id`` and ``is_sysadmin`` of the login's own principal as of ``logon_time``."""
    latest_rights = {"held": running_max(struct("at", "rights"))}
    enriched = aggregate_as_of(
        logins,
        _build_rights_timeline(history),
        ACCOUNT_KEY,
        "logon_time",
        latest_rights,
    )
    return enriched.select(
        *logins.columns, "held.rights.principal_id", "held.rights.is_sysadmin"
    )


def find_temporary_grants(
    logins: DataFrame,
    sysadmin_periods: DataFrame,
    max_duration: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find sysadmin grants revoked within ``max_duration``, with login and client counts for each.

    ``logins`` may contain redelivered records: it is cheaper to deduplicate the few that match.
    """
    grants = materialize(
        sysadmin_periods.filter(
            col("valid_to") - col("valid_from") <= duration(max_duration)
        ).selectExpr(
            *PRINCIPAL_KEY,
            "valid_from granted_at",
            "valid_to revoked_at",
            "upper(principal_name) login",
            "upper(server_name) instance",
        )
    )
    grant_key = [*ACCOUNT_KEY, "granted_at", "revoked_at"]
    activity = (
        interval_join(
            logins,
            grants.select(*grant_key).distinct(),
            ACCOUNT_KEY,
            "logon_time",
            *grant_key[2:],
        )
        .groupBy(*grant_key)
        .agg(
            count_distinct("record_id").alias("logins"),
            count_distinct("client").alias("clients"),
        )
    )
    return (
        skew_join(grants, activity, grant_key, "left")
        .fillna(0, ["logins", "clients"])
        .drop("instance")
    )


def find_likely_grantors(logins: DataFrame, sysadmin_periods: DataFrame) -> DataFrame:
    """Match each sysadmin grant to the latest login on its instance as of the grant time.

    The catalog doesn't record who made a change. ``gap_seconds`` is the time from login to grant;
    the smaller it is, the more likely that login is the grantor. ``is_own`` flags grants where that
    login is also the grantee.
    """
    grants = sysadmin_periods.filter("valid_from IS NOT NULL").selectExpr(
        *PRINCIPAL_KEY,
        "valid_from granted_at",
        "upper(principal_name) grantee",
        "upper(server_name) instance",
    )
    latest_login = F.max(
        struct("time_created", "record_id", "logon_time", "login", "client")
    )
    timeline = logins.groupBy("instance", col("time_created").alias("at")).agg(
        latest_login.alias("last")
    )
    return aggregate_as_of(
        grants, timeline, ["instance"], "granted_at", {"last": running_max("last")}
    ).select(
        *PRINCIPAL_KEY,
        "granted_at",
        "grantee",
        *[f"last.{name}" for name in ("logon_time", "record_id", "login", "client")],
        seconds_between("last.time_created", "granted_at").alias("gap_seconds"),
        expr("last.login <=> grantee is_own"),
    )


def with_traced_author(
    grants: DataFrame, changes: DataFrame, authors: DataFrame
) -> DataFrame:
    """Add ``traced_to``, the author of each grant's change, if the separate trace recorded it."""
    grant_key = [*PRINCIPAL_KEY, "granted_at"]
    latest_changes = changes.withColumnRenamed("changed_at", "granted_at").groupBy(
        *grant_key
    )
    latest_changes = latest_changes.agg(F.max("change_id").alias("change_id"))
    author_names = authors.groupBy("change_id").agg(
        F.max(upper("changed_by")).alias("traced_to")
    )
    return grants.join(
        latest_changes.join(author_names, "change_id").drop("change_id"),
        grant_key,
        "left",
    )
