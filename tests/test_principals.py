"""Tests for principals and their privileges over time, using hand-computed expected rows."""

import random
from datetime import timedelta

from tests.support import at, to_multiset, record, collect_rows, stage_figures


def member(group, name, member_type="user    ", privilege=None):
    return "db1", name, member_type, privilege, None, group


def make_change(
    change_id,
    time,
    principal_id,
    name,
    is_sysadmin,
    change_type="ALTER",
    principal_type="U",
):
    return (
        change_id,
        time,
        change_type,
        "db1",
        principal_id,
        name,
        principal_type,
        is_sysadmin,
    )


def generate_long_names(count):
    """Generate random 200-character names that resist compression."""
    return [random.Random(n).randbytes(100).hex().upper() for n in range(count)]


def test_nested_groups_use_shortest_path_and_ignore_cycles(ask):
    edges = [
        ("top", "mid"),
        ("mid", "top"),
        ("mid", "low"),
        ("top", "Low"),
        ("low", "ann"),
        ("low", None),
    ]
    result = ask(
        "nested_group_members",
        server_principals=[("db1", 1, "top", "G", None), ("db1", 2, "empty", "G", 1)],
        group_members=[member(*edge) for edge in edges * 2],
    )
    assert collect_rows(result.drop("instance", "group_name")) == to_multiset(
        [("MID", 1), ("LOW", 1), ("ANN", 2)]
    )


def test_nested_groups_are_not_collected_to_driver(spark, ask):
    names = generate_long_names(2000)
    memberships = [
        member(*edge) for name in names for edge in (("top", name), (name, "ann"))
    ]
    principals = [("db1", 1, "top", "G", 1)]
    with stage_figures(spark, "resultSize") as result_sizes:
        result = ask(
            "nested_group_members",
            server_principals=principals,
            group_members=memberships,
        )
        result = collect_rows(result.groupBy("depth").count())
    assert result == to_multiset([(1, 2000), (2, 1)])
    assert max(result_sizes) < sum(map(len, names)) / 2


def test_accounts_and_grants_are_not_collected_to_driver(spark, ask):
    names = generate_long_names(2000)
    tables = {
        "audit_log": [record(at("09:00"), login=name) for name in names],
        "server_principals": [("db1", 1, "top", "G", 1)],
        "group_members": [member("top", name) for name in names],
    }
    with stage_figures(spark, "resultSize") as result_sizes:
        result = collect_rows(
            ask("candidate_effective_rights", **tables).groupBy("granted_by").count()
        )
    assert result == to_multiset([("TOP", 2000)])
    assert max(result_sizes) < sum(map(len, names)) / 2


def test_effective_rights_select_sysadmin_grant_by_depth_then_name(ask):
    groups = [("b", 1), ("c", 1), ("a", 1), ("plain", 0), ("unsure", None)]
    edges = [("a", "b"), ("b", "ann"), ("c", "ann"), ("unsure", "cy"), ("b", "own")]
    result = ask(
        "candidate_effective_rights",
        audit_log=[
            record(at("09:00"), login=name)
            for name in ("ann", "bob", "cy", "di", "own")
        ]
        * 2,
        server_principals=[
            ("db1", n, name, "G", flag) for n, (name, flag) in enumerate(groups)
        ]
        + [("db1", 8, "own", "S", 1), ("db1", 9, "di", "R", 1)],
        group_members=[
            member(*edge) for edge in [*edges, ("plain", "bob", None, "admin")]
        ],
    )
    assert collect_rows(result.drop("instance")) == to_multiset(
        [
            ("ANN", 1, "sysadmin", "B", 1),
            ("OWN", 1, "sysadmin", "OWN", 0),
            ("BOB", 1, "non_admin", None, None),
            ("CY", 1, "unknown", None, None),
            ("DI", 1, "uncatalogued", None, None),
        ]
    )


def test_access_review_includes_masked_accounts_and_excludes_nested_groups(ask):
    result = ask(
        "sysadmin_access_review",
        audit_log=[record(at("09:00"), login="bob")] * 2,
        server_principals=[
            ("db1", 1, "ann", "U", 1),
            ("db1", 2, "g", "G", 1),
            ("db1", 3, "bob", "U", 0),
        ],
        group_members=[
            member("g", "bob", None),
            member("g", "ann"),
            member("g", "inner", "group   "),
        ],
        known_admins=[("Ann", None, None)],
    )
    assert collect_rows(result.drop("instance")) == to_multiset(
        [
            ("ANN", True, True, False, 0, None),
            ("BOB", False, False, True, 1, at("09:00")),
        ]
    )


def test_history_excludes_superseded_changes_noops_and_dropped_periods(ask):
    changes = [
        make_change(1, at("08:00"), 1, "ann", None),
        make_change(3, at("09:00"), 1, "ann", 1),
        make_change(2, at("09:00"), 1, "overruled", 0),
        make_change(4, at("10:00"), 1, "ann", 1, "DROP"),
        make_change(5, at("11:00"), 1, "ann", 1, "CREATE"),
    ]
    snapshot = [("db1", 1, "ann", "U", None)]
    result = ask(
        "principal_history", server_principals=snapshot, principal_changes=changes * 2
    )
    assert collect_rows(
        result, "version_no", "is_sysadmin", "valid_from", "valid_to"
    ) == to_multiset(
        [
            (1, None, None, at("09:00")),
            (2, 1, at("09:00"), at("10:00")),
            (3, 1, at("11:00"), None),
        ]
    )


def test_login_at_change_time_gets_updated_highest_privilege(ask):
    log = [record(at(time)) for time in ("08:59:59.9", "09:00")]
    log += [record(at("10:00"), login="g")]
    snapshot = [("db1", n, "ann", "U", flag) for n, flag in enumerate([None, 0, 0])]
    snapshot += [("db1", 5, "g", "G", 1)]
    changes = [make_change(1, at("09:00"), 2, "ANN", 1)]
    result = ask(
        "login_rights_as_of",
        audit_log=log * 2,
        server_principals=snapshot,
        principal_changes=changes,
    )
    assert collect_rows(
        result, "logon_time", "principal_id", "is_sysadmin"
    ) == to_multiset(
        [(at("08:59:59"), 1, 0), (at("09:00"), 2, 1), (at("10:00"), None, None)]
    )


def test_temporary_grant_lasts_at_most_one_day_and_persists_across_rename(ask):
    changes = [
        make_change(1, at("09:00"), 1, "ann", 1),
        make_change(2, at("10:00"), 1, "renamed", 1),
        make_change(3, at("09:00", 11), 1, "renamed", None),
        make_change(4, at("09:00"), 2, "bob", 1),
        make_change(5, at("09:00:01", 11), 2, "bob", 0),
    ]
    log = [
        record(time)
        for time in (at("08:59:59"), at("09:00"), at("12:00"), at("09:00", 11))
    ]
    result = ask(
        "temporary_sysadmin_grants", audit_log=log * 2, principal_changes=changes
    )
    assert collect_rows(result) == to_multiset(
        [("db1", 1, at("09:00"), at("09:00", 11), "ANN", 2, 1)]
    )


def test_grantor_is_latest_candidate_before_grant_with_unbounded_lookback(ask):
    log = [
        record(at("09:00", 8), login="ann"),
        record(at("09:00", 9), login="bob"),
        record(at("09:00:00.6"), login="just_after"),
        record(at("10:00"), login="bob"),
    ]
    result = ask(
        "sysadmin_grantors",
        audit_log=log,
        server_principals=[("db1", 1, "bob", "U", 0)],
        principal_changes=[
            make_change(1, at("09:00", 7), 3, "first", 1),
            make_change(2, at("09:00:00.5"), 1, "bob", 1),
            make_change(3, at("10:00:30"), 2, "cy", 1),
        ],
        change_authors=[(3, "Bob"), (3, "Bob"), (2, None)],
    )
    assert collect_rows(
        result, "grantee", "login", "gap_seconds", "traced_to"
    ) == to_multiset(
        [
            ("FIRST", None, None, None),
            ("BOB", "ANN", 2 * 86_400, None),
            ("CY", "BOB", 30, "BOB"),
        ]
    )


def test_roster_drift_excludes_reverted_changes_and_members_still_on_roster(ask):
    result = ask(
        "roster_drift",
        audit_log=[record(at("09:00"))] * 2,
        server_principals=[("db1", 1, "g", "G", 0), ("db1", 2, "bob", "U", 0)],
        group_members=[member("g", "ann"), member("g", "bob")],
        principal_changes=[
            make_change(1, at("08:00"), 1, "g", 1, principal_type="G"),
            make_change(2, at("08:00"), 2, "bob", 1),
            make_change(3, at("09:00"), 2, "bob", 0),
            make_change(4, at("09:00"), 3, "new", 0, "CREATE"),
        ],
    )
    assert collect_rows(result) == to_multiset(
        [("DB1", "ANN", "left", 1, at("09:00")), ("DB1", "NEW", "entered", 0, None)]
    )


def test_large_group_with_many_changes_does_not_cause_join_explosion(ask):
    # A cross join of 20,000 members and 20,000 changes would take hours.
    size, step = 20_000, timedelta(minutes=4)
    result = ask(
        "admin_login_alerts_as_run",
        audit_log=[
            record(at("00:01") + n * step, login=f"user{n}") for n in range(size)
        ],
        group_members=[member("g", f"user{n}") for n in range(size)],
        principal_changes=[
            make_change(n, at("00:04") + n * step, 1, "g", n % 2, principal_type="G")
            for n in range(size)
        ],
    )
    assert collect_rows(result, "run_time") == to_multiset(
        (at("00:04") + n * step,) for n in range(1, size, 2)
    )
