"""Tests for boundaries, ties and nulls in alert reports, using hand-computed expected rows."""

import random
from datetime import date

from nightporter import Detection
from nightporter.jobs.evidence import write_evidence
from tests.support import (
    at,
    to_multiset,
    message,
    record,
    collect_rows,
    stage_figures,
    without_broadcasts,
    write_fleet,
)


def test_incidents_merge_consecutive_runs_and_deduplicate_shared_records(ask):
    shared = record(at("09:03:30"))
    result = ask(
        "alert_incidents",
        audit_log=[shared, shared, record(at("09:05")), record(at("09:13"))],
    )
    assert collect_rows(result.drop("instance", "login", "client")) == to_multiset(
        [
            (at("09:04"), at("09:08"), 2, 2, at("09:03:30"), at("09:05"), 2),
            (at("09:16"), at("09:16"), 1, 1, at("09:13"), at("09:13"), 1),
        ]
    )


def test_rollup_counts_distinct_names_at_every_grain(ask):
    result = ask(
        "alert_rollup",
        audit_log=[
            record(at("09:00", 20)),
            record(at("09:00", 21)),
            record(at("07:00", 21), login="bob"),
        ],
        known_admins=[("bob", 1, "%")],
        attendance=[(1, "1404/01/01", 480, None)],
    )
    assert collect_rows(result) == to_multiset(
        [
            ("instance", "1403/12", "1403/12/30", "DB1", 1, 1, 0, 1, 1),
            ("instance", "1404/01", "1404/01/01", "DB1", 2, 1, 1, 2, 1),
            ("day", "1403/12", "1403/12/30", "ALL", 1, 1, 0, 1, 1),
            ("day", "1404/01", "1404/01/01", "ALL", 2, 1, 1, 2, 1),
            ("month", "1403/12", "ALL", "ALL", 1, 1, 0, 1, 1),
            ("month", "1404/01", "ALL", "ALL", 2, 1, 1, 2, 1),
            ("total", "ALL", "ALL", "ALL", 3, 2, 1, 2, 1),
        ]
    )


def test_top_sources_break_ties_by_name_and_compute_share_over_all_sources(ask):
    log = [record(at("09:01"), login=login) for login in "éedcba"]
    log += [record(at("09:01", day), login="z") for day in (10, 11)]
    result = ask("top_alert_sources", audit_log=log).drop("instance", "client")
    tied_rows = [(rank, login, 1, 1, 0.125) for rank, login in enumerate("ABCD", 2)]
    assert collect_rows(result) == to_multiset([(1, "Z", 2, 2, 0.25), *tied_rows])


def test_followup_events_use_30_minute_window_and_exclude_own_module(ask):
    times = ("08:59:59.9", "09:00", "09:30", "09:30", "09:30:00.1")
    events = [("db1", None, at(time), "ERR", None, None) for time in times]
    events += [
        ("db1", module, at("09:10"), "err", None, 0)
        for module in ("AdminLogins", "adminlogins")
    ]
    events += [
        ("db1 ", "x", at("09:10"), "ERR", None, 0),
        ("db1", "x", None, "ERR", None, 0),
    ]
    log = [record(at("09:00")), record(at("09:00"), instance="db2")]
    result = ask("alert_followup_events", audit_log=log, monitor_events=events)
    assert collect_rows(
        result, "instance", "event_count", "error_count", "first_event_at"
    ) == to_multiset([("DB1", 4, 3, at("09:00")), ("DB2", 0, 0, None)])


def test_off_hours_streak_resets_on_compliant_day_and_at_month_boundary(ask):
    result = ask(
        "off_hours_by_person",
        audit_log=[record(at("09:00", day)) for day in (17, 18, 19, 20, 21)],
        known_admins=[("ann", 1, "%")],
        attendance=[(1, "1403/12/28", 540, None), (1, "1403/12/29", 541, None)],
    )
    assert collect_rows(result) == to_multiset(
        [(1, "1403/12", 4, 1, 2, 3, 2), (1, "1404/01", 1, 0, 1, 1, 1)]
    )


def test_late_login_is_detected_by_second_run_or_missed(ask):
    delays = {"09:03:59.5": 0, "09:02": 120, "09:03": 61, "09:01": 181}
    log = [record(at(time), delay=delay) for time, delay in delays.items()]
    result = ask(
        "alert_delay",
        audit_log=[*log, *log, record(at("09:00"), delay=999, instance="db2")],
    )
    assert collect_rows(result) == to_multiset(
        [("DB1", 4, 1, 421 / 3, 120, 300, 300), ("DB2", 1, 1, None, None, None, None)]
    )


def test_every_reviewed_session_is_attributed_to_rule_or_filter(ask):
    reviews = [
        ("ANN", 0),
        ("ANN", 1),
        ("ANN", None),
        ("BOB", 1),
        ("CORP\\SVC_SQL", 0),
        ("ann", 0),
    ]
    result = ask(
        "alert_rule_quality",
        audit_log=[
            record(at("09:00"), login=name)
            for name in ("ann", "bob", "cy", "corp\\svc_sql")
        ],
        server_principals=[("db1", 1, "bob", "U", 0)],
        known_admins=[("cy", 1, "%")],
        session_reviews=[
            (review_id, date(2025, 3, 10), "DB1", login, "WS1", verdict)
            for review_id, (login, verdict) in enumerate([*reviews, ("NOBODY", None)])
        ],
    )
    outcomes = [
        ("unknown_login", 1, 1, 0, 1.0, 0.5),
        ("roster", 1, 1, 0, 1.0, 0.5),
        ("service", 1, 0, 1, 0.0, 0.0),
        ("not_parsed", 1, 0, 1, 0.0, 0.0),
        ("absent", 1, 0, 0, None, 0.0),
    ]
    grains = [("instance", "DB1"), ("total", "ALL")]
    assert collect_rows(result) == to_multiset(
        (*grain, *outcome) for grain in grains for outcome in outcomes
    )


def test_evidence_looks_back_across_midnight_and_matches_on_connection_id(ask):
    log = [
        record(at("23:54:59.9", 9), record_id=1, action="LGIF"),
        record(at("23:55", 9), record_id=2, action="LGIF", connection="c"),
        record(at("00:05:00.5"), record_id=3, connection="c"),
        record(at("00:05:00.9"), record_id=4, action="LGIF", connection="c"),
        record(at("00:05:01"), record_id=5, action="LGIF"),
        record(at("00:05:00.4"), record_id=6, text="x\nconnection_id:c"),
        record(at("09:00", 20), record_id=7, text="x\nconnection_id:C"),
    ]
    result = ask("alert_evidence", audit_log=log * 2)
    assert collect_rows(result, "place", "record_id", "link") == to_multiset(
        [(1, 2, "failure"), (2, 3, "login"), (3, 4, "failure"), (4, 7, "connection")]
    )


def test_evidence_shuffles_messages_once_to_join_and_once_to_write(spark, tmp_path):
    # Random padding resists compression, so the messages dominate the shuffle size.
    messages = [
        message(connection="c") + random.Random(n).randbytes(5000).hex()
        for n in range(100)
    ]
    log = [record(at("09:00"), text=text) for text in messages]
    input_dir = write_fleet(tmp_path / "input", audit_log=[*log, log[0]])
    detection = Detection.over(without_broadcasts(spark), input_dir)
    with stage_figures(spark, "shuffleWriteBytes") as shuffle_bytes:
        evidence = write_evidence(detection, str(tmp_path / "evidence"))
    assert collect_rows(evidence.read(), "place", "message") == to_multiset(
        enumerate(messages, 1)
    )
    assert sum(shuffle_bytes) < 2.5 * sum(map(len, messages))


def test_allow_list_entry_gets_first_matching_status(ask):
    allow_list = [
        ("ann", None, "%"),
        ("ANN", None, "%"),
        ("", 1, "a"),
        (None, None, None),
    ]
    allow_list += [
        ("ann", 1, pattern) for pattern in ("ws[", "[]", "%%", "ws1 ", "w_[0-3]")
    ]
    log = [record(at("09:00")), record(at("10:00")), record(at("08:00", 11))]
    result = ask("allow_list_review", audit_log=log, known_admins=allow_list)
    usage_stats = 2, at("08:00", 11)
    assert collect_rows(result.drop("login", "personnel_id")) == to_multiset(
        [
            ("%", 2, *usage_stats, "incomplete"),
            ("A", 1, 0, None, "incomplete"),
            (None, 1, 0, None, "incomplete"),
            ("WS[", 1, 0, None, "bad_pattern"),
            ("[]", 1, 0, None, "bad_pattern"),
            ("%%", 1, *usage_stats, "any_client"),
            ("WS1 ", 1, 0, None, "unused"),
            ("W_[0-3]", 1, *usage_stats, "used"),
        ]
    )


def test_client_has_owner_only_when_exactly_one_person_matches(ask):
    log = [record(at("09:00"), client=client) for client in ("a1", "b1", "c1", "mine")]
    allow_list = [
        (None, 1, "a%"),
        ("x", 1, "[ab]1"),
        ("y", 2, "b1"),
        ("z", 3, "%"),
        ("ann", 4, "mine"),
    ]
    result = ask(
        "client_owners",
        audit_log=[*log, record(at("09:00"), login="bob", client="a1")],
        known_admins=[*allow_list, *allow_list, ("ann", None, "c1")],
    )
    assert collect_rows(result) == to_multiset(
        [("A1", 2, 2, 1, 1), ("B1", 1, 1, 2, None), ("C1", 1, 1, 0, None)]
    )
