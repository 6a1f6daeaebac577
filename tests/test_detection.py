"""Tests for the detection rules, one scenario per test."""

from dataclasses import replace

from nightporter import Schedule, Settings
from nightporter.operators.alerts import ALERT_COLUMNS
from tests.support import at, to_multiset, message, record, collect_rows

DAY = "1403/12/20"


def punches(personnel_id, *minutes, date=DAY, recorded_at=None):
    return [(personnel_id, date, minute, recorded_at) for minute in minutes]


def test_unknown_admin_raises_alert_with_description(fleet):
    logins = [
        record(at(clock), login="o'x", client="pc")
        for clock in ("08:00:00.9", "17:30:05")
    ]
    text = "from PC client with O'X login between 08:00:00 and 17:30:05 for 3 times."
    alerts = fleet(audit_log=logins + logins[:1]).daily_alerts()
    assert collect_rows(alerts, *ALERT_COLUMNS) == to_multiset(
        [
            (
                "DB1",
                "AdminLogins",
                at("08:00"),
                "WRN",
                f"Unexpected Login as sysadmin {text}",
                1,
            )
        ]
    )


def test_candidates_exclude_only_confirmed_non_admins_and_service_logins(fleet):
    principals = {
        "plain": ("U", 0),
        "admin": ("U", 1),
        "unsure": ("S", None),
        "role": ("R", 0),
    }
    principals |= {"staff": ("G", 0), "dbas": ("G", 1)}
    members = {
        "member": ("STAFF", "user     "),
        "blank": ("staff", None),
        None: ("staff", None),
    }
    members |= {"chief": ("staff", "admin    "), "dba": ("dbas", "user     ")}
    logins = "plain admin unsure role member blank chief dba corp\\SVC_sql".split()
    detection = fleet(
        audit_log=[record(at("09:00"), login=login) for login in logins]
        + [record(at("09:00"), login="plain", instance="db2")],
        server_principals=[
            ("Db1", n, name, *principals[name]) for n, name in enumerate(principals)
        ],
        group_members=[
            ("db1", name, None, privilege, None, group)
            for name, (group, privilege) in members.items()
        ],
    )
    assert collect_rows(detection.candidates(), "instance", "login") == to_multiset(
        [("DB1", login) for login in ("ADMIN", "UNSURE", "ROLE", "CHIEF", "DBA")]
        + [("DB2", "PLAIN")]
    )


def office(fleet):
    logins = {
        "punctual": ["08:00:00", "16:00:00"],
        "late": ["09:00:00", "16:00:01"],
        "open": ["23:59:59"],
        "early": ["07:59:59"],
        "absent": ["12:00:00"],
        "night": ["00:30:00"],
        "twice": ["20:00:00"],
    }
    log = [
        record(at(clock), login=login)
        for login, times in logins.items()
        for clock in times
    ]
    log += [
        record(at("12:00"), login="punctual", client="pc"),
        record(at("12:00"), login="nobody"),
    ]
    known_admins = [
        (login, personnel_id, "ws_") for personnel_id, login in enumerate(logins)
    ]
    full_day = (480, 960)
    shifts = {
        0: full_day,
        1: full_day,
        2: (480,),
        3: (480, 480),
        5: (1320, 1500),
        6: full_day,
    }
    return fleet(
        audit_log=log,
        known_admins=[*known_admins, ("twice", 6, "%")],
        attendance=[
            row
            for personnel_id, minutes in shifts.items()
            for row in punches(personnel_id, *minutes)
        ],
    )


def test_known_admins_alert_outside_attendance_hours(fleet):
    assert collect_rows(
        office(fleet).daily_alerts(), "login", "verdict"
    ) == to_multiset(
        [(login, "off_hours") for login in ("LATE", "EARLY", "NIGHT", "TWICE", "TWICE")]
        + [(login, "unknown_admin") for login in ("PUNCTUAL", "NOBODY")]
    )


def test_every_session_gets_one_verdict(fleet):
    assert collect_rows(
        office(fleet).daily_verdicts(), "login", "verdict"
    ) == to_multiset(
        [(login, "off_hours") for login in ("LATE", "EARLY", "NIGHT", "TWICE")]
        + [("PUNCTUAL", "expected"), ("OPEN", "expected"), ("ABSENT", "absent")]
        + [("PUNCTUAL", "unknown_client"), ("NOBODY", "unknown_login")]
    )


def test_alert_on_absence_adds_only_absence_alerts(fleet):
    detection = office(fleet)
    strict = replace(detection, settings=Settings(alert_on_absence=True))
    default_alerts = collect_rows(detection.daily_alerts(), "login", "verdict")
    strict_alerts = collect_rows(strict.daily_alerts(), "login", "verdict")
    assert strict_alerts == default_alerts + to_multiset([("ABSENT", "absent")])


def test_overlapping_windows_alert_twice_unless_count_once_is_set(fleet):
    detection = fleet(audit_log=[record(at("00:03:30"))] * 2 + [record(at("00:04:00"))])
    count_once = replace(detection, settings=Settings(count_once=True))
    no_overlap = replace(detection, settings=Settings(schedule=Schedule(10, 10)))

    def collect_attempts(alerts):
        return collect_rows(alerts, "run_time", "login_attempts")

    assert collect_attempts(detection.run_alerts()) == to_multiset(
        [(at("00:04"), 2), (at("00:08"), 3)]
    )
    assert collect_attempts(count_once.run_alerts()) == to_multiset(
        [(at("00:04"), 1), (at("00:08"), 1)]
    )
    assert collect_attempts(count_once.run_alerts_as_known()) == collect_attempts(
        count_once.run_alerts()
    )
    assert collect_attempts(no_overlap.run_alerts()) == to_multiset([(at("00:10"), 3)])


def test_carriage_returns_prevent_known_admin_match_unless_stripped(fleet):
    log = [record(at("09:00"), text=message().replace("\n", "\r\n"))]
    detection = fleet(audit_log=log, known_admins=[("ann", 1, "ws1")])
    assert detection.daily_alerts().count() == 1
    with_stripping = replace(detection, settings=Settings(strip_carriage_returns=True))
    assert with_stripping.daily_alerts().isEmpty()


def test_provider_and_service_logins_are_configurable(fleet):
    log = [
        record(at("09:00"), login=login, provider="MSSQL$RPT")
        for login in ("ann", "robot")
    ]
    detection = fleet(audit_log=[*log, record(at("09:00"), login="bob")])
    custom = replace(
        detection, settings=Settings(provider="MSSQL$RPT", service_logins="x,Robot")
    )
    assert collect_rows(custom.candidates(), "login") == to_multiset([("ANN",)])


def test_session_spanning_new_year_joins_dates_by_lexicographic_range(fleet):
    dates = ["1403/12/30", "1404-01-01", "1404/01/01", "1404/1/1", "1404/01/02"]
    detection = fleet(
        audit_log=[record(at("23:59:30", day=20)), record(at("00:01:00", day=21))],
        known_admins=[("ann", 1, "ws1")],
        attendance=[row for date in dates for row in punches(1, 480, 960, date=date)],
    )
    assert collect_rows(detection.run_alerts(), "run_time") == to_multiset(
        [(at("00:00", day=21),)] + [(at("00:04", day=21),)] * 3
    )


def test_point_in_time_alerts_use_only_data_available_at_run_time(fleet):
    detection = fleet(
        audit_log=[
            record(at("09:03:30"), login="delayed", delay=31),
            *[record(at(clock), login="lent") for clock in ("10:01", "10:05", "10:09")],
            *[record(at(clock), login="known") for clock in ("18:01", "19:01")],
        ],
        server_principals=[("db1", 1, "lent", "U", 0)],
        principal_changes=[
            (1, at("10:08"), "ALTER", "db1", 1, "lent", "U", 1),
            (2, at("10:12"), "ALTER", "db1", 1, "lent", "U", 0),
        ],
        known_admins=[("known", 1, "%")],
        attendance=punches(1, 480) + punches(1, 960, recorded_at=at("19:04")),
    )
    assert collect_rows(
        detection.run_alerts_as_known(), "login", "run_time"
    ) == to_multiset(
        [("DELAYED", at("09:08")), ("LENT", at("10:08")), ("KNOWN", at("19:04"))]
    )
