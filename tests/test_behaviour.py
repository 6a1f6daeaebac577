"""Test the login behaviour queries against hand-computed expected rows."""

from datetime import date

from tests.support import at, to_multiset, record, collect_rows


def test_client_switch_is_within_sixty_seconds_with_ties_broken_by_record_id(ask):
    logons = [
        ("09:00:00.9", "a"),
        ("09:00:00.1", "b"),
        ("09:01:00", "a"),
        ("09:02:01", "b"),
    ]
    log = [
        record(at(time), record_id=n, client=client)
        for n, (time, client) in enumerate(logons, 1)
    ]
    result_df = ask("client_switches", audit_log=log * 2)
    columns = "record_id", "previous_record_id", "previous_client", "gap_seconds"
    assert collect_rows(result_df, *columns) == to_multiset(
        [(2, 1, "A", 0), (3, 2, "B", 60)]
    )


def test_sweep_requires_five_instances_in_one_batch(ask):
    log = [record(at("09:03"), instance=name) for name in "dcbaa"] * 2
    result_df = ask(
        "instance_sweeps", audit_log=[*log, record(at("09:04"), instance="é")]
    )
    assert collect_rows(result_df.drop("login", "client")) == to_multiset(
        [(at("09:03"), list("ABCDÉ"), 5, 6, at("09:03"), at("09:04"))]
    )


def test_failure_window_spans_preceding_ten_minutes_including_same_second(ask):
    failure_times = ("08:49:59", "08:50", "08:55", "08:56", "09:00:00.9")
    log = [record(at(time), action="LGIF") for time in failure_times]
    log += [
        record(at("08:57"), action="LGIF", client="other"),
        record(at("09:00")),
        record(at("09:00:01")),
    ]
    result_df = ask("success_after_failures", audit_log=log * 2)
    assert collect_rows(
        result_df, "logon_time", "failures", "same_client_failures", "first_failure"
    ) == to_multiset([(at("09:00"), 5, 4, at("08:50"))])


def test_spike_requires_twenty_logins_five_times_the_mean_and_a_week_of_history(ask):
    counts = {
        ("a", 1): 28,
        ("a", 8): 20,
        ("b", 7): 29,
        ("b", 8): 20,
        ("c", 1): 9,
        ("c", 9): 20,
    }
    counts["d", 9] = 19
    log = [
        record(at("09:00", day), login=name)
        for (name, day), n in counts.items()
        for _ in range(n)
    ]
    assert collect_rows(ask("login_volume_spikes", audit_log=log)) == to_multiset(
        [("A", date(2025, 3, 8), 20, 28, 5.0), ("C", date(2025, 3, 9), 20, 0, None)]
    )


def test_usual_hours_wrap_past_midnight_with_ties_broken_by_count_then_earlier_hour(
    ask,
):
    hours_by_login = {
        "night": [23] * 9 + [0] * 9 + [12] * 2,
        "more": [8] + [9] * 17 + [10] * 2,
        "even": [3, 15] * 10,
        "rare": [9] * 19,
    }
    log = [
        record(at(f"{hour:02}:30"), login=name)
        for name, hours in hours_by_login.items()
        for hour in hours
    ]
    log += [record(at(time, 22), login="night") for time in ("00:00", "01:00")]
    assert collect_rows(ask("usual_login_hours", audit_log=log)) == to_multiset(
        [
            ("NIGHT", 20, 23, 2, 2, 1),
            ("MORE", 20, 9, 2, 0, 0),
            ("EVEN", 20, 3, 13, 0, 0),
        ]
    )


def test_hop_links_to_latest_strictly_earlier_login_within_thirty_minutes(ask):
    hops = [
        ("09:00", "pc1", "a\\node"),
        ("09:00", "pc2", "a"),
        ("09:00", "a", "same_second"),
        ("09:30", "a", "b"),
        ("09:30:01", "a", "too_late"),
        ("09:40", "b", "a"),
    ]
    log = [
        record(at(time), record_id=record_id, client=client, instance=instance)
        for record_id, (time, client, instance) in enumerate(hops, 1)
    ]
    result_df = ask("login_hop_chains", audit_log=log).drop(
        "logon_time", "login", "instance", "client"
    )
    assert collect_rows(result_df) == to_multiset(
        [(4, 2, 2, "PC2", 1), (6, 4, 2, "PC2", 2)]
    )


def test_login_and_client_with_same_name_are_distinct_nodes(ask):
    log = [
        record(at("09:00"), login=login, client=client)
        for login, client in ("bx", "ax", "xa")
    ]
    assert collect_rows(ask("login_client_components", audit_log=log)) == to_multiset(
        [
            (*node, "A", 2, 1)
            for node in (("login", "A"), ("login", "B"), ("client", "X"))
        ]
        + [("login", "X", "X", 1, 1), ("client", "A", "X", 1, 1)]
    )


def test_threat_score_propagates_for_ten_iterations_from_any_threat_review(ask):
    client_score, login_score = 1.0, 0.0
    for _ in range(10):
        client_score, login_score = 0.15 + 0.85 * login_score, 0.85 * client_score
    reviews = [("WS1", 1), ("WS1", 0), ("pc", 1), ("ANN", 1)]
    result_df = ask(
        "threat_proximity",
        audit_log=[record(at("09:00")), record(at("09:00"), login="bob", client="pc")],
        session_reviews=[
            (n, date(2025, 3, 1), "X", "Y", *review) for n, review in enumerate(reviews)
        ],
    )
    assert collect_rows(result_df.drop("node_kind")) == to_multiset(
        [
            ("WS1", True, client_score),
            ("ANN", False, login_score),
            ("BOB", False, 0.0),
            ("PC", False, 0.0),
        ]
    )


def test_heavy_hitter_threshold_is_one_in_two_thousand_rows(ask):
    log = [record(at("09:00"), login="corp\\svc_sql")] * 5996 + [
        record(at("09:00"))
    ] * 3
    result_df = ask(
        "approx_heavy_logins", audit_log=[*log, record(at("09:00"), login="rare")]
    )
    assert collect_rows(result_df) == to_multiset(
        [
            ("login", "CORP\\SVC_SQL", 5996, 6000),
            ("login", "ANN", 3, 6000),
            ("client", "WS1", 6000, 6000),
        ]
    )


def test_first_client_occurrence_is_chosen_by_arrival_time_then_record_id(ask):
    log = [
        record(at("09:00"), record_id=5, client="a"),
        record(at("09:00"), record_id=4, client="b"),
        record(at("08:00"), record_id=1, client="a", delay=7200),
        record(at("11:00"), record_id=2, client="c"),
        record(at("07:00"), record_id=3, client="c", instance="cleared"),
    ]
    principals = [("cleared", 1, "ann", "U", 0)]
    result_df = ask(
        "stream_new_clients", audit_log=log * 2, server_principals=principals
    )
    assert collect_rows(result_df, "record_id", "earlier_clients") == to_multiset(
        [(4, 0), (5, 1), (2, 2)]
    )


def test_spray_requires_ten_distinct_logins_collected_by_run_time(ask):
    log = [record(at("09:03"), action="LGIF", login=f"user{n % 9}") for n in range(10)]
    log += [
        record(
            at("09:03"), action="LGIF", login="corp\\svc_sql", instance="db2", delay=300
        )
    ]
    result_df = ask("stream_failed_login_sprays", audit_log=log * 2)
    assert collect_rows(result_df) == to_multiset([(at("09:08"), "WS1", 11, 10, 2)])


def test_streaming_presence_wraps_and_deduplicates_punch_times(ask):
    punches = [
        (1, "1403/12/20", minute, at("09:00", day))
        for minute, day in ((480, 10), (-1, 13))
    ]
    punches += [
        (2, "soon", 5, None),
        (2, "soon", 1445, None),
        (None, "soon", 5, None),
        (3, "x", None, None),
    ]
    assert collect_rows(
        ask("stream_attendance_presence", attendance=punches)
    ) == to_multiset(
        [
            (1, "1403/12/20", "08:00:00", "23:59:00", 2, False, at("09:00", 13)),
            (2, "soon", "00:05:00", "00:05:00", 1, True, None),
        ]
    )
