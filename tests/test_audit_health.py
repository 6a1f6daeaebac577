"""Test the audit feed and logon store reports against hand-computed expected rows."""

from datetime import date

from tests.support import at, to_multiset, message, record, collect_rows


def test_funnel_counts_rows_remaining_after_each_filter(ask):
    cases = [
        {"provider": "other"},
        {"text": None},
        {"client": ""},
        {"login": "corp\\svc_sql"},
    ]
    log = [
        record(at("09:00"), **overrides) for overrides in [*cases, {"login": "bob"}, {}]
    ]
    principals = [("db1", 1, "bob", "U", 0)]
    result_df = ask(
        "audit_filter_funnel", audit_log=log * 2, server_principals=principals
    )
    assert collect_rows(result_df) == to_multiset(
        [(date(2025, 3, 10), "machine", 12, 10, 8, 6, 4, 2)]
    )


def test_field_profiling_ignores_first_line_and_carriage_returns(ask):
    texts = ["first:1\nKey:é\r\nkey:\r\nno key:2\nKEY:É:x", "\nkey:É", None]
    log = [record(at("09:00"), text=text, provider="any") for text in texts]
    result_df = ask("audit_message_fields", audit_log=log * 2)
    assert collect_rows(result_df) == to_multiset([("any", "key", 2, 1, 1, 3, 3)])


def test_gap_must_exceed_one_hour_at_second_precision(ask):
    log = [record(at(time), text=None) for time in ("08:00", "09:00:00.9", "10:00:01")]
    result_df = ask(
        "audit_silence_gaps", audit_log=[*log, record(at("09:30"), provider="other")]
    )
    assert collect_rows(result_df) == to_multiset(
        [("machine", at("09:00"), at("10:00:01"), 3601)]
    )


def test_coverage_assigns_status_to_every_registered_or_observed_source(ask):
    providers = ("mssql$node", "MSSQLSERVER", "MSSQL$NEW", "Backup")
    result_df = ask(
        "audit_coverage",
        audit_log=[record(at("09:00:00.5"), provider=name) for name in providers] * 2,
        server_instances=[
            (n, "Machine", n, None, None) for n in ("node", "mssqlserver", "idle")
        ],
    )
    observed_stats = 1, at("09:00:00.5")
    assert collect_rows(result_df.drop("machine_name")) == to_multiset(
        [
            ("MSSQL$NODE", "watched", *observed_stats),
            ("MSSQLSERVER", "unwatched", *observed_stats),
            ("MSSQL$NEW", "unregistered", *observed_stats),
            ("MSSQL$IDLE", "silent", 0, None),
        ]
    )


def test_run_includes_records_collected_exactly_at_run_time(ask):
    log = [
        record(at("09:03"), delay=delay) for delay in (-9, 60, 60.5, 300, 300.5, 1741)
    ]
    assert collect_rows(
        ask("late_login_loss", audit_log=log * 2).drop("instance")
    ) == to_multiset([(5, 6, 2, 2, 2), (10, 6, 1, 1, 4), (30, 6, 1, 0, 5)])


def test_message_is_ambiguous_only_when_field_values_conflict(ask):
    # Simulate log injection by appending a forged line to each message.
    texts = [f"{message()}\nhost_name:{forged}" for forged in ("decoy", "WS1", "")]
    result_df = ask(
        "ambiguous_login_messages",
        audit_log=[record(at("09:00"), text=t) for t in texts],
    )
    assert collect_rows(result_df, "client", "field", "claims") == to_multiset(
        [("DECOY", "client", ["DECOY", "WS1"])]
    )


TIED_LATEST_RECORDS = [
    record(at("09:03:00.1"), record_id=9, instance="early"),
    record(at("09:03:00.2"), record_id=2, instance="won"),
    record(at("09:03:00.2"), record_id=1, instance="lost"),
]


def test_latest_login_per_batch_is_chosen_by_subsecond_time_then_record_id(ask):
    result_df = ask(
        "batch_sizes",
        audit_log=[*TIED_LATEST_RECORDS * 2, record(at("09:04"), instance="lost")],
    )
    assert collect_rows(result_df.drop("machine_name")) == to_multiset(
        [(at("08:59"), 6, 3, "WON", 4), (at("09:03"), 7, 3, "LOST", 4)]
    )


def test_latest_login_per_machine_considers_only_candidates(ask):
    log = [*TIED_LATEST_RECORDS, record(at("10:00"), login="corp\\svc_agent")]
    result_df = ask("newest_event_instance", audit_log=log)
    assert collect_rows(result_df) == to_multiset(
        [("machine", at("09:03:00.2"), 2, "WON")]
    )


def test_purge_retains_latest_batch_per_instance_regardless_of_age(ask):
    retained_rows = [(n, at("09:03"), at("01:00"), "A", "DB1", None) for n in (1, 2)]
    retained_rows += [(3, at("09:03", 1), at("09:03", 1), "A", "db1", "PC")]
    stored_rows = [*retained_rows, (4, at("08:59"), at("23:00"), "A", "DB1", "PC")]
    assert collect_rows(
        ask("latest_batch_only", logon_records=stored_rows)
    ) == to_multiset(retained_rows)
