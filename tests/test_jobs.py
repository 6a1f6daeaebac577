"""Tests for batch jobs: outputs, preservation of unrelated data, crash recovery and idempotency."""

from dataclasses import replace
from datetime import date, time

import pyarrow.parquet as pq
import pytest

from nightporter.jobs import alerting, ingest
from nightporter.jobs.catch_up import CatchUpJob
from nightporter.jobs.logon_store import LogonStore, archive_logons, read_archived_batch
from nightporter.jobs.monitor import Monitor, RunRange
from nightporter.jobs.principal_catalog import PrincipalCatalog
from nightporter.jobs.summaries import LoginSummary
from nightporter.sources.schemas import INPUT_SCHEMAS, SchemaMismatchError
from tests.stops import stopped_after_write
from tests.support import (
    at,
    to_multiset,
    list_data_files,
    create_df,
    message,
    record,
    collect_rows,
    track_rows_scanned,
    write_table,
)

STORED_LOGONS = [
    (1, at("07:59"), at("08:00"), "OLD", "DB1", "PC"),
    (2, at("07:55"), at("07:56"), "QUIET", "DB2", None),
    (3, at("07:59"), at("08:00"), "QUIET", "DB2", None),
]


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "first"), str(tmp_path / "second")


def list_files_per_path(paths):
    return [list_data_files(path) for path in paths]


def create_monitor(detection, path):
    return Monitor(detection, path, f"{path}-progress")


def run_at(detection, run_time, paths):
    return alerting.execute_scheduled_run(
        detection, run_time, paths[0], create_monitor(detection, paths[1])
    )


def create_seeded_store(detection, path):
    store = LogonStore(detection.inputs.spark, path)
    store.table.append(detection.inputs.read("logon_records"))
    return store


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_retried_run_overwrites_affected_instances_and_alerts_once(
    fleet, paths, writes
):
    log = [
        record(at(clock))
        for clock in ("08:58:59", "08:59:00", "09:03:59.9", "09:04:00")
    ]
    detection = fleet(audit_log=log, logon_records=STORED_LOGONS)
    store = create_seeded_store(detection, paths[0])
    seeded_files = list_data_files(paths[0])
    with stopped_after_write(writes):
        run_at(detection, at("09:04"), paths)

    alerts = run_at(detection, at("09:04"), paths)

    assert collect_rows(alerts, "login", "event_timestamp") == to_multiset(
        [("ANN", at("08:59"))]
    )
    assert collect_rows(store.table.read(), "login", "batch_time") == to_multiset(
        [("ANN", at("08:59"))] * 2 + [("QUIET", at("07:55")), ("QUIET", at("07:59"))]
    )
    (unchanged_file,) = seeded_files & list_data_files(paths[0])
    assert set(
        pq.read_table(f"{paths[0]}/{unchanged_file}")["instance"].to_pylist()
    ) == {"DB2"}


def test_run_without_logins_writes_and_purges_nothing(fleet, paths):
    detection = fleet(audit_log=[record(at("08:00"))], logon_records=STORED_LOGONS)
    create_seeded_store(detection, paths[0])
    files_before = list_files_per_path(paths)
    assert run_at(detection, at("09:04"), paths).isEmpty()
    assert list_files_per_path(paths) == files_before


def test_run_with_schema_mismatch_fails_before_writing(fleet, paths, tmp_path):
    detection = fleet(audit_log=[record(at("09:00"))])
    inputs = detection.inputs.relocated(
        known_admins=f"{tmp_path}/input/attendance.parquet"
    )
    with pytest.raises(SchemaMismatchError):
        run_at(replace(detection, inputs=inputs), at("09:04"), paths)
    assert list_files_per_path(paths) == [set(), set()]


def test_daily_report_rerun_overwrites_only_that_day(fleet, paths):
    log = [record(at("09:00", day)) for day in (10, 11, 12)]
    alerting.write_daily_report(fleet(audit_log=log), paths[0])
    allowlist = {"known_admins": [("ann", 1, "%")]}

    alerts = alerting.write_daily_report(
        fleet(audit_log=log, **allowlist), paths[0], date(2025, 3, 11)
    )
    assert collect_rows(alerts.read(), "event_timestamp") == to_multiset(
        [(at("09:00", d),) for d in (10, 12)]
    )
    alerts = alerting.write_daily_report(
        fleet(audit_log=log[:1], **allowlist), paths[0]
    )
    assert collect_rows(alerts.read(), "event_timestamp") == to_multiset(
        [(at("09:00", 12),)]
    )


def test_multi_format_report_scans_log_once_and_preserves_edge_case_rows(
    spark, fleet, paths
):
    # The client name with special characters and the null message are synthetic.
    edge_case = record(at("09:00"), client=' "é",\\\r')
    log = [*[edge_case] * 1000, record(at("09:00"), text=None)]
    detection = fleet(
        audit_log=log, known_admins=[("ann", None, "%")] * 2 + [(None, 1, None)]
    )
    json_table = alerting.get_report_table(spark, paths[1], "json")

    with track_rows_scanned(spark) as rows_scanned:
        csv_table = alerting.write_daily_report(
            detection, paths[0], format="csv", also_to=[json_table]
        )

    assert len(log) < sum(rows_scanned) < 2 * len(log)
    expected = collect_rows(detection.daily_alerts(), *csv_table.layout.columns)
    assert list(expected.values()) == [2]
    assert collect_rows(csv_table.read()) == collect_rows(json_table.read()) == expected


def test_daily_report_overwrites_stale_day_present_only_in_secondary_table(
    fleet, paths
):
    log = [record(at("09:00", 10)), record(at("09:00", 11), login="bob")]
    json_table = alerting.write_daily_report(
        fleet(audit_log=log), paths[1], format="json"
    )
    detection = fleet(audit_log=log, known_admins=[("ann", 1, "%")])

    alerts = alerting.write_daily_report(detection, paths[0], also_to=[json_table])

    for table in (alerts, json_table):
        assert collect_rows(table.read(), "event_timestamp") == to_multiset(
            [(at("09:00", 11),)]
        )


def test_store_is_analyzed_as_of_given_time(fleet, paths):
    detection = fleet(
        logon_records=STORED_LOGONS,
        known_admins=[("old", 1, "pc"), ("quiet", 1, "%")],
        attendance=[(1, "1403/12/20", 420, None)],
    )
    alerts = alerting.analyze_store(detection, paths[0])
    assert collect_rows(alerts.read(), "description") == to_multiset([(None,)])
    assert (
        alerting.analyze_store(detection, paths[0], now=time(7, 30)).read().count() == 2
    )


def test_missing_store_produces_no_alerts(fleet, paths):
    detection = fleet()
    detection = replace(
        detection, inputs=detection.inputs.relocated(logon_records=paths[1])
    )
    assert alerting.analyze_store(detection, paths[0]).read().isEmpty()


def test_archive_and_replay_are_idempotent(fleet, paths):
    detection = fleet(audit_log=[record(at("00:03:30"), instance="a/b=%'")] * 2)
    for _ in range(2):
        archive = archive_logons(detection, paths[0])
        alerts = alerting.replay_schedule(detection, paths[1])
    assert collect_rows(archive.read(), "batch_time", "instance") == to_multiset(
        [(at("23:59", day=9), "A/B=%'"), (at("00:03"), "A/B=%'")] * 2
    )
    assert read_archived_batch(archive, "A/B=%'", at("23:59", day=9)).count() == 2
    assert alerts.read().count() == 2


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_catch_up_preserves_identical_alerts_and_rows_from_other_modules(
    fleet, paths, writes
):
    detection = fleet(audit_log=[record(at("09:03:30")), record(at("11:00"))])
    other_module_rows = [("db1", "Backups", None, None, None, None)] * 2
    write_table(f"{paths[0]}/part-backups.parquet", "monitor_events", other_module_rows)
    with stopped_after_write(writes):
        CatchUpJob(detection, Monitor(detection, *paths)).run(until=at("09:07"))

    job = CatchUpJob(detection, Monitor(detection, *paths))
    assert job.run() == [RunRange(at("09:04" if writes == 1 else "09:08"), at("11:04"))]

    assert collect_rows(
        job.monitor.events.read(), "module_name", "event_timestamp"
    ) == to_multiset(
        [("Backups", None), ("AdminLogins", at("09:03:30"))] * 2
        + [("AdminLogins", at("11:00"))]
    )
    assert "part-backups.parquet" in list_data_files(paths[0])
    assert job.run() == []


def test_catch_up_backfills_missed_runs_without_duplicate_alerts(fleet, paths):
    detection = fleet(
        audit_log=[record(at(f"09:{minute:02}")) for minute in (1, 5, 9, 17)]
    )
    for clock in ("09:08", "09:16"):
        run_at(detection, at(clock), paths)
    monitor = create_monitor(detection, paths[1])
    missed_runs = [
        RunRange(at(clock), at(clock)) for clock in ("09:04", "09:12", "09:20")
    ]
    assert CatchUpJob(detection, monitor).run() == missed_runs

    files_before = list_files_per_path(paths)
    assert run_at(fleet(audit_log=[record(at("09:13"))]), at("09:16"), paths).isEmpty()
    with pytest.raises(RuntimeError, match="another job"):
        monitor.report(None, missed_runs, "catch_up")
    with pytest.raises(ValueError, match="no run at"):
        run_at(detection, at("09:30"), paths)
    assert list_files_per_path(paths) == files_before
    assert collect_rows(monitor.alerts(), "done_by") == to_multiset(
        [("scheduled",)] + [("catch_up",)] * 3
    )


def test_ingest_deduplicates_overlapping_loads(spark, fleet, paths):
    # Synthetic message truncated before the host name.
    truncated = message()[:-10]
    messages = [message(), message(), truncated, None, message(action="LGO")]
    log = [record(at("09:00"), text=text) for text in messages]
    ingest.ingest_audit_log(fleet(audit_log=log[1:3]), *paths)
    ingest.ingest_audit_log(fleet(audit_log=log * 2), *paths)
    files_before = list_files_per_path(paths)
    ingest.ingest_audit_log(fleet(audit_log=log), *paths)

    assert list_files_per_path(paths) == files_before
    assert collect_rows(spark.read.parquet(paths[0]), "record_id") == to_multiset(
        [log[0][:1], log[1][:1]]
    )
    assert collect_rows(
        spark.read.parquet(paths[1]), "outcome", "message"
    ) == to_multiset([("malformed", truncated), ("no_message", None)])


def test_validate_attendance_routes_punches_to_clean_table_or_quarantine(
    spark, fleet, paths
):
    valid = [(1, "1403/12/30", 1500, None), (1, "1403/12/30", 0, None)]
    invalid = [
        (None, "1403/12/30", 5, None),
        (1, "1404/12/30", 5, None),
        (1, "1403/12/30", None, None),
    ]
    ingest.validate_attendance(fleet(attendance=valid + invalid).inputs, *paths)
    ingest.validate_attendance(fleet(attendance=valid + invalid[1:]).inputs, *paths)
    assert collect_rows(
        spark.read.parquet(paths[0]), "status", "punch_ts"
    ) == to_multiset([("wrapped", at("01:00", day=21)), ("ok", at("00:00", day=20))])
    assert collect_rows(spark.read.parquet(paths[1]), "status") == to_multiset(
        [("bad_date",), ("no_minute",)]
    )


def test_late_change_does_not_overwrite_newer_or_restore_deleted_principals(
    spark, paths
):
    def create_changes_df(*rows):
        return create_df(spark, rows, **INPUT_SCHEMAS["principal_changes"])

    catalog = PrincipalCatalog(spark, paths[0])
    snapshot = [("db1", n, "start", "U", 0) for n in (1, 2, 3)]
    catalog.load(create_df(spark, snapshot, **INPUT_SCHEMAS["server_principals"]))
    newer_changes = create_changes_df(
        (8, at("10:00"), "DROP", "db1", 1, "gone", "U", None),
        (9, at("10:00"), "ALTER", "db1", 2, "newer", "U", None),
    )
    with stopped_after_write(1):
        catalog.apply(newer_changes)
    catalog.apply(newer_changes)
    files_before = list_data_files(paths[0])
    older_changes = [
        (n, at("10:00"), "ALTER", "db1", n, "older", "U", 1) for n in (1, 2, 4)
    ]
    catalog.apply(create_changes_df(*older_changes))
    assert collect_rows(
        catalog.read(), "principal_id", "principal_name", "is_sysadmin"
    ) == to_multiset([(2, "newer", None), (3, "start", 0), (4, "older", 1)])
    assert files_before < list_data_files(paths[0])
    with pytest.raises(ValueError, match="not kept by bucket_of_7"):
        PrincipalCatalog(spark, paths[0], buckets=7)


def test_late_record_updates_only_its_summary_partition_exactly_once(fleet, paths):
    log = [record(at("09:00", day)) for day in (9, 10)] + [
        record(at("08:00"), delay=86_400)
    ] * 2
    summary = LoginSummary(fleet(audit_log=log), *paths)
    summary.run(until=date(2025, 3, 10))
    unaffected_files = {
        name for name in list_data_files(paths[0]) if "2025-03-09" in name
    }
    with stopped_after_write(1):
        summary.run()

    assert summary.run() == [date(2025, 3, 11)]
    assert summary.run() == []
    assert collect_rows(
        summary.table.read(), "first_login", "logins", "late_logins"
    ) == to_multiset([(at("09:00", day=9), 1, 0), (at("08:00"), 2, 1)])
    assert unaffected_files and unaffected_files <= list_data_files(paths[0])


def test_summary_rejects_out_of_order_delivery(fleet, paths):
    LoginSummary(fleet(audit_log=[record(at("09:00", day=11))]), *paths).run()
    with pytest.raises(ValueError, match="2025-03-10 came after"):
        LoginSummary(fleet(audit_log=[record(at("09:00", day=10))]), *paths).run()
