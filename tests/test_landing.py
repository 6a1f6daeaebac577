"""Tests for the landed audit log: incremental appends and pruned reads in downstream jobs."""

from dataclasses import replace
from datetime import date

import pytest

from nightporter.jobs import alerting, ingest
from nightporter.jobs.catch_up import CatchUpJob
from nightporter.jobs.landing import LandedLog
from nightporter.jobs.monitor import Monitor
from nightporter.jobs.summaries import LoginSummary
from nightporter.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    at,
    to_multiset,
    list_data_files,
    create_df,
    record,
    collect_rows,
    track_rows_scanned,
)

OLD_SERVICE_RECORDS = [
    record(at("09:00", day=9), login="corp\\svc_sql") for _ in range(5000)
]
RECENT_RECORDS = [record(at(clock)) for clock in ("08:59:30", "09:01", "11:01")]


@pytest.fixture
def land(spark, tmp_path):
    landed_log = LandedLog(spark, f"{tmp_path}/log")
    return lambda rows: landed_log.land(
        create_df(spark, rows, **INPUT_SCHEMAS["audit_log"])
    )


@pytest.fixture
def detection(fleet, land, tmp_path):
    land(OLD_SERVICE_RECORDS + RECENT_RECORDS)
    base = fleet()
    return replace(base, inputs=base.inputs.relocated(audit_log=f"{tmp_path}/log"))


def test_late_records_append_to_hour_partition_and_redelivery_is_noop(
    detection, land, tmp_path
):
    files_before = list_data_files(tmp_path / "log")
    late_records = [record(at("09:30"), delay=90_000)] * 2
    land(late_records[:1])
    land(late_records)
    land(RECENT_RECORDS + late_records)
    new_files = list_data_files(tmp_path / "log") - files_before
    assert files_before < list_data_files(tmp_path / "log")
    assert [name.partition("/")[0] for name in new_files] == [
        "log_hour=2025-03-10-09"
    ] * 2
    assert collect_rows(detection.between(at("00:00"), None).log()) == to_multiset(
        RECENT_RECORDS + late_records
    )


def test_runs_prune_hour_partitions_outside_their_window(spark, detection, tmp_path):
    monitor = Monitor(detection, f"{tmp_path}/events", f"{tmp_path}/progress")
    CatchUpJob(detection, monitor).run(until=at("00:00"))
    with track_rows_scanned(spark) as rows_scanned:
        for clock in ("09:04", "10:32"):
            alerting.execute_scheduled_run(
                detection, at(clock), f"{tmp_path}/store", monitor
            )
        CatchUpJob(detection, monitor).run()
    assert 0 < sum(rows_scanned) < 100
    assert collect_rows(monitor.alerts(), "run_time", "done_by") == to_multiset(
        [
            (at("09:00"), "catch_up"),
            (at("09:04"), "scheduled"),
            (at("11:04"), "catch_up"),
        ]
    )


def test_summary_scans_only_new_deliveries(spark, detection, tmp_path):
    summary = LoginSummary(detection, f"{tmp_path}/summary", f"{tmp_path}/progress")
    summary.run(until=date(2025, 3, 9))
    with track_rows_scanned(spark) as rows_scanned:
        assert summary.run() == [date(2025, 3, 10)]
    assert 0 < sum(rows_scanned) < 100
    assert collect_rows(summary.table.read(), "logins") == to_multiset([(5000,), (3,)])


def test_ingested_logins_produce_same_alerts_as_raw_log(fleet, tmp_path):
    raw_detection = fleet(audit_log=[*RECENT_RECORDS, record(at("09:00", day=9))])
    expected = collect_rows(raw_detection.between(at("09:00"), None).run_alerts())
    ingest.ingest_audit_log(
        raw_detection, f"{tmp_path}/logins", f"{tmp_path}/quarantine"
    )
    ingested_detection = replace(fleet(), ingested_logins=f"{tmp_path}/logins")
    assert (
        len(expected) == 2
        and collect_rows(ingested_detection.between(at("09:00"), None).run_alerts())
        == expected
    )
