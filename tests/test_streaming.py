"""Tests for streaming jobs: output timing, input handling and crash recovery."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest

from nightporter import Detection, Settings, Source
from nightporter.jobs.catch_up import CatchUpJob
from nightporter.streaming.alerts import LiveDetection, SmsThrottle
from nightporter.streaming.attendance import LivePresence, UnbadgedLogins
from nightporter.streaming.connections import AdminConnections
from nightporter.streaming.logins import ActivitySessions, CandidateLogins, NewClients
from nightporter.streaming.replay import replay
from nightporter.streaming.run_job import FeedOutOfOrderError
from nightporter.streaming.sprays import FailedLoginSprays
from tests.odd_fleet import generate_edge_case_fleet
from tests.stops import stopped_after_write
from tests.support import (
    at,
    to_multiset,
    list_data_files,
    record,
    collect_rows,
    track_rows_scanned,
    write_fleet,
    write_table,
)

JOBS = {
    "stream_admin_login_alerts": LiveDetection,
    "stream_sms_throttle": SmsThrottle,
    "stream_activity_sessions": ActivitySessions,
    "stream_admin_connections": AdminConnections,
    "stream_unbadged_logins": UnbadgedLogins,
    "stream_new_clients": NewClients,
    "stream_failed_login_sprays": FailedLoginSprays,
    "stream_candidate_logins": CandidateLogins,
    "stream_attendance_presence": LivePresence,
}


def with_crash_before_commit(job_type):
    """Return a job subclass that runs each step twice, as if retried after a pre-commit crash."""

    class RetriedJob(job_type):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            super().apply(batch, batch_id)

        def release(self, events, runs):
            super().release(events, runs)
            super().release(events, runs)

    return RetriedJob


def with_read_metrics(job_type):
    """Return a job subclass whose ``rows_read`` counts file rows scanned in the last micro-batch."""

    class InstrumentedJob(job_type):
        def apply(self, batch, batch_id):
            with track_rows_scanned(self.inputs.spark) as rows_scanned:
                super().apply(batch, batch_id)
            self.rows_read = sum(rows_scanned)

    return InstrumentedJob


@pytest.fixture(scope="module")
def replays(spark, tmp_path_factory):
    folder = write_fleet(tmp_path_factory.mktemp("odd"), **generate_edge_case_fleet(3))
    output_dir = tmp_path_factory.mktemp("jobs")

    def replay_job(name):
        return replay(
            with_crash_before_commit(JOBS[name]),
            Detection.over(spark, folder),
            f"{output_dir}/{name}",
            4,
        )

    with ThreadPoolExecutor(5) as pool:
        return folder, dict(zip(JOBS, pool.map(replay_job, JOBS)))


class Feed:
    """Writes input files to a job's streaming source directories."""

    def __init__(self, fleet, folder):
        self.fleet = fleet
        self.folder = folder
        self.numbers = count()

    def job(self, job_type, settings=Settings(), options=(), **tables):
        sources = {}
        for name in job_type.feeds:
            (self.folder / name).mkdir()
            sources[name] = Source(f"{self.folder}/{name}", options=dict(options))
        detection = self.fleet(**tables)
        inputs = detection.inputs.relocated(**sources)
        return job_type(
            replace(detection, inputs=inputs, settings=settings), f"{self.folder}/job"
        )

    def deliver(self, *rows, table="audit_log"):
        file_name = f"{next(self.numbers)}.parquet"
        write_table(self.folder / file_name, table, rows)
        (self.folder / file_name).rename(self.folder / table / file_name)


@pytest.fixture
def feed(fleet, tmp_path):
    return Feed(fleet, tmp_path)


def test_live_detection_emits_completed_runs_and_reloads_reference_tables(feed, fleet):
    job = feed.job(LiveDetection)

    def process_and_get_alerts(*rows):
        if rows:
            feed.deliver(*rows)
        job.catch_up()
        return sorted(collect_rows(job.result(), "run_time", "login").elements())

    future_record = record(at("09:30"), login="ahead", delay=-1700)
    assert (
        process_and_get_alerts(
            record(at("09:01")), future_record, record(at("09:04"), provider="other")
        )
        == []
    )

    first_run_alerts = [(at("09:04"), "ANN"), (at("09:04"), "JUST")]
    on_time_record = record(at("09:02"), login="just", delay=120)
    assert (
        process_and_get_alerts(on_time_record, record(at("09:05"), provider="other"))
        == first_run_alerts
    )

    fleet(known_admins=[("ann", 1, "%")], server_principals=[("db1", 1, "bob", "U", 0)])
    late_record = record(at("09:02"), login="lost", delay=200)
    known_logins = [record(at("09:06"), login=login) for login in ("ann", "bob")]
    assert process_and_get_alerts(late_record, *known_logins) == first_run_alerts

    job.tick(at("10:00"))
    assert process_and_get_alerts() == [*first_run_alerts, (at("09:32"), "AHEAD")]
    assert not Path(job.folder, "checkpoint", "state").exists()
    assert job.inputs.spark.read.parquet(f"{job.folder}/pending/*").isEmpty()
    assert collect_rows(
        job.logon_store().table.read(), "batch_time", "login"
    ) == to_multiset([(at("09:27"), "AHEAD")])


def test_out_of_order_backlog_is_split_into_bounded_micro_batches(feed):
    job = feed.job(LiveDetection, options={"maxBytesPerTrigger": "1"})
    for time in ("11:01", "09:01", "10:01"):
        feed.deliver(record(at(time)))
    job.catch_up()
    assert len(list(Path(job.folder, "checkpoint", "commits").glob("[0-9]"))) == 3
    assert collect_rows(job.result(), "run_time") == to_multiset(
        [(at("09:04"),), (at("10:04"),)]
    )


def test_far_future_timestamp_does_not_silently_drop_alerts(spark, feed):
    job = feed.job(LiveDetection)
    feed.deliver(
        record(at("09:01")), record(at("09:01"), provider="other", delay=365 * 86_400)
    )
    job.catch_up()
    feed.deliver(
        record(at("09:02"), login="cut_off"), record(at("09:30"), login="later")
    )
    with pytest.raises(FeedOutOfOrderError, match="09:04"):
        job.catch_up()
    feed.deliver(
        record(at("09:31"), login="later"), record(at("09:33"), provider="other")
    )
    job.catch_up()
    assert collect_rows(job.result(), "login") == to_multiset([("ANN",), ("LATER",)])
    assert collect_rows(
        spark.read.parquet(f"{job.folder}/quarantine"), "login"
    ) == to_multiset([("CUT_OFF",)])


@pytest.mark.parametrize(
    ("writes", "done_by", "logins"), [(2, "catch_up", 2), (3, "live", 1)]
)
def test_interrupted_live_run_is_reported_exactly_once_after_catch_up(
    feed, writes, done_by, logins
):
    job = feed.job(LiveDetection)
    feed.deliver(record(at("09:01")), record(at("09:02"), delay=600))
    with stopped_after_write(writes):
        job.catch_up()
    CatchUpJob(job.detection, job.monitor).run()
    job.catch_up()
    ((actual_done_by, description),) = collect_rows(
        job.monitor.alerts(), "done_by", "description"
    ).elements()
    assert actual_done_by == done_by and description.endswith(f"for {logins} times.")


@pytest.mark.parametrize(
    ("job_type", "table"),
    [
        (ActivitySessions, "sessions"),
        (AdminConnections, "connections"),
        (UnbadgedLogins, "findings"),
    ],
)
def test_very_late_record_is_included_and_rewrites_only_its_hourly_partition(
    feed, job_type, table
):
    job = feed.job(job_type, known_admins=[("ann", 1, "%")])
    times = [at("08:30"), at("09:10"), at("10:30"), at("09:00", day=11)]
    feed.deliver(*[record(time, connection="c") for time in times])
    job.catch_up()
    files_before = list_data_files(f"{job.folder}/{table}")
    feed.deliver(record(at("09:40"), connection="c", delay=40 * 3600))
    job.catch_up()
    (rewritten_file,) = files_before - list_data_files(f"{job.folder}/{table}")
    assert "=2025-03-10-09/" in rewritten_file and job.result().count() == 5


def test_known_clients_are_recognised_without_scanning_history(feed):
    job = feed.job(NewClients)
    feed.deliver(record(at("09:00")))
    job.catch_up()
    for name in list_data_files(f"{job.folder}/first_sightings"):
        Path(job.folder, "first_sightings", name).write_text(
            "made up, and fails if it is read"
        )
    feed.deliver(record(at("10:00")), record(at("10:00"), login="bob"))
    job.catch_up()
    assert len(list_data_files(f"{job.folder}/first_sightings")) == 2


def test_pending_runs_are_emitted_after_restart_without_new_logins(feed):
    job = feed.job(LiveDetection)
    feed.deliver(record(at("09:01")), record(at("09:30"), delay=-1700))
    job.catch_up()
    feed.deliver(record(at("09:05"), provider="other"))
    job.catch_up()
    assert collect_rows(job.result(), "run_time") == to_multiset([(at("09:04"),)])
    job.close()
    job.catch_up()
    assert collect_rows(job.result(), "run_time") == to_multiset(
        [(at("09:04"),), (at("09:32"),)]
    )


def test_count_once_assigns_late_record_to_first_run_after_arrival(feed):
    job = feed.job(LiveDetection, Settings(count_once=True))
    feed.deliver(
        *[record(at("09:03:30"))] * 2, record(at("09:03:30"), login="late", delay=60)
    )
    job.close()
    job.catch_up()
    alerts_df = job.result().filter("description LIKE '% for 1 times.'")
    assert collect_rows(alerts_df, "run_time", "login") == to_multiset(
        [(at("09:04"), "ANN"), (at("09:08"), "LATE")]
    )


def test_sms_cooldown_persists_across_crash(feed):
    job = feed.job(SmsThrottle)
    feed.deliver(*[record(at(time)) for time in ("09:01", "09:30", "09:57")])
    with stopped_after_write(1):
        job.catch_up()
    feed.deliver(record(at("10:01")), record(at("10:05")))
    job.close()
    job.catch_up()
    decisions = {"09:04": (1, 0), "09:32": (0, 0), "10:00": (0, 0)}
    decisions |= {"10:04": (1, 2), "10:08": (0, 0)}
    assert collect_rows(job.result(), "run_time", "is_sms", "held_back") == to_multiset(
        (at(time), *decision) for time, decision in decisions.items()
    )


def test_redelivered_record_is_deduplicated(feed, fleet):
    job = feed.job(CandidateLogins)
    first_record = record(at("09:00"))
    feed.deliver(first_record, first_record, record(at("09:00"), login="bob"))
    job.catch_up()
    fleet(server_principals=[("db1", 1, "bob", "U", 0)])
    feed.deliver(first_record, record(at("09:00")), record(at("09:01"), login="bob"))
    job.catch_up()
    assert collect_rows(job.result(), "login") == to_multiset(
        [("ANN",), ("ANN",), ("BOB",)]
    )


def test_late_record_merges_two_sessions_across_midnight(spark, feed):
    job = feed.job(ActivitySessions)
    before_midnight = record(at("23:55", day=9))
    feed.deliver(before_midnight, record(at("00:05")), record(at("00:10:01")))
    job.catch_up()
    feed.deliver(before_midnight, record(at("00:00"), delay=90_000))
    with stopped_after_write(1):
        job.catch_up()
    job.catch_up()
    sessions_df = spark.read.parquet(f"{job.folder}/sessions")
    assert collect_rows(sessions_df, "start_ts", "finish_ts", "logins") == to_multiset(
        [(at("23:55", day=9), at("00:05"), 3), (at("00:10:01"), at("00:10:01"), 1)]
    )


def test_logout_matches_login_regardless_of_arrival_order(feed):
    job = feed.job(AdminConnections)

    def make_logout(time, connection):
        return record(time, action="LGO", connection=connection)

    logins = [record(at("20:00", day=9), connection=name) for name in "abc"]
    feed.deliver(*logins[:2], make_logout(at("20:00", day=9), "c"))
    job.catch_up()
    feed.deliver(
        *logins, make_logout(at("08:00"), "a"), make_logout(at("08:00:01"), "b")
    )
    job.catch_up()
    assert collect_rows(
        job.result(), "connection_id", "duration_seconds"
    ) == to_multiset([("A", 43_200), ("B", None), ("C", 0)])


def test_logout_lookup_skips_logins_later_than_stored_logouts(feed):
    job = feed.job(
        with_read_metrics(AdminConnections),
        server_principals=[("db1", 1, "bob", "U", 0)],
    )
    logouts = [
        record(at("09:00", day), action="LGO", connection="a") for day in (8, 10, 30)
    ]
    feed.deliver(record(at("08:00", day=8), connection="a"), logouts[0], logouts[2])
    job.catch_up()
    other_logins = [
        record(at("08:30"), login="bob", connection=f"b{n}") for n in range(1000)
    ]
    feed.deliver(*other_logins, record(at("08:30"), connection="a"), logouts[1])
    job.catch_up()
    assert collect_rows(job.result(), "duration_seconds") == to_multiset(
        [(3600,), (1800,)]
    )
    assert len(other_logins) < job.rows_read < 5 * len(other_logins)


def test_connections_handle_missing_ids_duplicates_and_next_day_logouts(feed):
    job = feed.job(AdminConnections)
    no_id_login = record(at("23:00"))
    first_login = record(at("23:00"), connection="first")
    next_day_logout = record(at("11:00", day=11), action="LGO", connection="overnight")
    feed.deliver(next_day_logout, next_day_logout, record(at("23:30"), action="LGO"))
    job.catch_up()
    feed.deliver(
        no_id_login,
        first_login,
        first_login,
        record(at("23:00"), connection="overnight"),
    )
    job.catch_up()
    # The reused record ID and the null message are synthetic edge cases.
    reused_id = record(
        at("09:00", day=20), connection="other", record_id=first_login[0]
    )
    feed.deliver(
        no_id_login, next_day_logout, reused_id, record(at("23:00"), text=None)
    )
    job.catch_up()
    assert collect_rows(
        job.result(), "connection_id", "duration_seconds"
    ) == to_multiset([(None, None), ("FIRST", None), ("OVERNIGHT", 43_200)])


def test_logout_persisted_just_before_crash_still_closes_connection(feed):
    job = feed.job(AdminConnections)
    feed.deliver(record(at("23:00", day=9), connection="a"))
    job.catch_up()
    logouts = [record(at("01:00"), action="LGO", connection=name) for name in "ab"]
    feed.deliver(record(at("00:30"), connection="b"), *logouts)
    with stopped_after_write(1):
        job.catch_up()
    job.catch_up()
    assert collect_rows(
        job.result(), "connection_id", "duration_seconds"
    ) == to_multiset([("A", 7200), ("B", 1800)])


def test_late_arriving_punch_retracts_finding(spark, feed):
    job = feed.job(UnbadgedLogins, known_admins=[("ann", 1, "%")])
    feed.deliver(record(at("08:00")))
    job.catch_up()
    assert job.result().count() == 1
    feed.deliver((1, "1403/12/19", 1200, at("09:00", day=13)), table="attendance")
    job.catch_up()
    assert spark.read.parquet(f"{job.folder}/findings").isEmpty()


def test_logins_are_scanned_once_for_affected_hours_and_not_to_store_punches(feed):
    job = feed.job(with_read_metrics(UnbadgedLogins), known_admins=[("ann", 1, "%")])
    other_logins = [record(at("08:30"), login="bob") for _ in range(1000)]
    feed.deliver(*other_logins, record(at("07:59")), record(at("08:00")))
    feed.deliver((1, "1403/12/20", 480, at("08:00")), table="attendance")
    job.catch_up()
    assert collect_rows(job.result(), "logon_time") == to_multiset([(at("07:59"),)])
    assert len(other_logins) < job.rows_read < 4 * len(other_logins)


def test_findings_handle_malformed_punches_duplicates_and_service_only_batch(feed):
    allow_list = [
        ("ann", 1, "%"),
        ("ann", 1, "ws_"),
        ("ann", 2, "%"),
        ("ann", None, "%"),
    ]
    job = feed.job(
        UnbadgedLogins, known_admins=[*allow_list, (r"corp\svc_sql", 3, "%")]
    )
    # The null message and the malformed punches are synthetic edge cases.
    login = record(at("08:00"))
    null_message_record = record(at("08:00"), text=None)
    malformed = [
        (None, "1403/12/20", 420),
        (1, None, 420),
        (1, "1403/12/20", None),
        (1, "soon", 420),
    ]
    feed.deliver(login, login, null_message_record)
    feed.deliver(*[(*punch, None) for punch in malformed], table="attendance")
    job.catch_up()
    feed.deliver(record(at("08:00"), login=r"corp\svc_sql"))
    job.catch_up()
    assert collect_rows(job.result(), "login", "personnel_id") == to_multiset(
        [("ANN", 1), ("ANN", 2)]
    )
    feed.deliver(login)
    feed.deliver(*[(2, "1403/12/20", 420, None)] * 2, table="attendance")
    job.catch_up()
    assert collect_rows(job.result(), "login", "personnel_id") == to_multiset(
        [("ANN", 1)]
    )
