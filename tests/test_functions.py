"""Tests for Jalali date conversion, run scheduling and instance name formatting."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from nightporter import Schedule
from nightporter.functions import runs
from nightporter.functions.clock import time_of
from nightporter.functions.jalali import from_jalali, to_jalali
from nightporter.functions.names import canonical_name, connection_name
from tests.support import at, to_multiset, create_df, collect_rows


def build_reference_calendar():
    jalali_dates = []
    for year in range(1250, 1550):
        last_month_length = 30 if year % 33 in (1, 5, 9, 13, 17, 22, 26, 30) else 29
        for month, length in enumerate(
            [31] * 6 + [30] * 5 + [last_month_length], start=1
        ):
            jalali_dates += [
                f"{year}/{month:02}/{day:02}" for day in range(1, length + 1)
            ]
    start_date = date(2024, 3, 20) - timedelta(days=jalali_dates.index("1403/01/01"))
    return [
        (start_date + timedelta(days=offset), text)
        for offset, text in enumerate(jalali_dates)
    ]


def test_jalali_conversions_match_reference_calendar(spark):
    days = build_reference_calendar()
    assert {
        (date(1979, 2, 11), "1357/11/22"),
        (date(2025, 3, 20), "1403/12/30"),
    } <= set(days)
    df = create_df(spark, days, day="date", text="string")
    assert collect_rows(df, from_jalali("text"), to_jalali("day")) == to_multiset(days)


def test_to_jalali_accepts_custom_separator(spark):
    df = create_df(spark, [(at("23:59:59", day=21),)], time="timestamp_ntz")
    actual = collect_rows(df, to_jalali("time", "-"), time_of("time"))
    assert actual == to_multiset([("1404-01-01", "23:59:59")])


def test_from_jalali_returns_null_for_invalid_or_malformed_dates(spark):
    bad_dates = [
        "1404/12/30",
        "1403/07/31",
        "1403/13/01",
        "1403/00/10",
        "1403/1/01",
        "1403-01-01",
    ]
    bad_dates += ["1403/01/01\n", " 1403/01/01", "۱۴۰۳/۰۱/۰۱", "", None]
    df = create_df(spark, [(text,) for text in bad_dates], text="string")
    assert set(collect_rows(df, from_jalali("text"))) == {(None,)}


@pytest.mark.parametrize("schedule", [Schedule(), Schedule(3, 3), Schedule(10, 34)])
def test_covering_runs_match_brute_force(spark, schedule):
    times = [at("23:50", day=9) + timedelta(seconds=30 * step) for step in range(60)]
    all_runs = [at("00:00") + step * schedule.interval for step in range(-9, 30)]
    expected_runs = {
        t: [run for run in all_runs if run - schedule.lookback <= t < run]
        for t in times
    }
    delay = timedelta(minutes=3)
    df = create_df(
        spark, [(t, t + delay) for t in times], t="timestamp_ntz", seen="timestamp_ntz"
    )

    assert collect_rows(df, "t", runs.covering_runs("t", schedule)) == to_multiset(
        (t, run) for t in times for run in expected_runs[t]
    )
    assert collect_rows(
        df,
        runs.first_covering_run("t", schedule),
        runs.last_covering_run("t", schedule),
        runs.count_covering_runs(
            "t", "seen", schedule.interval_minutes, lit(schedule.lookback_minutes)
        ),
    ) == to_multiset(
        (run_times[0], run_times[-1], sum(run >= t + delay for run in run_times))
        for t, run_times in expected_runs.items()
    )


@pytest.mark.parametrize(("interval", "lookback"), [(7, 8), (0, 5), (4, 3)])
def test_schedule_rejects_invalid_interval_or_lookback(interval, lookback):
    with pytest.raises(ValueError):
        Schedule(interval, lookback)


def test_canonical_names(spark):
    servers = create_df(spark, [("db1\\node",), ("db2",)], name="string")
    assert collect_rows(
        servers, canonical_name("name", "x.example", 50)
    ) == to_multiset([("DB1.X.EXAMPLE\\NODE,50",), ("DB2.X.EXAMPLE,50",)])


def test_connection_names_omit_missing_and_default_parts(spark):
    rows = [("a", "x.example", "node", "50,60"), ("b", "", "mssqlserver", ",60")]
    rows.append(("c", None, "n", None))
    machines = create_df(spark, rows, m="string", d="string", i="string", p="string")
    assert collect_rows(machines, connection_name("m", "d", "i", "p")) == to_multiset(
        [("A.X.EXAMPLE\\NODE,50",), ("B",), ("C\\N",)]
    )
