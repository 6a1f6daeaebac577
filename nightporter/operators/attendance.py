"""Derive staff presence from time clock punches.

Punches have no in/out flag, so a person counts as present from the earliest to the latest clock
time of a working day. Dates are not normalized: each distinct date string is a separate day.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    lead,
    lit,
    pmod,
    sequence,
    substring,
    timestamp_add,
    when,
)

from nightporter.functions.clock import clock_text, to_date, moment
from nightporter.functions.columns import evaluate_once
from nightporter.functions.jalali import from_jalali, to_jalali
from nightporter.operators.joins import skew_join
from nightporter.settings import MINUTES_PER_DAY

PUNCH_KEY = ("personnel_id", "jalali_date", "minute_of_day")
WORKING_DAY_KEY = ("personnel_id", "jalali_date")
USABLE_STATUSES = ("ok", "wrapped")

_VALID_YEAR_RANGE = ("1300", "1499")


def normalize_punches(attendance: DataFrame) -> DataFrame:
    """Return complete punches with their ``second`` of day; night shifts wrap past midnight."""
    second = pmod("minute_of_day", lit(MINUTES_PER_DAY)) * 60
    complete = attendance.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in PUNCH_KEY)
    )
    return complete.select(*WORKING_DAY_KEY, second.alias("second"), "recorded_at")


def presence(attendance: DataFrame) -> DataFrame:
    """Return one row per person and date, with the clock times ``in_second`` and ``out_second``."""
    return (
        normalize_punches(attendance)
        .groupBy(*WORKING_DAY_KEY)
        .agg(F.min("second").alias("in_second"), F.max("second").alias("out_second"))
    )


def build_presence_versions(attendance: DataFrame) -> DataFrame:
    """Build point-in-time versions of :func:`presence`, valid in ``[known_from, known_until)``.

    A punch without ``recorded_at`` is treated as always known. A working day has at most 1,440
    clock times, which bounds both the window partition size and the number of versions.
    """
    arrival_window = Window.partitionBy(*WORKING_DAY_KEY).orderBy(
        "known_from", "second"
    )
    known_until = coalesce(
        lead("known_from").over(arrival_window), moment(datetime.max)
    )
    return (
        normalize_punches(attendance)
        .groupBy(*WORKING_DAY_KEY, "second")
        .agg(F.min(coalesce("recorded_at", moment(datetime.min))).alias("known_from"))
        .withColumn("in_second", F.min("second").over(arrival_window))
        .withColumn("out_second", F.max("second").over(arrival_window))
        .filter("second IN (in_second, out_second)")
        .withColumn("known_until", known_until)
        .drop("second")
    )


def with_clock_times(rows: DataFrame) -> DataFrame:
    """Replace ``in_second`` and ``out_second`` with formatted ``in_time`` and ``out_time``."""
    time_columns = {
        "in_time": clock_text("in_second"),
        "out_time": clock_text("out_second"),
    }
    return rows.withColumns(time_columns).drop("in_second", "out_second")


def shift_end(now: Column) -> Column:
    """Return the shift's end time, or ``now`` for an open shift with only one punch."""
    return when(col("in_second") == col("out_second"), now).otherwise(col("out_second"))


def _invalid_date_sentinel() -> Column:
    return expr("DATE '9999-12-31'")


def filing_day(jalali_date: str) -> Column:
    """Convert a Jalali date string to a Gregorian date, or to a sentinel if it can't be parsed."""
    return coalesce(from_jalali(jalali_date), _invalid_date_sentinel())


def with_presence(
    sessions: DataFrame, presences: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Left-join the person's presence records whose date string is in the session's date range.

    Sessions are exploded by day to turn the range join into an equi-join; a day without attendance
    gets null presence columns. A malformed date can sort between two valid ones, so multi-day
    sessions also join on the invalid-date sentinel.

    Sessions without a ``personnel_id``, often the majority, can't match. Their join key is salted
    with a hash-derived day to avoid skew.
    """
    start_date = to_date("start_ts")
    end_date = to_date("finish_ts")
    spans_days = col("personnel_id").isNotNull() & (start_date != end_date)
    days = when(
        spans_days,
        array_append(sequence(start_date, end_date), _invalid_date_sentinel()),
    )
    salt_day = date_from_unix_date(pmod(F.hash(*sessions.columns), 1_000_000))
    days = days.when(col("personnel_id").isNull(), array(salt_day))
    session_ranges = sessions.select(
        "*",
        evaluate_once(
            _from=when(spans_days, to_jalali("start_ts")),
            _to=when(spans_days, to_jalali("finish_ts")),
        ),
    )
    in_range = expr("_from IS NULL OR jalali_date BETWEEN _from AND _to")
    return skew_join(
        session_ranges.withColumn("_day", explode(days.otherwise(array(start_date)))),
        presences.withColumn("_day", filing_day("jalali_date")),
        ["personnel_id", "_day"],
        "left",
        where=in_range if condition is None else in_range & condition,
    ).drop("_day", "_from", "_to")


def with_punch_status(punches: DataFrame) -> DataFrame:
    """Add ``status`` and, for usable punches, their Gregorian timestamp ``punch_ts``."""
    is_valid_year = substring("jalali_date", 1, 4).between(*_VALID_YEAR_RANGE)
    day = col("_day")
    minute = col("minute_of_day")
    status = (
        when(col("personnel_id").isNull(), "no_person")
        .when(day.isNull(), "bad_date")
        .when(minute.isNull(), "no_minute")
        .when(minute.between(0, MINUTES_PER_DAY - 1), "ok")
        .otherwise("wrapped")
    )
    punch_ts = timestamp_add("MINUTE", minute, day.cast("timestamp_ntz"))
    return (
        punches.withColumn("_day", when(is_valid_year, from_jalali("jalali_date")))
        .withColumn("status", status)
        .withColumn("punch_ts", when(col("status").isin(*USABLE_STATUSES), punch_ts))
        .drop("_day")
    )


def validate_punches(attendance: DataFrame) -> DataFrame:
    """Deduplicate punches and add their ``copies`` count, ``status`` and ``punch_ts``."""
    return with_punch_status(
        attendance.groupBy(*PUNCH_KEY).agg(count("*").alias("copies"))
    )
