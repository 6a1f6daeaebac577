"""Queries for staff attendance and the Jalali calendar."""

from pyspark.sql import DataFrame, SparkSession

from nightporter.functions.clock import second_of_day
from nightporter.jobs.ingest import validate_attendance
from nightporter.operators import attendance
from nightporter.operators.allow_list import attribute_to_personnel
from nightporter.operators.audit_health import count_records_per_day
from nightporter.plans.detection import Detection
from nightporter.settings import END_OF_DAY
from nightporter.sources.inputs import Inputs
from nightporter.sources.scratch import new_scratch_path


def jalali_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Gregorian/Jalali calendar with daily record counts for the log's Jalali years."""
    return count_records_per_day(Inputs(spark, data_dir).audit_log())


def attendance_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's first and last punch time per Jalali date."""
    return attendance.with_clock_times(Detection.over(spark, data_dir).presence())


def open_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shifts with a single punch time, extended to end of day as in the daily report."""
    open_shifts = (
        Detection.over(spark, data_dir).presence().filter("in_second = out_second")
    )
    shift_end = attendance.shift_end(second_of_day(END_OF_DAY))
    return attendance.with_clock_times(open_shifts.withColumn("out_second", shift_end))


def session_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributed daily sessions with the person's punch times, or nulls if missing."""
    detection = Detection.over(spark, data_dir)
    attributed = attribute_to_personnel(
        detection.daily_sessions(), detection.inputs.read("known_admins")
    )
    return attendance.with_clock_times(
        attendance.with_presence(attributed, detection.presence())
    )


def attendance_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and quarantine tables and return each distinct punch with its status."""
    return validate_attendance(
        Inputs(spark, data_dir), new_scratch_path(spark), new_scratch_path(spark)
    )
