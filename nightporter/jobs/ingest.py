"""Validate raw extracts, writing valid rows to typed tables and invalid rows to quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nightporter.functions.clock import to_seconds, whole_seconds
from nightporter.operators.attendance import USABLE_STATUSES, validate_punches
from nightporter.operators.audit_health import UNREADABLE_OUTCOMES, classify_records
from nightporter.plans.detection import Detection
from nightporter.sources.inputs import Inputs
from nightporter.sources.schemas import INGESTED_LOGIN_SCHEMA
from nightporter.sources.scratch import materialize
from nightporter.sources.tables import TableLayout, Partitioning, Table

LOGIN_EVENTS_LAYOUT = TableLayout(
    INGESTED_LOGIN_SCHEMA | {"log_second": "bigint"},
    Partitioning.by_day("log_date", "logon_time"),
    sort_by=("log_second",),
)
AUDIT_QUARANTINE_LAYOUT = TableLayout(
    {
        "record_id": "bigint",
        "time_created": "timestamp_ntz",
        "machine_name": "string",
        "outcome": "string",
        "message": "string",
    },
    Partitioning.by_day("log_date", "time_created"),
)

_VALIDATED_PUNCH_SCHEMA = {
    "personnel_id": "bigint",
    "jalali_date": "string",
    "minute_of_day": "int",
    "copies": "bigint",
    "status": "string",
}
CLEAN_PUNCHES_LAYOUT = TableLayout(
    _VALIDATED_PUNCH_SCHEMA | {"punch_ts": "timestamp_ntz"},
    Partitioning.by_day(
        "working_day", "timestampadd(MINUTE, -BIGINT(minute_of_day), punch_ts)"
    ),
    sort_by=("personnel_id",),
)
PUNCH_QUARANTINE_LAYOUT = TableLayout(
    _VALIDATED_PUNCH_SCHEMA, Partitioning("reason", "status")
)


def ingest_audit_log(
    detection: Detection, events_path: str, quarantine_path: str
) -> DataFrame:
    """Append logins to the events table and unparseable records to quarantine, exactly once.

    Returns every record in this load with its ``outcome``.
    """
    spark = detection.inputs.spark
    outcome = col("outcome")
    records = materialize(classify_records(detection.log(), detection.settings))
    logins = records.filter(outcome == "login").withColumns(
        {
            "logon_time": whole_seconds("time_created"),
            "log_second": to_seconds("time_created"),
        }
    )
    Table(spark, events_path, LOGIN_EVENTS_LAYOUT).append_missing(
        logins, "record_id", is_stored=True
    )
    unparseable = records.filter(outcome.isin(*UNREADABLE_OUTCOMES))
    Table(spark, quarantine_path, AUDIT_QUARANTINE_LAYOUT).append_missing(
        unparseable, lookup="record_id"
    )
    return records


def validate_attendance(
    inputs: Inputs, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the extract's working-day partitions in the clean table and the entire quarantine.

    Returns every distinct punch in the extract with its ``status``.
    """
    punches = materialize(validate_punches(inputs.read("attendance")))
    is_usable = col("status").isin(*USABLE_STATUSES)
    Table(inputs.spark, clean_path, CLEAN_PUNCHES_LAYOUT).replace(
        punches.filter(is_usable)
    )
    quarantine = Table(inputs.spark, quarantine_path, PUNCH_QUARANTINE_LAYOUT)
    quarantine.replace(punches.filter(~is_usable), quarantine.partitions())
    return punches
