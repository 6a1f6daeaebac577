"""Declared table schemas. All timestamps are local wall-clock time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Columns = dict[str, str]

_PRINCIPAL_SCHEMA: Columns = {
    "server_name": "string",
    "principal_id": "bigint",
    "principal_name": "string",
    "principal_type": "string",
    "is_sysadmin": "int",
}

INPUT_SCHEMAS: dict[str, Columns] = {
    "audit_log": {
        "record_id": "bigint",
        "time_created": "timestamp_ntz",
        "collected_at": "timestamp_ntz",
        "machine_name": "string",
        "log_name": "string",
        "provider_name": "string",
        "windows_event_id": "int",
        "message": "string",
    },
    "server_instances": {
        "server_name": "string",
        "machine_name": "string",
        "instance_name": "string",
        "domain_name": "string",
        "tcp_port": "string",
    },
    "server_principals": _PRINCIPAL_SCHEMA,
    "principal_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_kind": "string",
        **_PRINCIPAL_SCHEMA,
    },
    "group_members": {
        "server_name": "string",
        "account_name": "string",
        "account_type": "string",
        "privilege": "string",
        "mapped_login_name": "string",
        "permission_path": "string",
    },
    "known_admins": {
        "login": "string",
        "personnel_id": "bigint",
        "client_pattern": "string",
    },
    "attendance": {
        "personnel_id": "bigint",
        "jalali_date": "string",
        "minute_of_day": "int",
        "recorded_at": "timestamp_ntz",
    },
    "logon_records": {
        "logon_id": "bigint",
        "batch_time": "timestamp_ntz",
        "logon_time": "timestamp_ntz",
        "login": "string",
        "instance": "string",
        "client": "string",
    },
    "monitor_events": {
        "event_source": "string",
        "module_name": "string",
        "event_timestamp": "timestamp_ntz",
        "severity": "string",
        "description": "string",
        "is_sms": "int",
    },
    "session_reviews": {
        "review_id": "bigint",
        "session_date": "date",
        "instance": "string",
        "login": "string",
        "client": "string",
        "is_threat": "int",
    },
    "change_authors": {"change_id": "bigint", "changed_by": "string"},
}

# Column groups shared by the output tables.
LOGIN_EVENT_SCHEMA: Columns = {
    "record_id": "bigint",
    "logon_time": "timestamp_ntz",
    "login": "string",
    "instance": "string",
    "client": "string",
}
LOGIN_SOURCE_SCHEMA: Columns = {
    "instance": "string",
    "login": "string",
    "client": "string",
}
ALERT_SCHEMA: Columns = INPUT_SCHEMAS["monitor_events"]
RUN_DETAILS_SCHEMA: Columns = {
    "run_time": "timestamp_ntz",
    "login": "string",
    "client": "string",
    "verdict": "string",
}
INGESTED_LOGIN_SCHEMA: Columns = LOGIN_EVENT_SCHEMA | {
    "time_created": "timestamp_ntz",
    "collected_at": "timestamp_ntz",
    "machine_name": "string",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) {name}" for name, data_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def check_schema(table: str, actual: StructType, expected: Columns) -> None:
    """Validate that every expected column exists with the right type. Extra columns are allowed.

    Spark would read a missing column as null, causing detection to silently miss alerts.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
