"""Helpers for building input tables and comparing results. All names and messages are synthetic."""

import itertools
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from nightporter.queries.statements import build_statement
from nightporter.sources.schemas import INPUT_SCHEMAS, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_record_ids = itertools.count(1)


def at(time_of_day, day=10):
    """Return a timestamp in March 2025. March 10 is 1403/12/20 in the Jalali calendar."""
    return datetime.fromisoformat(f"2025-03-{day:02} {time_of_day}")


def message(login="ann", instance="db1", client="ws1", action="LGIS", connection=None):
    lines = [
        "Audit event:",
        f"action_id:{action}",
        f"server_principal_name:{login}",
        f"server_instance_name:{instance}",
        *([f"connection_id:{connection}"] if connection else []),
        f"host_name:{client}",
        ".",
    ]
    return "\n".join(lines)


def record(time, *, delay=0, text=..., record_id=None, provider="MSSQL$NODE", **fields):
    """Build an audit log row, collected ``delay`` seconds after it was created."""
    return (
        record_id or next(_record_ids),
        time,
        time + timedelta(seconds=delay),
        "machine",
        "Application",
        provider,
        33205,
        message(**fields) if text is ... else text,
    )


def _arrow_table(rows, columns):
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_df(spark, rows, **columns):
    return spark.createDataFrame(_arrow_table(rows, columns), to_ddl(columns))


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(rows, INPUT_SCHEMAS[table_name]), path)


def write_fleet(folder, **tables):
    for name in INPUT_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows):
    """Convert rows to a multiset so comparisons ignore order but count duplicates."""
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def collect_rows(df, *columns):
    table = (df.select(*columns) if columns else df).toArrow()
    return to_multiset(zip(*(column.to_pylist() for column in table.columns)))


def connect(folder):
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def run_reference_sql(folder, query_name):
    """Run the query in DuckDB on the tables in ``folder`` and return its column names and rows."""
    relation = connect(folder).sql(build_statement(query_name))
    return relation.columns, to_multiset(relation.fetchall())


def list_data_files(folder):
    """Return the files visible to a plain Parquet reader. Every write generates new file names."""
    paths = (path.relative_to(folder) for path in Path(folder).rglob("part-*"))
    return {str(path) for path in paths if not str(path).startswith(("_", "."))}


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def track_rows_scanned(spark):
    """Return a context manager that records how many rows each stage read from files."""
    return stage_figures(spark, "inputRecords")


def without_broadcasts(spark):
    """Return a new session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def stage_figures(spark, metric):
    """Yield a list that is populated on exit with ``metric`` for each Spark stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    values = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield values
    sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    values += [
        getattr(jvm_sc.statusStore().lastStageAttempt(stage), metric)()
        for stage in stages
    ]
