"""Tests for schema-validated input reads and crash-safe table writes."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, upper

from nightporter import Inputs, Source
from nightporter.sources import scratch
from nightporter.sources.folders import Folder
from nightporter.sources.formats import WRITE_OPTIONS
from nightporter.sources.journal import Journal
from nightporter.sources.schemas import INPUT_SCHEMAS, SchemaMismatchError
from nightporter.sources.tables import TableLayout, Partitioning, Table
from tests.support import (
    at,
    to_multiset,
    list_data_files,
    create_df,
    record,
    collect_rows,
    track_rows_scanned,
    write_table,
)

NOTES_LAYOUT = TableLayout(
    {"written": "date", "note": "string"}, Partitioning.by_day("day", "written")
)
FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (
            {"login": ["a"], "personnel_id": [1]},
            "client_pattern should be string but is missing",
        ),
        (
            {"login": ["a"], "personnel_id": ["1"], "client_pattern": ["%"]},
            "bigint but is string",
        ),
    ],
)
def test_schema_drift_raises_schema_mismatch_error(spark, tmp_path, columns, complaint):
    inputs = Inputs(spark, str(tmp_path))
    path = tmp_path / "known_admins.parquet"
    write_table(path, "known_admins", [("a", 1, "%")])
    assert inputs.read("known_admins").count() == 1
    pq.write_table(pa.table(columns), path)
    for read in (inputs.read, inputs.read, inputs.read_if_present, inputs.stream):
        with pytest.raises(SchemaMismatchError, match=complaint):
            read("known_admins")


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_non_parquet_formats_round_trip(spark, tmp_path, file_format):
    rng = random.Random(0)
    path = str(tmp_path / "log")
    texts = ["".join(rng.choices("a \t,\"'\\\r\n#é", k=n % 5)) for n in range(3000)]
    rows = [
        record(at("09:00:00.123456"), text=text)
        for text in [*texts, None, "x" * 40_000]
    ]
    rows += [
        record(at("02:30", day=9), record_id=2**63 - 1, provider=text) for text in texts
    ]
    log_df = create_df(spark, rows, **INPUT_SCHEMAS["audit_log"])
    log_df.write.save(path, file_format, **WRITE_OPTIONS.get(file_format, {}))
    assert collect_rows(
        Inputs(spark, audit_log=Source(path, file_format)).audit_log()
    ) == to_multiset(rows)


def test_reads_catalog_table_by_name(spark):
    admins_df = create_df(
        spark, [("a", 1, "%", "extra")], **INPUT_SCHEMAS["known_admins"], note="string"
    )
    admins_df.createOrReplaceTempView("listed")
    inputs = Inputs(spark, known_admins=Source("listed", "table"))
    assert collect_rows(inputs.read("known_admins")) == to_multiset([("a", 1, "%")])


def test_rejects_unknown_tables_and_tables_without_location(spark):
    with pytest.raises(ValueError, match="audit_logs"):
        Inputs(spark, audit_logs="somewhere")
    with pytest.raises(ValueError, match="attendance"):
        Inputs(spark).read("attendance")


def test_time_range_read_prunes_date_partitions(spark, tmp_path):
    rows = [record(at(time)) for time in ("08:59:59.9", "09:00", "09:04:59.9", "09:05")]
    write_table(tmp_path / "log_date=2025-03-10" / "a.parquet", "audit_log", rows)
    (tmp_path / "log_date=2025-03-11").mkdir()
    (tmp_path / "log_date=2025-03-11" / "b.parquet").write_text(
        "made up, and fails if it is read"
    )
    log_df = Inputs(spark, audit_log=str(tmp_path)).audit_log(
        [(at("09:00"), at("09:05"))]
    )
    assert collect_rows(log_df) == to_multiset(rows[1:3])


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), NOTES_LAYOUT)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, rows, **NOTES_LAYOUT.columns)


def test_append_missing_is_idempotent_and_preserves_duplicates(table, notes, tmp_path):
    assert table.read().isEmpty()
    rows = [(FIRST, "a"), (FIRST, "a"), (FIRST, None), (SECOND, "b")]
    table.append_missing(notes(*rows[1:3]), lookup="written")
    table.append_missing(notes(*rows), lookup="written")
    files = list_data_files(tmp_path)
    table.append_missing(notes(*rows), lookup="written")
    assert collect_rows(table.read()) == to_multiset(rows)
    assert list_data_files(tmp_path) == files


def test_append_missing_reaches_exact_count_with_many_duplicates(spark, table, notes):
    table.append(notes(*[(FIRST, "a")] * 3))
    duplicates_df = spark.range(30_004).select(
        lit(FIRST).alias("written"), lit("a").alias("note")
    )
    table.append_missing(duplicates_df, lookup="written")
    assert table.read().count() == 30_004


def test_replace_overwrites_listed_partitions_and_preserves_others(
    spark, table, notes, tmp_path
):
    table.replace(notes((FIRST, "old"), (SECOND, "old"), (THIRD, "old")))
    untouched_files = {name for name in list_data_files(tmp_path) if str(THIRD) in name}
    table.replace(notes((FIRST, "new")), [str(FIRST), str(SECOND)])
    raw_df = spark.read.parquet(str(tmp_path)).drop("day")
    assert (
        collect_rows(table.read())
        == collect_rows(raw_df)
        == to_multiset([(FIRST, "new"), (THIRD, "old")])
    )
    assert untouched_files <= list_data_files(tmp_path)


def test_replace_reads_and_writes_rows_once(spark, table, notes):
    table.replace(notes(*[(FIRST, "a")] * 100, (SECOND, "b")))
    with track_rows_scanned(spark) as rows_scanned:
        table.replace(table.read([str(FIRST)]).withColumn("note", upper("note")))
    assert sum(rows_scanned) == 100


def test_interrupted_replace_recovers_partition_from_staging(
    spark, table, notes, tmp_path
):
    # Simulate a crash mid-commit: one partition is committed, the next is deleted but still staged.
    table.replace(notes((FIRST, "A"), (THIRD, "c")))
    staged_df = notes((SECOND, "B")).withColumn("day", col("written"))
    staged_df.write.partitionBy("day").parquet(f"{tmp_path}/.spark-staging-killed")
    expected = to_multiset([(FIRST, "A"), (SECOND, "B"), (THIRD, "c")])
    assert collect_rows(table.read()) == expected

    table.merge(
        notes((FIRST, "more")), lambda existing_df, new_df: existing_df.union(new_df)
    )
    raw_df = spark.read.parquet(str(tmp_path)).drop("day")
    assert (
        collect_rows(table.read())
        == collect_rows(raw_df)
        == expected + to_multiset([(FIRST, "more")])
    )


def test_rejects_path_with_mismatched_partition_layout(spark, tmp_path):
    write_table(tmp_path / "rows.parquet", "known_admins", [("a", 1, "%")])
    for path in (tmp_path, tmp_path / "rows.parquet"):
        with pytest.raises(ValueError, match="not kept by day"):
            Table(spark, str(path), NOTES_LAYOUT)


def test_journal_returns_latest_entry_and_rejects_stale_writes(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for number in range(10):
        stale_journal = Journal(folder)
        journal = Journal(folder)
        assert journal.last() == ({"number": number - 1} if number else {})
        journal.add(number=number)
    with pytest.raises(FileExistsError):
        stale_journal.add(number=0)


def test_intermediate_results_use_checkpoint_dir_and_are_cleaned_up(spark):
    with scratch.temporary_results(spark):
        (file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
