"""Output tables stored as plain partitioned directories, with writes that are safe to retry.

A table supports one writer at a time, except that appends through this module may run concurrently.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from nightporter.functions.clock import to_seconds
from nightporter.functions.columns import integer_divide
from nightporter.operators.copies import diff_row_counts, find_missing_rows
from nightporter.operators.joins import skew_join
from nightporter.sources.folders import Folder, OwnedFolder
from nightporter.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from nightporter.sources.schemas import Columns, to_ddl, create_empty_df
from nightporter.sources.scratch import materialize

DEFAULT_BUCKETS = 128

# Spark writes an overwrite to a staging directory, marks it complete, then moves each partition
# into the table.
_STAGE = ".spark-staging-*"
_COMPLETE = "_SUCCESS"
_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class Partitioning:
    """A derived partition column. Its values are low-cardinality and never raw input text."""

    name: str
    expression: str

    @staticmethod
    def by_day(name: str, timestamp_col: str) -> Partitioning:
        return Partitioning(name, f"CAST({timestamp_col} AS DATE)")

    @staticmethod
    def by_hour(name: str, timestamp_col: str) -> Partitioning:
        """Partition by hour, using the same format as ``format_hour_partition``."""
        return Partitioning(
            name, f"replace(left(CAST({timestamp_col} AS STRING), 13), ' ', '-')"
        )

    @staticmethod
    def by_name(key: str) -> Partitioning:
        """Partition by the digest of a key whose cardinality is at most the number of servers."""
        return Partitioning(f"{key}_digest", f"left(sha2({key}, 256), 32)")

    @staticmethod
    def by_hash(*keys: str, buckets: int) -> Partitioning:
        """Partition by hash bucket.

        The column name includes the bucket count, so a table can't be opened with a different one.
        """
        bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {buckets})"
        return Partitioning(f"bucket_of_{buckets}", bucket_expr)

    def value(self) -> Column:
        return expr(f"CAST({self.expression} AS STRING)")


def format_hour_partition(timestamp: datetime) -> str:
    """Format an hourly partition value, e.g. ``2025-03-21-08``. Values sort chronologically."""
    return timestamp.isoformat("-", "hours")


def get_hour_partitions(
    df: DataFrame, *spans: tuple[Column, Column]
) -> list[list[str]]:
    """For each (start, end) span, return the hourly partitions it overlaps across all rows.

    All spans are computed in a single scan. A span with a null bound overlaps no partitions.
    """
    bounds = [
        integer_divide(to_seconds(bound), 3600) for span in spans for bound in span
    ]
    rows = df.select(*bounds).distinct().collect()
    return [
        _spans_to_hour_partitions(row[i : i + 2] for row in rows)
        for i in range(0, len(bounds), 2)
    ]


def _spans_to_hour_partitions(
    spans: Iterable[tuple[int | None, int | None]],
) -> list[str]:
    bounded_spans = (span for span in spans if None not in span)
    hours = {hour for start, end in bounded_spans for hour in range(start, end + 1)}
    return [
        format_hour_partition(datetime.min + timedelta(hours=hour))
        for hour in sorted(hours)
    ]


def get_day_partitions(hour_partitions: Iterable[str]) -> list[str]:
    """Return the daily partitions that cover the given hourly partitions."""
    return sorted({hour.rpartition("-")[0] for hour in hour_partitions})


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning, sort order within files, and file format."""

    columns: Columns
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    format: str = "parquet"


class Table:
    """A table that is created by its first write and reads as empty until then."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.layout = layout
        self.folder = Folder(spark, path)
        if layout.partitioning and self._has_other_layout():
            raise ValueError(
                f"{path} holds data that is not kept by {layout.partitioning.name}"
            )

    def partitions(self) -> list[str]:
        """Return the table's existing partition values."""
        return sorted(self._partition_paths())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition values of ``df``: at most one per hour, server or bucket."""
        values = df.select(self.layout.partitioning.value()).distinct().collect()
        return sorted(value for (value,) in values)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all or the given partitions. An interrupted overwrite reads as if committed."""
        if self.layout.partitioning is None:
            return self._scan([self.folder.path] if self._is_written() else [])
        paths = self._partition_paths()
        selected_partitions = paths if partitions is None else paths.keys() & partitions
        return self._scan([paths[value] for value in sorted(selected_partitions)])

    def matching(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the existing rows that match ``df`` on partition and join keys.

        When ``df`` is small, Spark broadcasts its keys and filters the table during the scan.
        """
        can_prune = self.layout.partitioning and self._is_written()
        existing_df = self.read(self.partitions_of(df) if can_prune else None)
        return skew_join(
            existing_df, df.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. Each task commits its own files, so a failure may leave a partial write.

        Each write uses its own temporary directory. Spark's default one is shared, so the first
        writer to finish would delete the other writers' files.
        """
        self._finish_interrupted()
        attempt_dir = OwnedFolder(
            self.folder / "_temporary", name=str(secrets.randbelow(2**31))
        )
        committer_options = {
            "mapreduce.job.application.attempt.id": attempt_dir.name,
            "mapreduce.fileoutputcommitter.algorithm.version": 2,
            "mapreduce.fileoutputcommitter.cleanup.skipped": True,
        }
        self._writer(df).options(**committer_options).save(
            self.folder.path, mode="append"
        )
        attempt_dir.remove()

    def append_missing(
        self, df: DataFrame, lookup: str, is_stored: bool = False
    ) -> None:
        """Append the rows missing from the table, preserving duplicate counts.

        This is idempotent: a retry completes a partial write and is otherwise a no-op. Only
        existing rows that match on the non-null ``lookup`` column are compared. ``df`` is read
        several times, so it is materialized first unless ``is_stored`` says it already is.
        """
        if not self._is_written():
            self.append(df)
            return
        df = self._conformed(df) if is_stored else materialize(self._conformed(df))
        existing_df = self.matching(df, [lookup])
        self.append(df if existing_df.isEmpty() else find_missing_rows(df, existing_df))

    def replace(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, then truncate any others in ``partitions``.

        ``df`` may be derived from the rows it replaces. It is staged once, in full, before the
        table is modified, so the next write can complete an interrupted overwrite.
        """
        self._finish_interrupted()
        patterns = (
            f"{self.layout.partitioning.name}={value}/part-*" for value in partitions
        )
        old_files = [
            name for pattern in patterns for name in self.folder.find(pattern)[:1]
        ]
        self._overwrite_partitions(df)
        for stale_file in filter(self.folder.has, old_files):
            path = f"{self.folder.path}/{stale_file.partition('/')[0]}"
            self._formatted(self._scan([]).write).save(path, mode="overwrite")

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        The result must contain at least one row per affected partition. ``changes_df`` is read
        twice, so materialize it first if it is expensive to compute.
        """
        if affected_partitions := self.partitions_of(changes_df):
            self.replace(merge_fn(self.read(affected_partitions), changes_df))

    def update(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, rewriting only changed partitions.

        Neither may contain duplicates, and any row of ``new_df`` that is already in the table must
        also be in ``old_df``.
        """
        diff_df = materialize(
            diff_row_counts(self._conformed(new_df), self._conformed(old_df))
        )
        insert_flags = (
            diff_df.groupBy(self.layout.partitioning.value())
            .agg(F.max("copies") > 0)
            .collect()
        )
        if insert_flags:
            row_struct = struct(*self.layout.columns).alias("whole_row")
            deletes_df, inserts_df = (
                diff_df.filter(f"copies {op} 0").select(row_struct) for op in "<>"
            )
            existing_df = self.read(value for value, _ in insert_flags).select(
                row_struct
            )
            updated_df = skew_join(
                existing_df, deletes_df, ["whole_row"], "left_anti"
            ).union(inserts_df)
            self.replace(
                updated_df.select("whole_row.*"),
                [value for value, has_inserts in insert_flags if not has_inserts],
            )

    def _has_other_layout(self) -> bool:
        if self.folder.file_stamp() or self.folder.has("{*.parquet,part-*}"):
            return True
        return self.folder.has("*=*") and not self.folder.has(
            f"{self.layout.partitioning.name}=*"
        )

    def _is_written(self) -> bool:
        return self.folder.has("[^_.]*") or bool(self._interrupted())

    def _partitions_in(self, folder: Folder) -> dict[str, str]:
        names = folder.find(f"{self.layout.partitioning.name}=*")
        return {name.partition("=")[2]: f"{folder.path}/{name}" for name in names}

    def _partition_paths(self) -> dict[str, str]:
        folders = [self.folder, *self._interrupted()]
        return dict(
            entry for folder in folders for entry in self._partitions_in(folder).items()
        )

    def _interrupted(self) -> list[Folder]:
        """Return the staging directory, if any, that is fully written but not fully committed."""
        markers = (
            self.folder.find(f"{_STAGE}/{_COMPLETE}")
            if self.layout.partitioning
            else []
        )
        return [self.folder / marker.partition("/")[0] for marker in markers]

    def _finish_interrupted(self) -> None:
        for staging_dir in self._interrupted():
            self._overwrite_partitions(
                self._scan(list(self._partitions_in(staging_dir).values()))
            )
            staging_dir.move(_COMPLETE, staging_dir, _PUBLISHED)

    def _overwrite_partitions(self, df: DataFrame) -> None:
        if self.layout.partitioning is None:
            raise ValueError("a table without partitions can only be appended to")
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.save(self.folder.path, mode="overwrite")

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.layout.columns)
        file_format = self.layout.format
        schema = to_ddl(self.layout.columns)
        return self.spark.read.load(
            paths, file_format, schema, **READ_OPTIONS.get(file_format, {})
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        columns = self.layout.columns.items()
        return df.selectExpr(
            *(f"CAST({name} AS {dtype}) {name}" for name, dtype in columns)
        )

    def _formatted(self, writer: DataFrameWriter) -> DataFrameWriter:
        file_format = self.layout.format
        return writer.format(file_format).options(**WRITE_OPTIONS.get(file_format, {}))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer, rebalancing to coalesce small partitions and split large ones."""
        df = self._conformed(df)
        partitioning = self.layout.partitioning
        if partitioning is None:
            return self._formatted(df.hint("rebalance").write)
        return self._formatted(
            df.withColumn(partitioning.name, partitioning.value())
            .hint("rebalance", partitioning.name)
            .sortWithinPartitions(partitioning.name, *self.layout.sort_by)
            .write.partitionBy(partitioning.name)
        )
