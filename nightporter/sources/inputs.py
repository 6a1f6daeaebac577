"""Locate the input tables and read them with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from nightporter.functions.clock import to_date
from nightporter.sources.folders import Folder
from nightporter.sources.formats import READ_OPTIONS
from nightporter.sources.periods import (
    ALL_TIME,
    Period,
    overlaps_hour,
    filter_by_periods,
)
from nightporter.sources.schemas import (
    INPUT_SCHEMAS,
    Columns,
    check_schema,
    to_ddl,
    create_empty_df,
)

# Maximum micro-batch size when processing a backlog, unless the source sets its own limit.
_BYTES_PER_MICRO_BATCH = 8 << 30
_NO_FILES_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@lru_cache
def _infer_file_schema(
    spark: SparkSession, path: str, file_format: str, file_stamp: tuple[int, int]
) -> StructType:
    """Infer a file's schema. This runs a Spark job, so it is cached until mtime or size changes."""
    return spark.read.load(path, file_format).schema


@dataclass(frozen=True)
class Source:
    """A table in any format that Spark reads, such as Parquet, ORC, CSV or JSON.

    With the format ``table``, the path is a name in the session's catalog. ``jdbc`` takes no path.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        schema: StructType | str | None,
    ) -> DataFrame:
        reader = reader.options(**{**READ_OPTIONS.get(self.format, {}), **self.options})
        if self.format == "table":
            return reader.table(self.path)
        return reader.load(self.path, self.format, schema)

    def _known_schema(
        self, spark: SparkSession, columns: Columns
    ) -> StructType | str | None:
        if self.format in READ_OPTIONS:
            return to_ddl(columns)
        file_stamp = (
            self.format in ("parquet", "orc") and Folder(spark, self.path).file_stamp()
        )
        return (
            _infer_file_schema(spark, self.path, self.format, file_stamp)
            if file_stamp
            else None
        )

    def read(self, spark: SparkSession, columns: Columns) -> DataFrame:
        """Read the table with all its columns and validate the declared ones."""
        df = self._load(spark.read, self._known_schema(spark, columns))
        check_schema(self.path or self.format, df.schema, columns)
        return df

    def read_if_present(self, spark: SparkSession, columns: Columns) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table has no files yet."""
        try:
            return self.read(spark, columns)
        except AnalysisException as error:
            if error.getCondition() not in _NO_FILES_ERRORS:
                raise
            return create_empty_df(spark, columns)

    def stream(self, spark: SparkSession, columns: Columns) -> DataFrame:
        """Read the table as a stream. For file sources, the path must be a folder."""
        self.read_if_present(spark, columns)
        reader = spark.readStream
        if not any(option.lower().endswith("pertrigger") for option in self.options):
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_MICRO_BATCH)
        return self._load(reader, to_ddl(columns))

    def read_hours(
        self, spark: SparkSession, columns: Columns, periods: Sequence[Period]
    ) -> DataFrame:
        """Like :meth:`read`, but skip listing ``log_hour=`` partitions outside the periods."""
        can_prune = self.format == "parquet" and tuple(periods) != ALL_TIME
        if not (
            partitions := can_prune and Folder(spark, self.path).find("log_hour=*")
        ):
            return self.read(spark, columns)
        paths = [
            f"{self.path}/{p}"
            for p in partitions
            if overlaps_hour(periods, p.partition("=")[2])
        ]
        if not paths:
            return create_empty_df(spark, columns)
        df = spark.read.options(**self.options).parquet(*paths)
        check_schema(self.path, df.schema, columns)
        return df


class Inputs:
    """The input tables of a fleet.

    Each table defaults to ``<folder>/<name>.parquet``. Override its location by keyword with a
    Parquet path or a :class:`Source`. Every read reflects the table's current contents.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **locations: str | Source
    ) -> None:
        unknown_tables = sorted(set(locations) - set(INPUT_SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown input tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self._folder = folder
        self._locations = locations

    def relocated(self, **locations: str | Source) -> Inputs:
        """Return a copy with the given table locations overridden."""
        return Inputs(self.spark, self._folder, **{**self._locations, **locations})

    def _source(self, name: str) -> Source:
        if name in self._locations:
            location = self._locations[name]
            return location if isinstance(location, Source) else Source(str(location))
        if self._folder is None:
            raise ValueError(f"no location is given for the input table {name}")
        return Source(f"{self._folder}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        columns = INPUT_SCHEMAS[name]
        return self._source(name).read(self.spark, columns).selectExpr(*columns)

    def check(self, *names: str) -> None:
        """Fail fast if any of the tables is missing or doesn't match its declared schema."""
        for name in names:
            self._source(name).read(self.spark, INPUT_SCHEMAS[name])

    def read_if_present(self, name: str) -> DataFrame:
        columns = INPUT_SCHEMAS[name]
        return (
            self._source(name).read_if_present(self.spark, columns).selectExpr(*columns)
        )

    def stream(self, name: str) -> DataFrame:
        columns = INPUT_SCHEMAS[name]
        return self._source(name).stream(self.spark, columns).selectExpr(*columns)

    def audit_log(self, periods: Sequence[Period] = ALL_TIME) -> DataFrame:
        """Return the audit records created in any of the periods.

        Partition pruning applies to landed logs and to logs partitioned by ``log_date``.
        """
        columns = INPUT_SCHEMAS["audit_log"]
        log_df = self._source("audit_log").read_hours(self.spark, columns, periods)
        return filter_by_periods(log_df, "time_created", periods).selectExpr(*columns)

    def delivered_log(self) -> DataFrame:
        """Return the log with ``delivery``, the ``collected_at`` date used to prune landed logs."""
        columns = INPUT_SCHEMAS["audit_log"]
        log_df = self._source("audit_log").read(self.spark, columns)
        is_landed = {"log_hour", "delivery"} <= set(log_df.columns)
        delivery = log_df["delivery"] if is_landed else to_date("collected_at")
        return log_df.select(*columns, delivery.alias("delivery"))
