"""Central store of candidate sysadmin logins, with one batch per detection run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightporter.functions.clock import moment
from nightporter.operators.joins import skew_join
from nightporter.plans.detection import Detection
from nightporter.sources.schemas import INPUT_SCHEMAS, LOGIN_EVENT_SCHEMA
from nightporter.sources.tables import TableLayout, Partitioning, Table

LOGON_STORE_LAYOUT = TableLayout(
    INPUT_SCHEMAS["logon_records"],
    Partitioning.by_name("instance"),
    sort_by=("batch_time",),
)
LOGON_ARCHIVE_LAYOUT = TableLayout(
    {"batch_time": "timestamp_ntz", **LOGIN_EVENT_SCHEMA},
    Partitioning.by_day("batch_date", "batch_time"),
    sort_by=("instance", "batch_time"),
)


def _with_latest_batch_time(df: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``newest``, the latest ``batch_time`` in ``batches`` for each row's instance."""
    latest_batch_times = batches.groupBy("instance").agg(
        F.max("batch_time").alias("newest")
    )
    return skew_join(df, latest_batch_times, ["instance"], "left")


def get_latest_batches(logons: DataFrame) -> DataFrame:
    """Return all rows in the latest batch for each instance."""
    return (
        _with_latest_batch_time(logons, logons)
        .filter("batch_time = newest")
        .drop("newest")
    )


class LogonStore:
    """Each instance's current batch, partitioned so updates rewrite only the affected instances."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, LOGON_STORE_LAYOUT)

    def apply(self, batches: DataFrame) -> None:
        """Upsert each instance's latest batch, keeping only stored rows that are newer than it.

        New rows use their audit ``record_id`` as ``logon_id``.
        """

        def upsert_batches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            retained = _with_latest_batch_time(existing, incoming).filter(
                "newest IS NULL OR batch_time > newest"
            )
            return retained.drop("newest").unionByName(
                get_latest_batches(incoming).select(*existing.columns)
            )

        self.table.merge(
            batches.withColumnRenamed("record_id", "logon_id"), upsert_batches
        )

    def purge(self) -> None:
        """Delete superseded batches, keeping each instance's latest batch regardless of age."""
        self.table.replace(get_latest_batches(self.table.read()))


def archive_logons(detection: Detection, path: str) -> Table:
    """Append each run's batch to an archive that is never purged."""
    table = Table(detection.inputs.spark, path, LOGON_ARCHIVE_LAYOUT)
    table.append_missing(
        detection.in_batches(detection.candidates()), lookup="record_id"
    )
    return table


def read_archived_batch(
    archive: Table, instance: str, batch_time: datetime
) -> DataFrame:
    """Read one batch for one instance, scanning only that day's partition."""
    partition_df = archive.read([str(batch_time.date())])
    return partition_df.filter(
        (col("instance") == instance) & (col("batch_time") == moment(batch_time))
    )
