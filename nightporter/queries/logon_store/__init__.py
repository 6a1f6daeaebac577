"""Queries for the central logon store and the batches that scheduled runs write to it."""

from pyspark.sql import DataFrame, SparkSession

from nightporter.jobs.logon_store import LogonStore, archive_logons
from nightporter.operators import audit_health
from nightporter.operators.events import EVENT_COLUMNS
from nightporter.operators.instalments import split_by_time
from nightporter.plans.detection import Detection
from nightporter.sources.inputs import Inputs
from nightporter.sources.scratch import materialize, new_scratch_path


def _copy_store(inputs: Inputs) -> LogonStore:
    store = LogonStore(inputs.spark, new_scratch_path(inputs.spark))
    store.table.append(inputs.read("logon_records"))
    return store


def store_logon_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run's batch of candidate sysadmin logins to a new store, without purging."""
    return archive_logons(
        Detection.over(spark, data_dir), new_scratch_path(spark)
    ).read()


def merge_logon_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batches of all runs into a copy of the store, in two increments."""
    detection = Detection.over(spark, data_dir)
    store = _copy_store(detection.inputs)
    batches = materialize(
        detection.in_batches(detection.candidates().select(*EVENT_COLUMNS))
    )
    for increment in split_by_time(batches, "batch_time", 2):
        store.apply(increment)
    return store.table.read().drop("logon_id")


def latest_batch_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge a copy of the store, keeping only the latest batch per instance."""
    store = _copy_store(Inputs(spark, data_dir))
    store.purge()
    return store.table.read()


def batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch size and the latest login's instance per machine and non-empty run."""
    detection = Detection.over(spark, data_dir)
    return audit_health.batch_sizes(detection.in_batches(detection.candidates()))


def newest_event_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest candidate sysadmin login and its instance for each machine."""
    return audit_health.get_latest_logins(Detection.over(spark, data_dir).candidates())
