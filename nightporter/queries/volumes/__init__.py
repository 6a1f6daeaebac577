"""Queries on login volume, traffic sources and delivery latency."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from nightporter.jobs.summaries import LoginSummary, write_name_sketches
from nightporter.operators import volumes
from nightporter.plans.detection import Detection
from nightporter.sources.inputs import Inputs
from nightporter.sources.scratch import new_scratch_path


def login_summary_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Build the long-term daily summary of all logins by upserting deliveries in batches."""
    detection = Detection.over(spark, data_dir)
    summary = LoginSummary(detection, new_scratch_path(spark), new_scratch_path(spark))
    deliveries = summary.outstanding()
    boundaries = [len(deliveries) * i // num_batches for i in range(num_batches + 1)]
    for start, end in pairwise(boundaries):
        summary.merge(deliveries[start:end])
    return summary.table.read()


def approx_distinct_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct logins and clients per instance, day and fleet from stored sketches."""
    sketches = write_name_sketches(
        Detection.over(spark, data_dir), new_scratch_path(spark)
    )
    return volumes.estimate_distinct_names(sketches.read())


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery delay per machine to check that runs overlap enough."""
    return volumes.estimate_delivery_delays(Inputs(spark, data_dir).audit_log())


def approx_heavy_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter logins and clients as candidates for the service login list."""
    return volumes.find_heavy_hitters(Detection.over(spark, data_dir).logins())
