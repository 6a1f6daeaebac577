"""Data quality queries for the audit feed: completeness, timeliness and validity."""

from pyspark.sql import DataFrame, SparkSession

from nightporter.functions.clock import to_date, midnight
from nightporter.jobs import ingest
from nightporter.jobs.landing import LandedLog
from nightporter.operators import audit_health
from nightporter.operators.instalments import split_by_time
from nightporter.plans.detection import Detection
from nightporter.sources.inputs import Inputs
from nightporter.sources.scratch import new_scratch_path


def land_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into a new landing table in two increments and return its hourly inventory."""
    audit_log = (
        Inputs(spark, data_dir)
        .audit_log()
        .withColumn("delivered", midnight("collected_at"))
    )
    landed_log = LandedLog(spark, new_scratch_path(spark))
    for increment in split_by_time(audit_log, "delivered", 2):
        landed_log.land(increment)
    return landed_log.inventory()


def ingest_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed logins, quarantine unparseable records and return each record's outcome."""
    detection = Detection.over(spark, data_dir)
    records = ingest.ingest_audit_log(
        detection, new_scratch_path(spark), new_scratch_path(spark)
    )
    log_date = to_date("time_created").alias("log_date")
    return records.select(
        "record_id", log_date, "outcome", "copies", "login", "instance", "client"
    )


def audit_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each filter per day and machine, to detect over-filtering."""
    detection = Detection.over(spark, data_dir)
    return audit_health.compute_filter_funnel(detection.log(), detection.roster())


def audit_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message keys per provider to detect format drift and injected keys."""
    return audit_health.profile_message_fields(Inputs(spark, data_dir).audit_log())


def audit_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with no audit records per machine. Logins are still accepted during such gaps."""
    return audit_health.find_audit_gaps(Inputs(spark, data_dir).audit_log())


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify instances as monitored, audited but unmonitored, silent or not in the inventory."""
    inputs = Inputs(spark, data_dir)
    return audit_health.compute_audit_coverage(
        inputs.audit_log(), inputs.read("server_instances")
    )


def late_login_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate sysadmin logins that arrive too late for any run, for three lookbacks."""
    detection = Detection.over(spark, data_dir)
    logins = detection.distinct_candidates("collected_at")
    return audit_health.late_login_loss(logins, detection.settings.schedule)


def ambiguous_login_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find login messages with multiple logins, instances or clients, a sign of log injection."""
    return audit_health.find_ambiguous_logins(Inputs(spark, data_dir).audit_log())
