"""Queries that detect stolen and shared credentials among candidate sysadmin logins."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightporter.operators import behaviour, events, shared_use
from nightporter.operators.events import EVENT_COLUMNS, FAILED_LOGIN, LOGIN
from nightporter.plans.detection import Detection
from nightporter.queries import HISTORY_END
from nightporter.sources.scratch import materialize


def client_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One login appearing from two different clients within a minute."""
    return behaviour.client_switches(
        Detection.over(spark, data_dir).distinct_candidates()
    )


def instance_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins that access five or more instances from one client within a single run."""
    detection = Detection.over(spark, data_dir)
    return behaviour.instance_sweeps(
        detection.in_batches(detection.distinct_candidates())
    )


def success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely brute-forced logins: successes within ten minutes of five or more failures."""
    detection = Detection.over(spark, data_dir)
    attempts = events.parse_events(
        detection.log(), detection.settings, [LOGIN, FAILED_LOGIN]
    )
    attempts = materialize(
        events.deduplicate_events(detection.possible_admins(attempts), "action")
    )
    successes, failures = (
        attempts.filter(col("action") == action).select(*EVENT_COLUMNS)
        for action in (LOGIN, FAILED_LOGIN)
    )
    return behaviour.success_after_failures(successes, failures)


def login_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a login's volume reaches five times its average over the preceding week."""
    return behaviour.detect_volume_spikes(
        Detection.over(spark, data_dir).distinct_candidates()
    )


def usual_login_hours(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_END
) -> DataFrame:
    """Report each login's baseline hours before ``cutoff`` and its later activity outside them."""
    return behaviour.compute_usual_hours(
        Detection.over(spark, data_dir).distinct_candidates(), cutoff
    )


def login_hop_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace lateral movement between database machines back to the originating client."""
    return behaviour.trace_hop_chains(
        Detection.over(spark, data_dir).distinct_candidates()
    )


def login_client_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the login-client graph."""
    return shared_use.find_login_client_components(
        Detection.over(spark, data_dir).candidate_sources()
    )


def threat_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logins and clients by graph proximity to the clients of confirmed threats."""
    detection = Detection.over(spark, data_dir)
    reviews = detection.inputs.read("session_reviews")
    return shared_use.threat_proximity(detection.candidate_sources(), reviews)
