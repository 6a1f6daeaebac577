"""Queries for applying and maintaining the allow-list."""

from pyspark.sql import DataFrame, SparkSession

from nightporter.models.suggestions import suggest_entries
from nightporter.operators import allow_list
from nightporter.operators.sessions import with_local_times
from nightporter.plans.detection import Detection


def _load_sessions_and_allow_list(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    detection = Detection.over(spark, data_dir)
    return detection.daily_sessions(), detection.inputs.read("known_admins")


def sessions_known_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily sessions, with local times and Jalali dates, to each matching allow-list entry."""
    sessions, known_admins = _load_sessions_and_allow_list(spark, data_dir)
    return allow_list.attribute_to_personnel(with_local_times(sessions), known_admins)


def allow_list_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each entry's usage and whether it is incomplete, invalid, too broad or unused."""
    return allow_list.review_entries(*_load_sessions_and_allow_list(spark, data_dir))


def client_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the workstation owner for each unattributed session, using all allow-list patterns."""
    return allow_list.client_owners(*_load_sessions_and_allow_list(spark, data_dir))


def allow_list_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest entries that suppress recurring false positives and match no confirmed threat."""
    return suggest_entries(Detection.over(spark, data_dir))
