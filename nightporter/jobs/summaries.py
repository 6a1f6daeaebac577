"""Long-term login aggregates that are retained after the raw log is archived."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from nightporter.functions.clock import to_date
from nightporter.operators.events import deduplicate_events, parse_events
from nightporter.operators.sessions import SOURCE_KEY
from nightporter.operators.volumes import build_distinct_name_sketches
from nightporter.plans.detection import Detection
from nightporter.sources.schemas import LOGIN_SOURCE_SCHEMA
from nightporter.sources.scratch import materialize
from nightporter.sources.tables import TableLayout, Partitioning, Table

_LOGIN_DATE_PARTITIONING = Partitioning.by_day("day", "login_date")
_SUMMARY_KEY = ["login_date", *SOURCE_KEY]

LOGIN_SUMMARY_LAYOUT = TableLayout(
    {
        "login_date": "date",
        **LOGIN_SOURCE_SCHEMA,
        "logins": "bigint",
        "first_login": "timestamp_ntz",
        "last_login": "timestamp_ntz",
        "late_logins": "bigint",
        "last_delivery": "date",
    },
    _LOGIN_DATE_PARTITIONING,
    sort_by=SOURCE_KEY,
)
MERGED_DELIVERIES_LAYOUT = TableLayout({"delivery": "date"})
NAME_SKETCHES_LAYOUT = TableLayout(
    {
        "instance": "string",
        "login_date": "date",
        "records": "bigint",
        "login_sketch": "binary",
        "client_sketch": "binary",
    },
    _LOGIN_DATE_PARTITIONING,
)


def _merge_deliveries(existing: DataFrame, parts: DataFrame) -> DataFrame:
    """Merge per-delivery aggregates, skipping those at or before the row's ``last_delivery``."""
    watermarks = existing.select(
        *_SUMMARY_KEY, col("last_delivery").alias("merged_until")
    )
    unmerged = (
        parts.join(watermarks, _SUMMARY_KEY, "left")
        .filter("merged_until IS NULL OR last_delivery > merged_until")
        .drop("merged_until")
    )
    return (
        existing.unionByName(unmerged)
        .groupBy(*_SUMMARY_KEY)
        .agg(
            F.sum("logins").alias("logins"),
            F.min("first_login").alias("first_login"),
            F.max("last_login").alias("last_login"),
            F.sum("late_logins").alias("late_logins"),
            F.max("last_delivery").alias("last_delivery"),
        )
    )


class LoginSummary:
    """One row per day, instance, login and client, updated per delivery (``collected_at`` date).

    A delivery rewrites only the day partitions it touches, including past days for late records.
    """

    def __init__(
        self, detection: Detection, summary_path: str, progress_path: str
    ) -> None:
        self.detection = detection
        self.table = Table(detection.inputs.spark, summary_path, LOGIN_SUMMARY_LAYOUT)
        self.progress = Table(
            detection.inputs.spark, progress_path, MERGED_DELIVERIES_LAYOUT
        )

    def run(self, until: date = date.max) -> list[date]:
        """Merge pending deliveries up to and including ``until``, the last complete delivery."""
        deliveries = [delivery for delivery in self.outstanding() if delivery <= until]
        self.merge(deliveries)
        return deliveries

    def outstanding(self) -> list[date]:
        """Return the deliveries in the log that are not yet marked as merged, oldest first.

        Raises if a delivery arrives after a later one was merged, as it would look like a duplicate.
        """
        log, delivery = self.detection.inputs.delivered_log(), col("delivery")
        if merged := {day for (day,) in self.progress.read().distinct().collect()}:
            first, last = min(merged), max(merged)
            missing_dates = {
                first + timedelta(days) for days in range((last - first).days)
            } - merged
            log = log.filter(
                (delivery < first) | (delivery > last) | delivery.isin(missing_dates)
            )
        pending = sorted(day for (day,) in log.select(delivery).distinct().collect())
        if pending and merged and pending[0] < max(merged):
            raise ValueError(
                f"the delivery of {pending[0]} came after that of {max(merged)}"
            )
        return pending

    def merge(self, deliveries: list[date]) -> None:
        """Merge ``deliveries``, the oldest pending ones, in a single scan of only their records."""
        if not deliveries:
            return
        in_range = col("delivery").between(min(deliveries), max(deliveries))
        log = self.detection.inputs.delivered_log().filter(in_range)
        delivery = to_date("collected_at")
        partial_aggregates = (
            deduplicate_events(
                parse_events(log, self.detection.settings), "collected_at"
            )
            .withColumns(
                {"login_date": to_date("logon_time"), "last_delivery": delivery}
            )
            .groupBy(*_SUMMARY_KEY, "last_delivery")
            .agg(
                count("*").alias("logins"),
                F.min("logon_time").alias("first_login"),
                F.max("logon_time").alias("last_login"),
                count_if(expr("last_delivery > login_date")).alias("late_logins"),
            )
        )
        self.table.merge(materialize(partial_aggregates), _merge_deliveries)
        merged_deliveries = self.table.spark.tvf.explode(lit(deliveries)).toDF(
            "delivery"
        )
        self.progress.append(merged_deliveries)


def write_name_sketches(detection: Detection, path: str) -> Table:
    """Write distinct-count sketches of logins and clients for each day in the log."""
    table = Table(detection.inputs.spark, path, NAME_SKETCHES_LAYOUT)
    table.replace(build_distinct_name_sketches(detection.logins()))
    return table
