"""Detect password spraying: failed attempts from one client on many distinct logins in a run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from nightporter.jobs.monitor import RunRange
from nightporter.operators.events import FAILED_LOGIN, parse_events
from nightporter.sources.tables import TableLayout, Partitioning
from nightporter.streaming.run_job import RunJob

SPRAYS_LAYOUT = TableLayout(
    {
        "run_time": "timestamp_ntz",
        "client": "string",
        "failures": "bigint",
        "logins": "bigint",
        "instances": "bigint",
    },
    Partitioning.by_day("run_date", "run_time"),
)


class FailedLoginSprays(RunJob):
    """Appends each run's findings to ``sprays``. No logins are excluded from detection."""

    least_logins = 10

    def events(self, audit_log_df: DataFrame) -> DataFrame:
        return parse_events(audit_log_df, self.settings, [FAILED_LOGIN])

    def release(self, events_df: DataFrame, runs: RunRange) -> None:
        client_stats_df = (
            events_df.distinct()
            .groupBy("run_time", "client")
            .agg(
                count("*").alias("failures"),
                count_distinct("login").alias("logins"),
                count_distinct("instance").alias("instances"),
            )
        )
        sprays_df = client_stats_df.filter(col("logins") >= self.least_logins)
        self.table("sprays", SPRAYS_LAYOUT).append_missing(sprays_df, lookup="run_time")

    def result(self) -> DataFrame:
        return self.table("sprays", SPRAYS_LAYOUT).read()
