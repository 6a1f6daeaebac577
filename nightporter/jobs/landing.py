"""Land the raw log partitioned by date and hour, so jobs read only the hours they need."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    hour,
    length,
    size,
    zeroifnull,
)

from nightporter.functions.clock import to_date, to_seconds
from nightporter.sources.schemas import INPUT_SCHEMAS
from nightporter.sources.tables import TableLayout, Partitioning, Table

# The two extra columns duplicate the timestamps in types that support Parquet predicate pushdown.
LANDED_LOG_LAYOUT = TableLayout(
    INPUT_SCHEMAS["audit_log"] | {"log_second": "bigint", "delivery": "date"},
    Partitioning.by_hour("log_hour", "time_created"),
    sort_by=("delivery", "log_second"),
)


class LandedLog:
    """Raw records partitioned by the hour of ``time_created``, usable as any job's input log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, LANDED_LOG_LAYOUT)

    def land(self, records: DataFrame) -> None:
        """Append complete deliveries, where a delivery is all records collected on one date.

        Late-arriving records add a file to their event-hour partition; files are never rewritten.
        Reloading a delivery appends only records that are new or that an interrupted write missed.
        """
        derived_columns = {
            "log_second": to_seconds("time_created"),
            "delivery": to_date("collected_at"),
        }
        self.table.append_missing(
            records.withColumns(derived_columns), "record_id", is_stored=True
        )

    def inventory(self) -> DataFrame:
        """Return summary statistics for each hourly partition."""
        hour_keys = to_date("time_created").alias("log_date"), hour(
            "time_created"
        ).alias("log_hour")
        return (
            self.table.read()
            .groupBy(*hour_keys)
            .agg(
                count("*").alias("records"),
                count_distinct("record_id").alias("distinct_records"),
                size(collect_set("delivery")).cast("long").alias("deliveries"),
                F.min("time_created").alias("first_created"),
                F.max("time_created").alias("last_created"),
                zeroifnull(F.sum(length("message"))).alias("message_length"),
            )
        )
