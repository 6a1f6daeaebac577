"""Audit log volume metrics, computed from summaries that stay small regardless of log size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from nightporter.functions.clock import to_date, micros_between
from nightporter.sources.scratch import materialize

# 2 ** 14 registers give a standard error of 0.8 percent, in at most 16 KB per sketch.
_SKETCH_PRECISION = 14
# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def build_distinct_name_sketches(logins: DataFrame) -> DataFrame:
    """Return row counts and HyperLogLog sketches of logins and clients per instance and day."""
    return logins.groupBy("instance", to_date("logon_time").alias("login_date")).agg(
        count("*").alias("records"),
        hll_sketch_agg("login", _SKETCH_PRECISION).alias("login_sketch"),
        hll_sketch_agg("client", _SKETCH_PRECISION).alias("client_sketch"),
    )


def estimate_distinct_names(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per instance and day, per instance, per day and in total."""
    grains = lit(["instance_day", "instance", "day", "total"])
    return (
        sketches.withColumn("login_day", col("login_date").cast("string"))
        .cube("instance", "login_day")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("login_sketch")).alias("logins"),
            hll_sketch_estimate(hll_union_agg("client_sketch")).alias("clients"),
        )
        .select("grain", "instance", "login_day", "records", "logins", "clients")
        .fillna("ALL", ["instance", "login_day"])
    )


def estimate_delivery_delays(audit_log: DataFrame) -> DataFrame:
    """Estimate per-machine quantiles of the delay in seconds from record creation to arrival."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = percentile_approx("delay", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        audit_log.withColumn(
            "delay", micros_between("time_created", "collected_at") / 1_000_000
        )
        .groupBy("machine_name")
        .agg(
            count("*").alias("records"),
            count_if(col("delay") > 60).alias("over_minute"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_heavy_hitters(logins: DataFrame, share_denominator: int = 2000) -> DataFrame:
    """Return the logins and clients that account for at least ``1 / share_denominator`` of rows.

    Counts are exact. Partial aggregation shuffles one row per name and task, which is cheaper than
    the second pass over the log that a frequency sketch would need to identify its items.
    """
    names = logins.unpivot([], ["login", "client"], "source_kind", "source_name")
    counts = materialize(names.groupBy(*names.columns).agg(count("*").alias("logins")))
    total = counts.filter("source_kind = 'login'").select(F.sum("logins")).scalar()
    return counts.withColumn("total_logins", total).filter(
        col("logins") * share_denominator >= col("total_logins")
    )
