"""Detection quality metrics: alert delays, and rule performance against analysts' labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    grouping,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from nightporter.functions.clock import seconds_between
from nightporter.operators.joins import skew_join
from nightporter.operators.sessions import DAILY_SESSION_KEY, SOURCE_KEY

NOT_PARSED = "not_parsed"
SERVICE = "service"
ROSTER = "roster"


def find_first_alerts(run_logins: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each login in an alerted session, with the ``delay`` until the first alerting run."""
    join_keys = ["run_time", *SOURCE_KEY]
    alerted = skew_join(
        run_logins, alerts.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    delay = F.min(seconds_between("logon_time", "run_time")).alias("delay")
    return alerted.groupBy("instance", "record_id").agg(delay)


def compute_alert_delays(
    retrospective_alerts: DataFrame, live_alerts: DataFrame
) -> DataFrame:
    """Compute live alert delay statistics per instance for logins that alert retrospectively.

    Both inputs come from :func:`find_first_alerts`. The quantiles are exact; each window partition
    has at most one row per second of the lookback.
    """
    delay, count = col("delay"), col("count")
    reported_count = when(delay.isNotNull(), count)
    instance_window = Window.partitionBy("instance")

    def delay_percentile(percent: int) -> Column:
        is_reached = 100 * col("so_far") >= percent * col("reported")
        return F.min(when(is_reached, delay)).alias(f"p{percent}_seconds")

    return (
        retrospective_alerts.drop("delay")
        .join(live_alerts, ["instance", "record_id"], "left")
        .groupBy("instance", "delay")
        .count()
        .withColumn(
            "so_far", F.sum(reported_count).over(instance_window.orderBy("delay"))
        )
        .withColumn("reported", F.sum(reported_count).over(instance_window))
        .groupBy("instance")
        .agg(
            F.sum(count).alias("logins"),
            zeroifnull(F.sum(when(delay.isNull(), count))).alias("missed"),
            try_divide(F.sum(delay * count), F.sum(reported_count)).alias(
                "mean_seconds"
            ),
            delay_percentile(50),
            delay_percentile(95),
            F.max(delay).alias("max_seconds"),
        )
    )


def compute_rule_quality(
    parsed_sessions: DataFrame,
    verdicts: DataFrame,
    labels: DataFrame,
    is_service: Column,
) -> DataFrame:
    """Aggregate analysts' labels by daily session outcome, per instance and overall.

    ``parsed_sessions`` covers all logins, while ``verdicts`` covers only the candidates. A labelled
    session without a verdict is counted under the filter that dropped it.
    """
    join_keys = list(DAILY_SESSION_KEY)
    drop_reason = when(isnull("is_parsed"), NOT_PARSED).when(is_service, SERVICE)
    outcomes = (
        verdicts.join(labels, join_keys, "full")
        .join(
            parsed_sessions.select(*join_keys, lit(True).alias("is_parsed")),
            join_keys,
            "left",
        )
        .withColumn("outcome", coalesce("verdict", drop_reason.otherwise(ROSTER)))
    )
    grouping_sets = [["instance", "outcome"], ["outcome"]]
    outcome_counts = outcomes.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        when(grouping("instance") == 1, "total").otherwise("instance").alias("grain"),
        F.count("*").alias("sessions"),
        count_if(col("label") == 1).alias("threats"),
        count_if(col("label") == 0).alias("harmless"),
    )
    total_threats = F.sum("threats").over(Window.partitionBy("grain", "instance"))
    return outcome_counts.withColumn(
        "threat_share", try_divide("threats", total_threats)
    ).select(
        "grain",
        coalesce("instance", lit("ALL")).alias("instance"),
        "outcome",
        "sessions",
        "threats",
        "harmless",
        expr("try_divide(threats, threats + harmless) threat_rate"),
        "threat_share",
    )
