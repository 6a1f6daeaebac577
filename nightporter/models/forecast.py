"""Daily login forecasts per instance, used to detect audit outages and login spikes.

The model uses the full history with exponentially decaying weights. The fleet total for a weekday
is that weekday's winsorized mean, which is robust to a single spike or outage. Each instance gets
its average share of that total. Instances driven by automation don't follow the working week, so
an instance's own slope against the fleet is used to the extent that it differs significantly.
"""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from nightporter.functions.clock import to_date
from nightporter.sources.scratch import materialize

HALF_LIFE = timedelta(weeks=4)
_DAYS_PER_WEEK = 7


def _collect_fleet_history(
    daily_counts: DataFrame, half_life: timedelta
) -> pd.DataFrame:
    """Collect the ``fleet`` total and decay ``weight`` for each ``day`` since the first login."""
    totals = dict(daily_counts.where("day < 0").groupBy("day").sum("logins").collect())
    days = np.arange(min(totals, default=-1), 0)
    weights = 0.5 ** (-days / (half_life / timedelta(days=1)))
    fleet_totals = [float(totals.get(day, 0)) for day in days]
    return pd.DataFrame(
        {"day": days, "fleet": fleet_totals, "weight": weights / weights.sum()}
    )


def _winsorized_mean(days: pd.DataFrame) -> float:
    """Return the weighted mean, clipping the lowest and highest totals to the next closest."""
    trimmed = np.sort(days.fleet)[1:-1] if len(days) > 2 else days.fleet
    return float(
        np.average(days.fleet.clip(trimmed.min(), trimmed.max()), weights=days.weight)
    )


def _fit_instance_regressions(
    daily_counts: DataFrame, history: pd.DataFrame, fleet_mean: float
) -> DataFrame:
    """Fit each instance's ``mean`` and ``slope`` against the fleet total by weighted regression.

    Days without logins contribute zero to an instance's sums, so they need no rows.
    """

    def weighted_sum(value: Column) -> Column:
        return F.sum(col("weight") * value)

    logins = col("logins").cast("double")
    mean = weighted_sum(col("logins"))
    fleet_variance = lit(
        round(float(history.weight @ (history.fleet - fleet_mean) ** 2), 9)
    )
    degrees_of_freedom = max(float(1 / (history.weight @ history.weight)) - 2, 0)
    covariance = weighted_sum(logins * (col("fleet") - fleet_mean))
    share = try_divide(mean, lit(fleet_mean))
    raw_slope = try_divide(covariance, fleet_variance)
    residual_variance = greatest(
        weighted_sum(logins**2) - mean**2 - raw_slope * covariance, lit(0)
    )
    slope_variance = try_divide(residual_variance, fleet_variance * degrees_of_freedom)
    # Shrink the slope towards the instance's share: a difference within two standard errors is
    # ignored, while a much larger one is kept almost in full.
    slope_weight = greatest(
        1 - try_divide(4 * slope_variance, (raw_slope - share) ** 2), lit(0)
    )
    slope = zeroifnull(share) + zeroifnull(slope_weight * (raw_slope - share))
    history_df = daily_counts.sparkSession.createDataFrame(pa.table(history))
    return (
        daily_counts.join(history_df, "day")
        .groupBy("instance")
        .agg(mean.alias("mean"), slope.alias("slope"))
    )


def forecast_week(
    logins: DataFrame, cutoff: date, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Return forecast and actual logins per instance and day for the week starting at ``cutoff``.

    Only instances seen before ``cutoff`` are included. A day's weight halves every ``half_life``.
    """
    day_offset = datediff(to_date("logon_time"), lit(cutoff)).alias("day")
    daily_counts = materialize(
        logins.groupBy("instance", day_offset).agg(count("*").alias("logins"))
    )
    history = _collect_fleet_history(daily_counts, half_life)
    fleet_mean = float(history.weight @ history.fleet)
    weekday_means = {
        weekday: _winsorized_mean(days)
        for weekday, days in history.groupby(history.day % _DAYS_PER_WEEK)
    }
    weekday_effects = [
        weekday_means.get(weekday, fleet_mean) - fleet_mean
        for weekday in range(_DAYS_PER_WEEK)
    ]
    forecast_days = _fit_instance_regressions(daily_counts, history, fleet_mean).select(
        "*", posexplode(lit(weekday_effects)).alias("day", "swing")
    )
    previous_week = daily_counts.selectExpr(
        "instance", f"day + {_DAYS_PER_WEEK} day", "logins last_week"
    )
    return (
        forecast_days.join(daily_counts, ["instance", "day"], "left")
        .join(previous_week, ["instance", "day"], "left")
        .select(
            "instance",
            date_add(lit(cutoff), col("day")).alias("login_date"),
            zeroifnull("logins").alias("actual"),
            zeroifnull("last_week").alias("last_week"),
            expr("round(greatest(mean + slope * swing, 0D), 6) AS forecast"),
        )
    )
