"""Anomaly scoring of sessions by the rarity of their features. No labels or lists are required.

The baseline counts historical sessions per feature and value. *Novelty* features describe a
specific login or client: an unseen value gets a penalty that decays quickly as the value recurs.
*Pattern* features describe sessions across the fleet and are scored by their information content.

Extreme counts should score higher than merely unseen ones, so a session also gets an uncapped
penalty for each doubling of its failures, its instances, and its login attempts relative to that
login's average.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    hour,
    inline,
    lit,
    log,
    log2,
    struct,
    when,
)

from nightporter.functions.columns import integer_divide
from nightporter.models.features import is_before, log2_bucket, build_session_features
from nightporter.operators.joins import skew_join
from nightporter.operators.sessions import DAILY_SESSION_KEY
from nightporter.plans.detection import Detection

_PATTERN_FEATURES = ("failures", "instances")
# An unseen novelty value scores about the same as a pattern found in 1 of 20 sessions.
_NOVELTY_PENALTY = 3.0
_PENALTY_PER_DOUBLING = 0.5
_COUNT_FEATURES = ("login_attempts", *_PATTERN_FEATURES)


def _explode_features(sessions: DataFrame) -> DataFrame:
    """Return one row per session and feature (``trait``), with its ``value``.

    A newline is a safe separator because names never contain one.
    """
    features = {
        "client": ["client"],
        "login": ["login"],
        "login_client": ["login", "client"],
        "login_hours": ["login", integer_divide(hour("start_ts"), 6)],
        "failures": [log2_bucket("failures")],
        "instances": [log2_bucket("instances")],
    }
    feature_structs = [
        struct(lit(name).alias("trait"), concat_ws("\n", *parts).alias("value"))
        for name, parts in features.items()
    ]
    return sessions.select(
        *DAILY_SESSION_KEY, *_COUNT_FEATURES, inline(array(*feature_structs))
    )


def fit_baseline(sessions: DataFrame) -> DataFrame:
    """Compute the session count (``seen``) and mean logins (``usual``) per feature and value."""
    grouped = _explode_features(sessions).groupBy("trait", "value")
    return grouped.agg(count("*").alias("seen"), avg("login_attempts").alias("usual"))


def score(sessions: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute each session's anomaly score and flag login-client pairs not in the baseline."""
    seen_count = col("seen")
    feature = col("trait")
    total_sessions = (
        baseline.filter(feature == _PATTERN_FEATURES[0])
        .select(F.sum(seen_count))
        .scalar()
    )
    feature_score = when(
        feature.isin(*_PATTERN_FEATURES),
        log((coalesce(total_sessions, lit(0)) + 1) / (seen_count + 1)),
    ).otherwise(_NOVELTY_PENALTY / (seen_count + 1))
    avg_logins = coalesce(F.max(when(feature == "login", col("usual"))), lit(1))
    login_ratio = greatest(col("login_attempts") / avg_logins, lit(1))
    doublings = log2(login_ratio * (col("failures") + 1) * col("instances"))
    return (
        skew_join(_explode_features(sessions), baseline, ["trait", "value"], "left")
        .fillna({"seen": 0})
        .withColumn("surprise", feature_score)
        .groupBy(*DAILY_SESSION_KEY, *_COUNT_FEATURES)
        .agg(
            bool_or((feature == "login_client") & (seen_count == 0)).alias(
                "is_new_client"
            ),
            F.round(F.sum("surprise") + _PENALTY_PER_DOUBLING * doublings, 6).alias(
                "score"
            ),
        )
        .drop(*_PATTERN_FEATURES)
    )


def anomaly_scores(detection: Detection, cutoff: date, baseline_path: str) -> DataFrame:
    """Fit a baseline on sessions before ``cutoff``, write it to a new path, and score the rest."""
    sessions = build_session_features(detection)
    fit_baseline(sessions.filter(is_before(cutoff))).write.parquet(baseline_path)
    baseline = detection.inputs.spark.read.parquet(baseline_path)
    return score(sessions.filter(~is_before(cutoff)), baseline)
