"""A threat classifier trained on analysts' verdicts, used to prioritize sessions for review."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    concat_ws,
    count_if,
    hour,
    lit,
    regexp_extract,
    transform,
)

from nightporter.models.features import (
    is_before,
    labels,
    log2_bucket,
    build_session_features,
    with_prior_day_counts,
)
from nightporter.operators.alerts import assign_verdicts
from nightporter.operators.sessions import DAILY_SESSION_KEY
from nightporter.plans.detection import Detection
from nightporter.sources.folders import Folder
from nightporter.sources.scratch import materialize

_DEFAULT_SCORE = 0.5


def _encode_count_features(count: str) -> Column:
    """Encode a count as one threshold term and one shared term per log2 bucket it reaches.

    Threshold terms capture non-linear effects; the shared term extrapolates to unseen counts.
    """
    terms = array_repeat(lit(count), log2_bucket(count))
    return concat(
        terms, transform(terms, lambda name, bucket: concat_ws(">", name, bucket))
    )


def extract_triage_features(detection: Detection) -> DataFrame:
    """Return each daily session's key and its array of feature terms (``traits``)."""
    sessions = build_session_features(detection)
    verdicts = assign_verdicts(
        sessions, detection.inputs.read("known_admins"), detection.presence()
    )
    count_cols = (
        "login_attempts",
        "failures",
        "instances",
        "login_days",
        "client_days",
        "pair_days",
    )
    categoricals = {
        "verdict": col("verdict"),
        "hour": hour("start_ts"),
        # Name prefixes distinguish workstations, servers and unmanaged devices by convention.
        "login_family": regexp_extract("login", r"\A\p{L}*", 0),
        "client_family": regexp_extract("client", r"\A\p{L}*", 0),
    }
    categorical_terms = array(
        *[concat_ws("=", lit(name), value) for name, value in categoricals.items()]
    )
    terms = concat(categorical_terms, *map(_encode_count_features, count_cols)).alias(
        "traits"
    )
    return with_prior_day_counts(verdicts, sessions).select(*DAILY_SESSION_KEY, terms)


def _hash_features(features: DataFrame) -> DataFrame:
    hasher = HashingTF(inputCol="traits", outputCol="features", numFeatures=2**14)
    return hasher.transform(features)


def _has_both_classes(labelled: DataFrame) -> bool:
    return labelled.select("label").distinct().count() == 2


def train(labelled: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to a new path. Skipped unless both classes occur."""
    if _has_both_classes(labelled):
        regression = LogisticRegression(regParam=0.03, maxIter=30, tol=1e-4)
        regression.fit(_hash_features(labelled)).save(model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Return each session's key and threat probability, or a default score if there is no model."""
    if not Folder(features.sparkSession, model_path).has("metadata"):
        return features.select(*DAILY_SESSION_KEY, lit(_DEFAULT_SCORE).alias("score"))
    scored = LogisticRegressionModel.load(model_path).transform(
        _hash_features(features)
    )
    probability = F.round(vector_to_array("probability")[1], 6)
    return scored.select(*DAILY_SESSION_KEY, probability.alias("score"))


def quality(scored: DataFrame) -> DataFrame:
    """Compute the session count, threat count and ROC AUC of labelled, scored sessions."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(scored) if _has_both_classes(scored) else None
    return scored.agg(
        F.count("*").alias("sessions"),
        count_if(col("label") == 1).alias("threats"),
        lit(auc).cast("double").alias("area_under_roc"),
    )


def triage(detection: Detection, cutoff: date, folder: str) -> DataFrame:
    """Train on the sessions before ``cutoff`` and score the rest.

    The ``model`` and its ``quality`` on the later labelled sessions are written to a new ``folder``.
    """
    features = materialize(extract_triage_features(detection))
    session_labels = labels(detection.inputs.read("session_reviews"))
    join_keys = list(DAILY_SESSION_KEY)
    train(
        materialize(features.filter(is_before(cutoff)).join(session_labels, join_keys)),
        f"{folder}/model",
    )
    scored = score(features.filter(~is_before(cutoff)), f"{folder}/model")
    quality(materialize(scored.join(session_labels, join_keys))).write.parquet(
        f"{folder}/quality"
    )
    return scored
