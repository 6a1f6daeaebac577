"""Tests for approximate aggregates against exact results, and for ML models on held-out days."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest

from nightporter.models.anomalies import anomaly_scores
from nightporter.models.forecast import forecast_week
from nightporter.models.rhythms import cluster_logins
from nightporter.models.suggestions import suggest_entries
from nightporter.models.triage import triage
from nightporter.plans.detection import Detection
from nightporter.queries import HISTORY_END, learned, volumes
from nightporter.queries.statements import build_statement
from tests.support import at, to_multiset, connect, record, collect_rows

SESSION_KEY = ["batch_time", "instance", "login", "client"]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def exact(folder):
    connection = connect(folder)
    for name in ("parse_login_events", "logon_sessions", "session_labels"):
        connection.execute(f"CREATE TABLE {name} AS {build_statement(name)}")
    return lambda sql: connection.sql(sql).df()


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(scored):
    positives, negatives = (
        scored.score[scored.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(
    spark, folder, exact
):
    actual = to_pandas(volumes.approx_distinct_logins(spark, folder))
    expected = exact(
        """SELECT coalesce(i, 'ALL') AS instance, coalesce(d, 'ALL') AS login_day,
            count(*) AS records, count(DISTINCT login) AS logins, count(DISTINCT client) AS clients
        FROM (SELECT instance i, logon_time::DATE::TEXT d, login, client FROM parse_login_events)
        GROUP BY CUBE (i, d)"""
    )
    joined = actual.merge(
        expected, on=["instance", "login_day", "records"], suffixes=("", "_true")
    )
    assert len(joined) == len(actual) == len(expected)
    for name in ("logins", "clients"):
        tolerance = np.maximum(2, 0.05 * joined[f"{name}_true"])
        assert (abs(joined[name] - joined[f"{name}_true"]) <= tolerance).all()
    assert set(
        zip(actual.grain, actual.instance == "ALL", actual.login_day == "ALL")
    ) == {
        ("instance_day", False, False),
        ("instance", False, True),
        ("day", True, False),
        ("total", True, True),
    }


def test_delay_quantiles_are_within_rank_tolerance(spark, folder, exact):
    actual = to_pandas(volumes.approx_delivery_delay(spark, folder)).set_index(
        "machine_name"
    )
    log = exact(
        "SELECT *, epoch_us(collected_at - time_created) AS micros FROM audit_log"
    )
    assert len(actual) == log.machine_name.nunique()
    for machine, micros in log.groupby("machine_name").micros:
        row = actual.loc[machine]
        assert (row.records, row.over_minute) == (len(micros), (micros > 60e6).sum())
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            estimate = round(row[name] * 1e6)
            assert (micros < estimate).mean() <= quantile + 0.002
            assert (micros <= estimate).mean() >= quantile - 0.002


def test_triage_meets_holdout_auc_threshold_and_reports_auc(
    spark, folder, exact, tmp_path
):
    scores = to_pandas(
        triage(Detection.over(spark, folder), HISTORY_END, str(tmp_path))
    )
    assert len(scores) == len(
        exact(f"FROM logon_sessions WHERE batch_time >= '{HISTORY_END}'")
    )
    assert scores.score.between(0, 1).all()
    auc = area_under_roc(scores.merge(exact("FROM session_labels"), on=SESSION_KEY))
    assert auc >= 0.8
    assert spark.read.parquet(
        f"{tmp_path}/quality"
    ).first().area_under_roc == pytest.approx(auc)


def test_anomaly_scores_meet_holdout_auc_threshold(spark, folder, exact):
    scores = to_pandas(learned.session_anomaly_scores(spark, folder))
    sessions = exact(
        f"""SELECT *, min(batch_time) OVER (PARTITION BY login, client) >= '{HISTORY_END}'
            AS is_new_client
        FROM logon_sessions QUALIFY batch_time >= '{HISTORY_END}'"""
    )
    joined = scores.merge(
        sessions, on=[*SESSION_KEY, "login_attempts", "is_new_client"]
    )
    assert len(joined) == len(scores) == len(sessions)
    assert np.isfinite(scores.score).all()
    assert (
        area_under_roc(scores.merge(exact("FROM session_labels"), on=SESSION_KEY))
        >= 0.75
    )


def make_small_history():
    log, reviews = [], []
    for day in range(15, 24):
        for clock, client, is_threat in (("10:00", "WS1", 0), ("03:00", f"PC{day}", 1)):
            log.append(record(at(clock, day), client=client))
            reviews.append(
                (len(reviews), date(2025, 3, day), "DB1", "ANN", client, is_threat)
            )
    return log, reviews


@pytest.mark.parametrize("model", [triage, anomaly_scores])
def test_future_reviews_and_logins_do_not_leak_into_scores(fleet, tmp_path, model):
    log, reviews = make_small_history()

    def score_first_day(name, **tables):
        scores = model(fleet(**tables), HISTORY_END, f"{tmp_path}/{name}")
        return dict(
            collect_rows(scores.where("day(batch_time) = 22"), "client", "score").keys()
        )

    baseline = score_first_day("before", audit_log=log, session_reviews=reviews)
    flipped_reviews = [
        (*row[:-1], 1 - row[-1]) if row[1] >= HISTORY_END else row for row in reviews
    ]
    future_log = [record(at("03:00", day), client="pc22") for day in (23, 24, 25)]
    assert (
        score_first_day(
            "after", audit_log=log + future_log, session_reviews=flipped_reviews
        )
        == baseline
    )
    assert baseline["PC22"] > baseline["WS1"]


@pytest.mark.parametrize("model", [triage, anomaly_scores])
def test_scores_increase_for_counts_beyond_training_range(fleet, tmp_path, model):
    log, reviews = make_small_history()
    for day in range(15, 22):
        log += [
            record(at("03:00", day), client=f"PC{day}", action=a)
            for a in ["LGIF", "LGIS"] * 3
        ]
    counts = {
        "USUAL": (1, 0),
        "EIGHT": (1, 8),
        "GUESSING": (1, 5000),
        "FLOODING": (5000, 0),
    }
    for client, (logins, failures) in counts.items():
        actions = ["LGIS"] * logins + ["LGIF"] * failures
        log += [
            record(at("10:00", 24), client=client, action=action) for action in actions
        ]
    scores = model(
        fleet(audit_log=log, session_reviews=reviews), HISTORY_END, f"{tmp_path}/model"
    )
    by_client = dict(collect_rows(scores, "client", "score").keys())
    assert (
        by_client["GUESSING"]
        > by_client["EIGHT"]
        > by_client["USUAL"]
        < by_client["FLOODING"]
    )


def test_single_class_labels_produce_constant_scores(fleet, tmp_path):
    log, reviews = make_small_history()
    scores = triage(
        fleet(audit_log=log, session_reviews=reviews[::2]), HISTORY_END, str(tmp_path)
    )
    assert collect_rows(scores, "score") == to_multiset([(0.5,)] * 4)


def test_clusters_are_compact_and_centroid_distances_are_correct(
    spark, folder, exact, tmp_path
):
    logins = Detection.over(spark, folder).distinct_logins()
    clusters = to_pandas(cluster_logins(logins, f"{tmp_path}/groups")).set_index(
        "login"
    )
    events = exact(
        "SELECT DISTINCT *, hour(logon_time) AS hour FROM parse_login_events"
    )
    counts = events.groupby(["login", "hour"]).size().unstack(fill_value=0)
    assert dict(clusters.logins) == {
        login: n for login, n in counts.sum(axis=1).items() if n >= 20
    }

    profiles = (
        counts.loc[clusters.index].to_numpy() / clusters.logins.to_numpy()[:, None]
    )
    centroids = np.array(
        [profiles[clusters.cluster_id == i].mean(axis=0) for i in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        distances[np.arange(len(clusters)), clusters.cluster_id], clusters.distance
    )
    assert (distances.argmin(axis=1) == clusters.cluster_id).mean() >= 0.95
    assert (clusters.distance**2).sum() <= 0.9 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    saved_clusters = to_pandas(spark.read.parquet(f"{tmp_path}/groups")).sort_values(
        "cluster_id"
    )
    assert np.allclose(np.stack(saved_clusters.mean_profile), centroids)


def test_identical_profiles_form_single_cluster(fleet, tmp_path):
    log = [
        record(at("09:00"), login=login)
        for login in ["ann"] * 20 + ["bob"] * 30 + ["rare"]
    ]
    clusters = cluster_logins(
        fleet(audit_log=log).distinct_logins(), f"{tmp_path}/groups"
    )
    assert collect_rows(clusters) == to_multiset(
        [("ANN", 20, 0, 0.0), ("BOB", 30, 0, 0.0)]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    forecasts = to_pandas(learned.login_volume_forecast(spark, folder))
    assert (forecasts.forecast >= 0).all() and (
        forecasts.groupby("instance").size() == 7
    ).all()
    squared_errors = (
        forecasts[["forecast", "last_week"]].sub(forecasts.actual, axis=0).pow(2).sum()
    )
    assert squared_errors.forecast < squared_errors.last_week / 2


def test_forecast_learns_seasonality_per_instance_without_leakage(fleet):
    log = [record(at("09:00", 22), instance=name) for name in ["steady"] * 50 + ["new"]]
    for day in range(1, 22):
        instances = ["steady"] * 3 + ["office"] * (0 if day % 7 == 0 else 8)
        log += [record(at("09:00", day), instance=name) for name in instances]
    days = [HISTORY_END + timedelta(days=offset) for offset in range(7)]
    assert collect_rows(
        forecast_week(fleet(audit_log=log).distinct_logins(), HISTORY_END)
    ) == to_multiset(
        [("STEADY", day, 50 if day == HISTORY_END else 0, 3, 3.0) for day in days]
        + [("OFFICE", day, 0, *[0 if day == days[-1] else 8] * 2) for day in days]
    )


def test_history_older_than_eight_weeks_affects_forecast(fleet):
    log = [
        record(at("09:00", 22) - timedelta(days=age))
        for age in range(64, 144)
        for _ in range(10)
    ]
    logins = fleet(audit_log=log).distinct_logins()
    fast_decay, slow_decay = (
        to_pandas(forecast_week(logins, HISTORY_END, timedelta(weeks=weeks))).forecast
        for weeks in (4, 400)
    )
    assert 1 < fast_decay.min() <= fast_decay.max() < 5 < slow_decay.min()


@pytest.mark.parametrize(
    "query",
    [
        learned.alert_triage_model,
        learned.session_anomaly_scores,
        learned.login_behaviour_clusters,
        learned.login_volume_forecast,
        volumes.approx_distinct_logins,
        volumes.approx_delivery_delay,
    ],
)
def test_empty_log_produces_no_rows(spark, fleet, tmp_path, query):
    fleet()
    assert not collect_rows(query(spark, str(tmp_path / "input")))


def test_suggested_patterns_never_match_confirmed_threats(fleet):
    benign = ["JUMP1", "JUMP2", "KIOSK1", "KIOSK2", "50%_", "LISTED", "DOUBTED"]
    sessions = [(day, client, 0) for day in (10, 11) for client in benign] + [
        (10, "ONCE", 0)
    ]
    reviews = [(10, "DOUBTED", 1), (12, "KIOSK3", 1), *sessions]
    detection = fleet(
        audit_log=[
            record(at("09:00", day), client=client) for day, client, _ in sessions
        ],
        known_admins=[("ann", 7, "listed")],
        session_reviews=[
            (review_id, date(2025, 3, day), "DB1", "ANN", client, is_threat)
            for review_id, (day, client, is_threat) in enumerate(reviews)
        ],
    )
    suggestions = suggest_entries(detection)
    assert collect_rows(
        suggestions, "personnel_id", "client_pattern", "sessions"
    ) == to_multiset(
        [(7, "JUMP[0-9]", 4), (7, "KIOSK1", 2), (7, "KIOSK2", 2), (7, "50[%][_]", 2)]
    )


def test_suggestions_suppress_reported_alert_count_and_keep_threat_alerts(
    spark, folder, tmp_path
):
    before = Detection.over(spark, folder)
    suggestions = suggest_entries(before)
    known_admins = before.inputs.read("known_admins")
    known_admins.union(suggestions.select(known_admins.columns)).write.parquet(
        f"{tmp_path}/list"
    )
    after = replace(
        before, inputs=before.inputs.relocated(known_admins=f"{tmp_path}/list")
    )

    old_alerts, new_alerts = (
        collect_rows(detection.daily_alerts(), "login", "client")
        for detection in (before, after)
    )
    assert (
        old_alerts.total() - new_alerts.total()
        == to_pandas(suggestions).alerts_spared.sum()
        > 0
    )
    threats = collect_rows(
        before.inputs.read("session_reviews").where("is_threat = 1"), "login", "client"
    )
    assert all(old_alerts[pair] == new_alerts[pair] for pair in threats)
