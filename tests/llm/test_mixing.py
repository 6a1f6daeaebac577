import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from nightporter.llm.mixing import (
    DomainClassifier,
    Mixture,
    MissedTargetsWarning,
    fit_rates,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def corpus(spark):
    langs = ["en"] * 14 + ["de"] * 4 + ["fi"] * 2
    return documents(
        spark,
        [(i, generate_text(i, 60, langs[i % 20]), langs[i % 20]) for i in range(1000)],
    )


@pytest.fixture(scope="module")
def classifier(corpus):
    return DomainClassifier.fit(
        corpus, corpus.filter("doc_id < 200").selectExpr("*", "lang domain")
    )


def members(spark, token_counts, posterior):
    rows = [("web", *row) for row in zip(token_counts.tolist(), posterior.tolist())]
    return spark.createDataFrame(
        rows, "source string, n_tokens long, posterior array<double>"
    )


def test_soft_assignments_meet_targets_with_non_negative_rates(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 400)
    posterior = rng.dirichlet([0.9, 0.4, 0.2], 400)
    targets = np.array([0.25, 0.35, 0.4]) * token_counts.sum() / 2
    fitted = fit_rates(
        members(spark, token_counts, posterior), targets / targets.sum(), {}, budget=0.5
    )
    source_adjustments = pa.array([fitted.sources.first().pulls] * len(token_counts))
    rates = (
        fitted.descent.replay(pa.array(posterior.tolist()), source_adjustments)
        .field("rate")
        .to_numpy()
    )
    assert rates.min() == 0
    assert rates * token_counts @ posterior == pytest.approx(targets, rel=0.005)


def test_infeasible_targets_warn_and_yield_closest_totals(spark):
    df = members(spark, np.array([990, 10]), np.eye(2))
    with pytest.warns(
        MissedTargetsWarning, match=r"\[1 \(40 tokens for 500\)\] and 1 sources"
    ):
        fitted = fit_rates(df, np.array([0.5, 0.5]), {}, max_rate=4)
    assert fitted.expected == pytest.approx([500, 40])


def test_upsamples_small_source_to_target_share(corpus):
    df = corpus.withColumn("source", expr("if(doc_id = 0, 'tiny', 'web')"))
    single_domain_classifier = DomainClassifier.fit(
        df, df.selectExpr("doc_id", "'all' domain")
    )
    sample_df = Mixture.fit(df, single_domain_classifier, {}, {}, budget=50).sample(df)
    copies = sample_df.filter("source = 'tiny'").select("copy").collect()
    assert sorted(row.copy for row in copies) == list(range(1, 25_001))


def test_sample_matches_target_weights_by_true_domain(corpus, classifier):
    mixture = Mixture.fit(corpus, classifier, {"de": 2})
    assert mixture.fitted.targets == pytest.approx([30_000, 15_000, 15_000])
    assert mixture.fitted.expected == pytest.approx(mixture.fitted.targets, rel=0.005)
    sample_df = mixture.sample(corpus)
    assert sample_df.filter("domain <> lang").isEmpty()
    token_counts = dict(sample_df.groupBy("lang").sum("n_tokens").collect())
    assert token_counts == pytest.approx(
        {"de": 30_000, "en": 15_000, "fi": 15_000}, rel=0.1
    )
    resampled_df = mixture.sample(corpus.repartition(4))
    assert (
        sample_df.select("doc_id", "copy")
        .exceptAll(resampled_df.select("doc_id", "copy"))
        .isEmpty()
    )


def test_meets_source_and_domain_targets_jointly(corpus, classifier):
    source_expr = (
        "elt(doc_id DIV 100 + 1, 'a', 'a', 'a', 'a', 'a', 'a', 'b', 'b', 'c', NULL)"
    )
    df = corpus.withColumn("source", expr(source_expr))
    rates_df = Mixture.fit(df, classifier, {}, {"b": 2}).rates(df)
    token_counts = rates_df.groupingSets([["source"], ["lang"]], "source", "lang")
    token_counts = token_counts.agg(expr("sum(rate * n_tokens) n")).selectExpr(
        "ifnull(source, lang)", "n"
    )
    expected = {"a": 12_000, "b": 24_000, "c": 12_000, None: 12_000}
    expected |= dict.fromkeys(classifier.domains, 20_000)
    assert dict(token_counts.collect()) == pytest.approx(expected, rel=0.02)


def test_meets_per_source_targets_with_thousands_of_sources(spark):
    """The data is skewed: one source has a third of the rows. Two tiny ones get custom weights."""
    df = spark.range(18_000).selectExpr(
        "if(id < 6000, 'hot', string(id DIV 4)) source",
        "10 + id % 7 n_tokens",
        "if(id % 4 = 0, array(0.1D, 0.9D), array(0.8D, 0.2D)) posterior",
    )
    weight_overrides = {"4499": 2, "1500": 0.5}
    fitted = fit_rates(df, np.array([0.5, 0.5]), weight_overrides)
    weights = dict.fromkeys(["hot", *map(str, range(1500, 4500))], 1) | weight_overrides
    tokens_per_weight = fitted.targets.sum() / sum(weights.values())
    actual = dict(
        fitted.sources.select("source", col("expected") / tokens_per_weight).collect()
    )
    assert fitted.expected == pytest.approx(fitted.targets, rel=0.005)
    assert actual.pop("hot") == pytest.approx(
        weights.pop("hot"), abs=0.001 * len(weights)
    )
    assert actual == pytest.approx(weights, rel=0.02)


def test_empty_or_unseen_source_has_no_target_and_is_not_resampled(corpus, classifier):
    blank_df = corpus.withColumns({"source": lit("blank"), "text": lit("")})
    mixture = Mixture.fit(corpus.union(blank_df), classifier, {}, {})
    assert mixture.fitted.sources.select("source", "target").collect() == [
        ("web", 60_000)
    ]
    no_target_df = blank_df.union(corpus.withColumn("source", lit("new")))
    assert mixture.rates(no_target_df).filter("rate <> 1").isEmpty()


def test_handles_edge_case_rows_and_empty_input(spark, classifier):
    df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    empty_df = documents(spark, [])
    rate_rows = Mixture.fit(df, classifier, {}, {}).rates(df).collect()
    assert len(rate_rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.rate <= 8 and abs(row.copies - row.rate) < 1 for row in rate_rows
    )
    assert Mixture.fit(empty_df, classifier, {}, {}).sample(empty_df).collect() == []
    untrained = DomainClassifier.fit(df, empty_df.selectExpr("doc_id", "lang domain"))
    sampled_rows = Mixture.fit(df, untrained, {}).sample(df).collect()
    assert [(row.domain, row.rate) for row in sampled_rows] == [(None, 1.0)] * len(
        make_edge_case_rows()
    )
    with pytest.raises(ValueError, match="negative"):
        Mixture.fit(df, classifier, {"en": -1})
    for source_weights in ({"web": 0}, {"other": -1}):
        with pytest.raises(ValueError, match="negative, nor all zero"):
            Mixture.fit(df, classifier, {}, source_weights)
