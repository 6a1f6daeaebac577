"""Resample a corpus to target mixture weights under probabilistic domain membership.

A classifier gives every document a posterior over the domains. Sampling it at some rate then adds
``rate * tokens * posterior`` expected tokens to each domain, and ``rate * tokens`` to its source.
Projected gradient descent finds the non-negative per-document rates whose totals best match the
domain and source targets jointly.

Domains are the classifier's small set of labels. Sources can have high cardinality (such as the
hosts of a crawl), so all per-source state stays in a DataFrame.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from nightporter.llm.arrays import (
    NON_BLANK,
    Words,
    build_list_array,
    owners,
    build_struct_array,
    to_utf8_buffer,
)
from nightporter.llm.batches import with_computed_columns
from nightporter.llm.sampling import SampleLimits, sample_labelled_texts
from nightporter.llm.shipping import ensure_package_shipped
from nightporter.operators.joins import skew_join
from nightporter.sources.scratch import materialize

_FEATURE_BITS = 10
_INVALID_WEIGHTS_MESSAGE = "weights must not be negative, nor all zero"
_COPY_BATCH_SIZE = 10_000
# Without a cap, fitting infeasible targets would fill the mixture with a few outlier documents.
_INFEASIBLE_MAX_RATE = 8.0


class MissedTargetsWarning(UserWarning):
    """Issued when the fitted rates miss the targets of some domains or sources."""


def _to_matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def _rows(matrix: np.ndarray) -> pa.Array:
    row_indices = owners(np.full(len(matrix), matrix.shape[1]))
    return build_list_array(row_indices, pa.array(matrix.ravel()), len(matrix))


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative frequencies of hashed byte bigrams."""
    data, offsets = to_utf8_buffer(texts)
    bigrams = data[:-1].astype(np.uint32) << 8 | data[1:]
    feature_ids = bigrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
    counts = np.zeros((len(texts), 1 << _FEATURE_BITS), np.float32)
    for row, start, end in zip(counts, offsets, offsets[1:]):
        row[:] = np.bincount(
            feature_ids[start : max(start, end - 1)], minlength=len(row)
        )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression, with a column of ``weights`` and a ``bias`` for each domain."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_limits: SampleLimits = SampleLimits(texts=500, bytes=16 << 20),
        l2_penalty: float = 1e-5,
        steps: int = 200,
    ) -> "DomainClassifier":
        """Train on a sample of the documents that have a ``domain`` in ``labels``."""
        domain_labels = labels.select("doc_id", col("domain").cast("string"))
        sample_df = sample_labelled_texts(
            documents, "domain", sample_limits, domain_labels
        )
        rows = with_computed_columns(
            sample_df,
            lambda texts: {"x": _rows(_extract_features(texts))},
            "x array<float>",
        )
        rows = rows.withColumn("text", xxhash64("text")).toArrow()
        if not len(
            rows := rows.sort_by([("label", "ascending"), ("text", "ascending")])
        ):
            return cls([], np.zeros((1 << _FEATURE_BITS, 0)), np.zeros(0))

        domains, domain_ids = np.unique(rows["label"].to_numpy(), return_inverse=True)
        one_hot = np.eye(len(domains))[domain_ids]
        sample_weights = rows["weight"].to_numpy() / rows["weight"].to_numpy().sum()
        features = _to_matrix(rows["x"].combine_chunks(), 1 << _FEATURE_BITS)
        mean = sample_weights @ features
        # With centred features, the curvature of the loss is bounded by their variance.
        scale = max(
            np.sqrt(sample_weights @ ((features - mean) ** 2).sum(axis=1)), 1e-3
        )
        inputs = np.column_stack([(features - mean) / scale, np.ones(len(rows))])
        weights = lookahead = np.zeros((inputs.shape[1], len(domains)))
        for step in range(steps):
            gradient = (
                inputs.T
                @ (sample_weights[:, None] * (_softmax(inputs @ lookahead) - one_hot))
                + l2_penalty * lookahead
            )
            weights, prev_weights = lookahead - gradient, weights
            lookahead = weights + step / (step + 3) * (weights - prev_weights)
        coefficients = weights[:-1] / scale
        return cls(domains.tolist(), coefficients, weights[-1] - mean @ coefficients)

    def posterior(self, texts: pa.Array) -> np.ndarray:
        return _softmax(_extract_features(texts) @ self.weights + self.bias)

    def measure(self, texts: pa.Array) -> dict:
        """Return each text's ``posterior`` and ``n_tokens`` (its word count)."""
        return {
            "n_tokens": Words.of(texts, NON_BLANK).per_text,
            "posterior": _rows(self.posterior(texts)),
        }


@dataclass(frozen=True)
class ProjectedGradientDescent:
    """Accelerated projected gradient descent on all documents' rates, starting from 1.

    Each step adjusts a rate by the dot product of the document's posterior with that step's domain
    adjustment vector in ``pulls``, plus a per-source scalar. Only these adjustments are stored.
    Tasks replay them to recompute their documents' rates, so no step writes rates and no state is
    lost when an executor fails.
    """

    domains: int
    max_rate: float
    pulls: tuple[np.ndarray, ...] = ()

    def replay(self, posterior: pa.Array, source_adjustments: pa.Array) -> pa.Array:
        """Return the ``rate`` after all steps and ``ahead``, the next gradient's lookahead point.

        Rows with null ``source_adjustments`` keep a rate of 1.
        """
        is_active = np.asarray(source_adjustments.is_valid())
        probs = _to_matrix(posterior, self.domains)[is_active]
        source_shifts = _to_matrix(source_adjustments.drop_null(), len(self.pulls)).T
        rates = lookahead = np.ones(len(probs))
        for step, (adjustment, source_shift) in enumerate(
            zip(self.pulls, source_shifts)
        ):
            rates, prev_rates = (lookahead - probs @ adjustment - source_shift).clip(
                0, self.max_rate
            ), rates
            lookahead = rates + step / (step + 3) * (rates - prev_rates)
        result = np.ones((2, len(is_active)))
        result[:, is_active] = rates, lookahead
        return build_struct_array(rate=result[0], ahead=result[1])


@dataclass(frozen=True)
class FittedRates:
    """The final ``descent`` state, with per-domain ``expected`` token counts and ``targets``.

    ``sources`` has one row per ``source``, with its per-step adjustments (``pulls``), ``expected``
    token count and ``target``.
    """

    descent: ProjectedGradientDescent
    sources: DataFrame
    expected: np.ndarray
    targets: np.ndarray


def _weighted_posterior_sum(weight_expr: str, n_domains: int) -> Column:
    """Sum ``posterior`` element-wise, weighting each row by the SQL expression ``weight_expr``."""
    sums = ", ".join(
        f"sum(({weight_expr}) * posterior[{domain}])" for domain in range(n_domains)
    )
    return expr(f"CAST(array({sums}) AS array<double>)")


def _with_source_adjustments(df: DataFrame, sources: DataFrame) -> DataFrame:
    return skew_join(df, sources.select("source", "pulls"), ["source"], "left")


def _aggregate_sources(
    doc_stats: DataFrame, n_domains: int, weights: Mapping[str, float]
) -> DataFrame:
    """Return ``n_tokens``, token-weighted mean ``posterior`` and ``weight`` per non-empty source."""
    weight_map = create_map(*map(lit, chain(*weights.items()))).cast(
        "map<string, double>"
    )
    source_totals = doc_stats.groupBy("source").agg(
        F.sum("n_tokens").alias("n_tokens"),
        _weighted_posterior_sum("n_tokens", n_domains).alias("parts"),
    )
    return materialize(
        source_totals.filter("n_tokens > 0").select(
            "source",
            "n_tokens",
            expr("transform(parts, part -> part / n_tokens) posterior"),
            coalesce(try_element_at(weight_map, "source"), lit(1.0)).alias("weight"),
        )
    )


def _inverse_scatter_matrix(
    doc_stats: DataFrame, sources: DataFrame, n_domains: int
) -> np.ndarray:
    """Return the pseudo-inverse of the posteriors' within-source scatter matrix.

    Sources are disjoint, so this matrix (the Schur complement) is the only part of the joint
    second-moment matrix of domains and sources that still needs inverting.
    """

    def compute_second_moments(df: DataFrame) -> np.ndarray:
        exploded_df = df.select("*", posexplode("posterior").alias("domain", "part"))
        sums_df = exploded_df.groupBy("domain").agg(
            _weighted_posterior_sum("n_tokens * part", n_domains)
        )
        return np.reshape(
            [row for _, row in sorted(sums_df.collect())], (n_domains, n_domains)
        )

    total_moments = compute_second_moments(doc_stats)
    eigenvalues, eigenvectors = np.linalg.eigh(
        total_moments - compute_second_moments(sources)
    )
    is_nonzero = eigenvalues > 1e-9 * total_moments.sum()
    return (
        eigenvectors[:, is_nonzero]
        / eigenvalues[is_nonzero]
        @ eigenvectors[:, is_nonzero].T
    )


def _with_token_totals(
    doc_stats: DataFrame, sources: DataFrame, descent: ProjectedGradientDescent
) -> DataFrame:
    """Add each source's total and per-domain token counts at the current and lookahead rates.

    ``lowest`` is the minimum dot product of the latest domain adjustment with the posterior of any
    non-empty document in the source.
    """
    adjustment = descent.pulls[-1].tolist() if descent.pulls else []
    dot_product = sum(
        (col("posterior")[i] * value for i, value in enumerate(adjustment)), lit(0.0)
    )

    @arrow_udf("rate double, ahead double")
    def replay(posterior: pa.Array, source_adjustments: pa.Array) -> pa.Array:
        return descent.replay(posterior, source_adjustments)

    rates_df = _with_source_adjustments(
        ensure_package_shipped(doc_stats), sources
    ).withColumn("at", replay("posterior", "pulls"))
    source_totals = rates_df.groupBy("source").agg(
        expr("sum(at.rate * n_tokens) now"),
        expr("sum(at.ahead * n_tokens) ahead"),
        _weighted_posterior_sum("at.rate * n_tokens", descent.domains).alias(
            "parts_now"
        ),
        _weighted_posterior_sum("at.ahead * n_tokens", descent.domains).alias(
            "parts_ahead"
        ),
        F.min(when(col("n_tokens") > 0, dot_product)).alias("lowest"),
    )
    return materialize(sources.join(source_totals, "source"))


def _collect_step_totals(source_totals: DataFrame, n_domains: int) -> list[np.ndarray]:
    """Collect the aggregates over all sources that a descent step needs.

    In order: the current tokens per domain; the lookahead tokens per domain if each source were
    scaled to its target; the sources' L1 error; their L1 change since the previous step; and the
    minimum dot product of the latest adjustment with any domain totals the source targets allow.
    """

    def sum_per_domain(template: str) -> Column:
        return array(*[expr(f"sum({template.format(i=i)})") for i in range(n_domains)])

    sums_df = source_totals.agg(
        sum_per_domain("parts_now[{i}]"),
        sum_per_domain("parts_ahead[{i}] - (ahead - target) * posterior[{i}]"),
        expr("sum(abs(now - target))"),
        expr("sum(abs(now - expected))"),
        expr("sum(target * lowest)"),
    )
    return list(map(np.array, sums_df.first()))


def _warn_on_missed_targets(
    fitted: FittedRates, names: Sequence[str], tolerance: float
) -> None:
    is_missed = np.abs(fitted.expected - fitted.targets) > tolerance * fitted.targets
    missed_domains = [
        f"{names[i] if names else i} ({fitted.expected[i]:.0f} tokens for {fitted.targets[i]:.0f})"
        for i in np.flatnonzero(is_missed)
    ]
    missed_sources = fitted.sources.filter(
        expr("abs(expected - target)") > tolerance * col("target")
    )
    message = (
        f"off target after {len(fitted.descent.pulls)} steps: domains [{', '.join(missed_domains)}] and"
        f" {missed_sources.count()} sources, whose totals are in FittedRates.sources"
    )
    warnings.warn(message, MissedTargetsWarning, stacklevel=3)


def fit_rates(
    doc_stats: DataFrame,
    domain_shares: np.ndarray,
    source_weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float | None = None,
    tolerance: float = 1e-3,
    max_steps: int | None = None,
    names: Sequence[str] = (),
) -> FittedRates:
    """Fit rates for rows of ``source``, ``n_tokens`` and ``posterior`` to match ``domain_shares``.

    The squared error is preconditioned by the second moments of the group memberships, which makes
    1 the optimal step size however imbalanced or confusable the groups are. The descent stops when
    the domain and source errors are both within ``tolerance`` of the total token target or, for
    infeasible targets, when the totals stall. If it stops off target, it issues a
    :class:`MissedTargetsWarning`, which identifies the domains by their ``names``.

    Without ``max_rate``, rates have no upper bound unless a step proves the targets infeasible.
    The fit then restarts with rates capped at 8.
    """
    n_domains = len(domain_shares)
    descent = ProjectedGradientDescent(
        len(domain_shares), math.inf if max_rate is None else max_rate
    )
    sources = _aggregate_sources(doc_stats, n_domains, source_weights)
    total_tokens, total_weight = sources.agg(F.sum("n_tokens"), F.sum("weight")).first()
    if total_weight == 0 or min(source_weights.values(), default=0) < 0:
        raise ValueError(_INVALID_WEIGHTS_MESSAGE)
    target_tokens = budget * (total_tokens or 0)
    targets = domain_shares * target_tokens
    abs_tolerance = tolerance * target_tokens
    prev_totals = np.inf
    initial_state = {
        "pulls": array().cast("array<double>"),
        "expected": lit(float("inf")),
    }
    sources = sources.withColumns(
        initial_state | {"target": col("weight") * target_tokens / lit(total_weight)}
    )
    if not total_tokens:
        return FittedRates(descent, sources, targets, targets)

    preconditioner = _inverse_scatter_matrix(doc_stats, sources, n_domains)
    while True:
        source_totals = _with_token_totals(doc_stats, sources, descent)
        totals, lookahead, error, change, lower_bound = _collect_step_totals(
            source_totals, n_domains
        )
        if max_rate is None and descent.pulls:
            adjustment = descent.pulls[-1]
            if lower_bound > adjustment @ targets + 2 * abs_tolerance * np.abs(
                adjustment
            ).max(initial=0):
                capped_args = _INFEASIBLE_MAX_RATE, tolerance, max_steps, names
                return fit_rates(
                    doc_stats, domain_shares, source_weights, budget, *capped_args
                )
        error = max(error, np.abs(totals - targets).sum())
        change = max(change, np.abs(totals - prev_totals).sum())
        source_totals = source_totals.withColumn("expected", col("now"))
        if (
            error <= abs_tolerance
            or change <= abs_tolerance / 20
            or len(descent.pulls) == max_steps
        ):
            fitted = FittedRates(
                descent, source_totals.select(sources.columns), totals, targets
            )
            if error > abs_tolerance:
                _warn_on_missed_targets(fitted, names, tolerance)
            return fitted
        adjustment = preconditioner @ (lookahead - targets)
        mean_adjustment = sum(
            col("posterior")[i] * value for i, value in enumerate(adjustment.tolist())
        )
        source_adjustments = array_append(
            "pulls", expr("(ahead - target) / n_tokens") - mean_adjustment
        )
        sources = source_totals.withColumn("pulls", source_adjustments).select(
            sources.columns
        )
        prev_totals = totals
        descent = replace(descent, pulls=(*descent.pulls, adjustment))


def _normalize_domain_weights(
    domains: Sequence[str], weights: Mapping[str, float]
) -> np.ndarray:
    raw_weights = np.array([weights.get(domain, 1.0) for domain in domains])
    if domains and (raw_weights.min() < 0 or raw_weights.sum() == 0):
        raise ValueError(_INVALID_WEIGHTS_MESSAGE)
    return raw_weights / raw_weights.sum()


@dataclass(frozen=True)
class Mixture:
    """Sampling rates, ``fitted`` to the classifier's domains and the values of ``source``."""

    classifier: DomainClassifier
    source: Column
    fitted: FittedRates

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        classifier: DomainClassifier,
        domain_weights: Mapping[str, float],
        source_weights: Mapping[str, float] | None = None,
        budget: float = 1.0,
        max_rate: float | None = None,
    ) -> "Mixture":
        """Fit rates over all documents so that token counts are proportional to the weights.

        Domain and ``source`` weights default to 1, and a null source is treated as an empty string.
        Every source with tokens gets its own target, regardless of cardinality; without
        ``source_weights`` all sources are treated as one. ``budget`` is the size of the mixture
        relative to the corpus. For feasible targets, rates are unbounded unless ``max_rate`` is
        set. See :func:`fit_rates` for how infeasible targets are handled.
        """
        source_name = coalesce(col("source").cast("string"), lit(""))
        source = (lit("") if source_weights is None else source_name).alias("source")
        domain_shares = _normalize_domain_weights(classifier.domains, domain_weights)
        schema = "n_tokens long, posterior array<double>"
        doc_stats = with_computed_columns(
            documents.select(source, "text"), classifier.measure, schema
        )
        doc_stats = materialize(doc_stats.drop("text"))
        weights = source_weights or {}
        fitted = fit_rates(
            doc_stats,
            domain_shares,
            weights,
            budget,
            max_rate,
            names=classifier.domains,
        )
        return cls(classifier, source, fitted)

    def rates(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``n_tokens``, ``posterior``, the most likely ``domain``, ``rate`` and ``copies``.

        ``copies`` is the rate stochastically rounded using a hash of ``doc_id`` and text, so it is
        unbiased and reproducible across runs. Ties between domains resolve to the first. Documents
        from a source that had no tokens during fitting get a rate of 1.
        """
        classifier = self.classifier
        descent = self.fitted.descent

        def compute_rates(texts: pa.Array, source_adjustments: pa.Array) -> dict:
            stats = classifier.measure(texts)
            posterior = _to_matrix(stats["posterior"], descent.domains)
            domain_ids = np.column_stack([posterior, np.zeros(len(texts))]).argmax(
                axis=1
            )
            return stats | {
                "domain": pa.array([*classifier.domains, None], pa.string()).take(
                    domain_ids
                ),
                "rate": descent.replay(stats["posterior"], source_adjustments).field(
                    "rate"
                ),
            }

        output_columns = ["n_tokens", "posterior", "domain", "rate"]
        nested_df = documents.drop(*output_columns).select(
            struct("*").alias("document"), self.source
        )
        joined_df = _with_source_adjustments(nested_df, self.fitted.sources).select(
            "*", "document.text"
        )
        schema = "n_tokens long, posterior array<double>, domain string, rate double"
        rates_df = with_computed_columns(
            joined_df, compute_rates, schema, inputs=[col("pulls")]
        )
        uniform_draw = pmod(xxhash64(lit(seed), "doc_id", "text"), 2**40) / 2**40
        copies = floor(col("rate") + uniform_draw).cast("int")
        return rates_df.select("document.*", *output_columns).withColumn(
            "copies", copies
        )

    def sample(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Repeat each row of ``rates`` by its ``copies``, adding a 1-based ``copy`` index."""
        sampled_df = self.rates(documents, seed).filter("copies > 0")
        # Explode in batches so that a very high rate doesn't require one huge array.
        batch_starts = sequence(lit(1), "copies", lit(_COPY_BATCH_SIZE))
        copy_indices = sequence(
            "copy", least("copies", col("copy") + (_COPY_BATCH_SIZE - 1))
        )
        return sampled_df.withColumn("copy", explode(batch_starts)).withColumn(
            "copy", explode(copy_indices)
        )
