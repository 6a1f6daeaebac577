"""Sentence-level toxicity scoring, trained on document labels by multiple-instance learning.

A sentence's toxicity probability is a logistic function of its word and word-prefix features. A
document is toxic if any of its sentences is (noisy-OR), so fitting the document labels also teaches
the model to identify the toxic sentences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log, xxhash64

from nightporter.llm.arrays import (
    ALPHANUMERIC,
    Words,
    byte_class,
    sliding_uint64,
    build_list_array,
    hash_pair,
    owners,
    build_struct_array,
    translate,
)
from nightporter.llm.batches import map_slices, with_computed_columns
from nightporter.llm.sampling import SampleLimits, sample_labelled_texts

_SENTENCE_END = byte_class(rb"[.!?\n]")
# Prefixes let one feature match the inflected forms of a word.
_PREFIX_BYTES = (4, 5, 6, 7)
_PREFIX_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_PREFILTER_BITS = 22


def _extract_features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word indices, feature hashes) for whole words and for each prefix length."""
    uint64s = sliding_uint64(words.data)
    sizes = words.ends - words.starts
    head = uint64s[words.starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]
    tail = uint64s[np.maximum(words.ends - 8, 0)] * (sizes > 8)
    features = [(np.arange(len(sizes)), hash_pair(tail + sizes.view(np.uint64), head))]
    for size in _PREFIX_BYTES:
        indices = np.flatnonzero(sizes >= size)
        features.append(
            (indices, hash_pair(head[indices] & _PREFIX_MASKS[size], np.uint64(size)))
        )
    return features


@dataclass(frozen=True)
class _Sentences:
    """The sentences in a batch of texts and the model features they contain.

    ``firsts`` holds the index of each sentence's first word. Sentence ``with_cue[i]`` contains
    feature ``cue[i]``; these pairs are distinct and sorted.
    """

    words: Words
    firsts: np.ndarray
    text: np.ndarray
    with_cue: np.ndarray
    cue: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocab: np.ndarray) -> "_Sentences":
        words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
        ends = np.flatnonzero(translate(words.data, _SENTENCE_END).view(bool))
        is_start = np.zeros(len(words.starts) + 1, bool)
        is_start[words.firsts] = is_start[np.searchsorted(words.starts, ends)] = True
        starts = np.flatnonzero(is_start[:-1])

        shift = np.uint64(64 - _PREFILTER_BITS)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[vocab >> shift] = True
        pairs = []
        for word_idx, hashes in _extract_features(words):
            candidates = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
            vocab_idx = np.searchsorted(vocab, hashes[candidates]).clip(
                max=len(vocab) - 1
            )
            sentence_idx = (
                np.searchsorted(starts, word_idx[candidates], side="right") - 1
            )
            pairs.append(
                (sentence_idx << 32 | vocab_idx)[vocab[vocab_idx] == hashes[candidates]]
            )
        text_idx = np.searchsorted(words.firsts, starts, side="right") - 1
        return cls(
            words,
            starts,
            text_idx,
            *np.divmod(np.unique(np.concatenate(pairs)), 1 << 32),
        )


def _select_features(
    sample: DataFrame, max_features: int, min_llr: float
) -> np.ndarray:
    """Return the sorted hashes of the top toxicity features by log-likelihood ratio (LLR)."""

    def count_features(batch: pa.RecordBatch) -> dict:
        words = Words.of(pc.utf8_lower(batch["text"]), ALPHANUMERIC)
        word_idx, hashes = map(np.concatenate, zip(*_extract_features(words)))
        vocab, vocab_idx = np.unique(hashes, return_inverse=True)
        pairs = np.sort(owners(words.per_text)[word_idx] << 32 | vocab_idx)
        text_idx, vocab_idx = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
        toxic = np.bincount(
            vocab_idx[np.asarray(batch["label"])[text_idx]], minlength=len(vocab)
        )
        return {
            "feature": vocab.view(np.int64),
            "toxic": toxic,
            "all": np.bincount(vocab_idx),
        }

    prior = sample.agg(avg(col("label").cast("int"))).first()[0]
    if prior in (None, 0, 1):
        return np.empty(0, np.uint64)
    # Use small slices: counting needs roughly 60 times the text size in memory.
    schema = "feature long, toxic long, all long"
    counts = map_slices(sample, count_features, schema, slice_bytes=1 << 19).groupBy(
        "feature"
    )
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
    toxic = col("toxic")
    clean = col("all") - col("toxic")
    llr = toxic * log(toxic / col("all") / prior)
    llr += clean * log(greatest(clean, lit(1)) / col("all") / (1 - prior))
    is_predictive = (toxic / prior > 3 * clean / (1 - prior)) & (llr >= min_llr)
    top_features = (
        counts.filter(is_predictive).orderBy(llr.desc(), "feature").limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))


def _build_sentence_bags(sample: DataFrame, vocab: np.ndarray) -> pa.Table:
    """Collect each document's sentence count and the features of each sentence that has any."""

    def featurize(texts: pa.Array) -> dict:
        sentences = _Sentences.of(texts, vocab)
        matched, inverse = np.unique(sentences.with_cue, return_inverse=True)
        per_sentence = build_list_array(
            inverse, pa.array(sentences.cue, pa.int32()), len(matched)
        )
        return {
            "sentences": np.bincount(sentences.text, minlength=len(texts)),
            "marked": build_list_array(
                sentences.text[matched], per_sentence, len(texts)
            ),
        }

    bags = with_computed_columns(
        sample, featurize, "sentences long, marked array<array<int>>"
    )
    bags = bags.withColumn("text", xxhash64("text")).toArrow()
    return bags.sort_by([("text", "ascending"), ("label", "ascending")])


def _fit_noisy_or(
    bags: pa.Table, num_features: int, l1_penalty: float, steps: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights and the sentence bias using projected Adam.

    A sentence with log-odds z adds log(1 + e^z) to its document's hazard h, and the document is
    toxic with probability 1 - e^-h. A learned leak term in h accounts for toxic labels that no
    feature explains. Without it, the bias would absorb them and every long text would be classified
    as toxic.
    """
    matched = bags["marked"].combine_chunks()
    bag_idx, sentence_idx = (
        pc.list_parent_indices(arr).to_numpy() for arr in (matched, matched.flatten())
    )
    vocab_idx = matched.flatten().flatten().to_numpy()
    num_unmatched = bags["sentences"].to_numpy() - matched.value_lengths().to_numpy()
    toxic, sample_weight = bags["label"].to_numpy(), bags["weight"].to_numpy()
    sample_weight = sample_weight / sample_weight.mean()

    def sigmoid(logits: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -logits))

    def compute_gradient(
        weights: np.ndarray, bias: float, log_leak: float
    ) -> np.ndarray:
        logits = bias + np.bincount(sentence_idx, weights[vocab_idx], len(bag_idx))
        hazard = np.exp(log_leak) + num_unmatched * np.logaddexp(0, bias)
        hazard += np.bincount(bag_idx, np.logaddexp(0, logits), len(toxic))
        grad_hazard = sample_weight * np.where(
            toxic, -1 / np.expm1(hazard.clip(1e-12, 50)), 1
        )
        grad_logits = grad_hazard[bag_idx] * sigmoid(logits)
        grad_weights = (
            np.bincount(vocab_idx, grad_logits[sentence_idx], num_features) + l1_penalty
        )
        grad_bias = grad_logits.sum() + grad_hazard @ num_unmatched * sigmoid(bias)
        return np.append(
            grad_weights, [grad_bias, grad_hazard.sum() * np.exp(log_leak)]
        )

    params = np.append(np.full(num_features, 1.0), [-6.0, -4.0])
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, steps + 1):
        grad = compute_gradient(params[:-2], *params[-2:])
        first_moment += (grad - first_moment) / min(step, 10)
        second_moment += (grad**2 - second_moment) / min(step, 30)
        params -= (
            0.3 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-8)
        )
        params[:-2] = params[:-2].clip(min=0)
    return params[:-2], float(params[-2])


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic sentence model: sorted feature hashes (``cues``), ``weights`` and ``bias``."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_limits: SampleLimits = SampleLimits(texts=10_000, bytes=32 << 20),
        max_features: int = 20_000,
        min_llr: float = 6.0,
        l1_penalty: float = 0.3,
        steps: int = 400,
    ) -> "ToxicityModel":
        """Train on a sample of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        A feature is selected if it is over three times as common in toxic documents and has a
        log-likelihood ratio of at least ``min_llr``. ``l1_penalty`` is the regularization strength.
        Unless both classes are present, no features are selected and nothing is scored as toxic.
        """
        targets = labels.select("doc_id", col("toxic").cast("boolean"))
        texts = sample_labelled_texts(documents, "toxic", sample_limits, targets)
        vocab = _select_features(texts, max_features, min_llr)
        if not len(vocab):
            return cls(vocab, np.empty(0), 0.0)
        weights, bias = _fit_noisy_or(
            _build_sentence_bags(texts, vocab), len(vocab), l1_penalty, steps
        )
        return cls(vocab[weights > 0], weights[weights > 0], bias)

    def _score(self, texts: pa.Array) -> dict:
        sentences = _Sentences.of(texts, self.cues)
        matched, inverse = np.unique(sentences.with_cue, return_inverse=True)
        logits = self.bias + np.bincount(inverse, self.weights[sentences.cue])
        hazard = np.logaddexp(0, logits)
        score = (
            -np.expm1(-np.bincount(sentences.text[matched], hazard, len(texts))) + 0.0
        )

        words = sentences.words
        flagged = matched[logits >= 0]
        text_idx = sentences.text[flagged]
        bounds = np.append(sentences.firsts, len(words.starts))
        spans = build_struct_array(
            start=words.code_points(text_idx, words.starts[bounds[flagged]]),
            end=words.code_points(text_idx, words.ends[bounds[flagged + 1] - 1]),
            score=-np.expm1(-hazard[logits >= 0]),
        )
        return {
            "score": score,
            "offending": build_list_array(text_idx, spans, len(texts)),
        }

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a text is toxic, and its ``offending`` sentences.

        ``offending`` lists the sentences that score at least 0.5, with ``start`` and ``end``
        offsets in code points. A sentence with no matching features scores 0, so a text with no
        matches also scores 0, regardless of its length.
        """
        schema = "score double, offending array<struct<start: long, end: long, score: double>>"
        return with_computed_columns(documents, self._score, schema)
