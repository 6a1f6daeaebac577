import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from nightporter.llm.class_lm import END_TOKEN, ClassLanguageModel, ClassTables
from nightporter.llm.exchange import find_best_classes, exchange_classes, log_likelihood
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import stage_figures, without_broadcasts

# A synthetic grammar whose sentences cycle through these word classes in order.
WORD_CLASSES = (
    "the a some",
    "cat dog bird fish Éel",
    "sees likes bites",
    "today often again",
)


def sentences(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(
            rng.choice(word_class.split())
            for word_class in WORD_CLASSES * rng.randint(1, 4)
        )
        for _ in range(count)
    ]


def tokens(text):
    return [
        *(word.decode() for word in (text or "").encode().lower().split()),
        END_TOKEN,
    ]


def classes(model, words):
    known_classes = dict(model.vocabulary.select("word", "word_class").collect())
    suffix_classes = model.tables.unseen_class[
        model.tables.lexicon.look_up(pa.array(words))[1]
    ]
    return list(map(known_classes.get, words, suffix_classes.tolist()))


@pytest.fixture(scope="module")
def model(spark):
    return ClassLanguageModel.fit(documents(spark, sentences(0, 300)), classes=5)


def test_exchange_converges_to_local_optimum():
    bigrams = np.random.default_rng(0).poisson(1.5, (14, 14)) ** 2
    assignments = exchange_classes(bigrams, 4, sweeps=50)
    best_score = log_likelihood(bigrams, assignments)
    assert best_score > log_likelihood(bigrams, exchange_classes(bigrams, 4, sweeps=0))
    for unit, new_class in np.ndindex(14, 4):
        reassigned = np.where(np.arange(14) == unit, new_class, assignments)
        assert log_likelihood(bigrams, reassigned) <= best_score + 1e-5


def test_fit_recovers_word_classes(model):
    learned_classes = [
        set(classes(model, word_class.split())) for word_class in WORD_CLASSES
    ]
    assert [len(class_ids) for class_ids in learned_classes] == [1, 1, 1, 1]
    assert len(set.union(*learned_classes)) == 4


def test_find_best_classes_matches_brute_force():
    rng = np.random.default_rng(1)
    bigrams = rng.poisson(0.5, (40, 40)) ** 2
    assignments = rng.integers(4, size=40)
    one_hot = np.eye(4)[assignments]
    off_diag = bigrams - np.diag(bigrams.diagonal())
    class_bigrams = one_hot.T @ bigrams @ one_hot
    actual = find_best_classes(
        class_bigrams,
        assignments,
        off_diag @ one_hot,
        off_diag.T @ one_hot,
        bigrams.diagonal(),
    )
    for word, best_class in enumerate(actual):
        scores = [
            log_likelihood(bigrams, np.where(np.arange(40) == word, c, assignments))
            for c in range(4)
        ]
        assert scores[best_class] == pytest.approx(max(scores), abs=1e-5)


def test_clusters_words_by_context_regardless_of_rank_and_suffix(spark):
    texts = [
        " ".join(f"{word}ing" for word in text.split()) for text in sentences(4, 200)
    ]
    options = {"classes": 5, "word_units": 2, "lexicon_words": 2, "block_tokens": 700}
    model = ClassLanguageModel.fit(documents(spark, texts), **options)
    learned_classes = [
        set(classes(model, [f"{word}ing" for word in word_class.split()]))
        for word_class in WORD_CLASSES
    ]
    assert [len(class_ids) for class_ids in learned_classes] == [1, 1, 1, 1]
    assert len(set.union(*learned_classes)) == 4

    pair_counts = Counter(
        pair for text in texts for pair in pairwise([END_TOKEN, *tokens(text)])
    )
    words = sorted({word for word, _ in pair_counts})
    bigrams = np.array(
        [[pair_counts[first, second] for second in words] for first in words]
    )
    assignments = np.array(classes(model, words))
    for word, new_class in np.ndindex(len(words), 5):
        reassigned = np.where(np.arange(len(words)) == word, new_class, assignments)
        assert (
            log_likelihood(bigrams, reassigned)
            <= log_likelihood(bigrams, assignments) + 1e-5
        )


def test_beats_unigram_baseline_on_held_out_but_not_scrambled_text(spark, model):
    texts = sentences(1, 20)
    scores = collect_by_id(
        model.score(documents(spark, [*texts, "bites the today cat a sees"]))
    )
    assert all(scores[i].score > scores[i].base_score for i in range(20))
    assert scores[20].score < scores[20].base_score
    assert scores[20].perplexity > 10 * scores[0].perplexity


def test_fit_and_score_share_one_corpus_lookup(spark, model, monkeypatch):
    corpus = documents(
        spark, [*sentences(0, 300), *sentences(5, 10), "never seen", None]
    )
    expected = collect_by_id(model.score(corpus))
    calls, original_paths = [], ClassTables.paths
    monkeypatch.setattr(
        ClassTables, "paths", lambda *args: calls.append(1) or original_paths(*args)
    )
    fitted = ClassLanguageModel.fit(corpus, classes=5, held_out=col("doc_id") >= 300)
    actual = collect_by_id(fitted.score())
    assert len(calls) == 1
    assert (fitted.train_tokens, actual.keys()) == (model.train_tokens, expected.keys())
    for doc_id, row in expected.items():
        assert tuple(actual[doc_id]) == pytest.approx(tuple(row))


def test_out_of_lexicon_words_are_not_shuffled_individually(spark):
    corpus = documents(without_broadcasts(spark), texts := sentences(6, 2000))
    with stage_figures(spark, "shuffleWriteRecords") as shuffle_records:
        model = ClassLanguageModel.fit(
            corpus, classes=5, word_units=2, lexicon_words=2, sweeps=1
        )
        scores = collect_by_id(model.score())
    assert [scores[i].n_known for i in range(2000)] == [
        len(tokens(text)) for text in texts
    ]
    assert max(shuffle_records) < 200


def test_scores_match_brute_force_when_most_words_need_join_lookup(spark):
    train_texts = [*sentences(2, 60), "ONCE only", None]
    options = {"classes": 4, "word_units": 3, "ending_units": 5, "lexicon_words": 4}
    model = ClassLanguageModel.fit(documents(spark, train_texts), **options)
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    transitions = model.transitions
    assert transitions.sum(axis=-1) == pytest.approx(1)
    class_totals = Counter(dict.fromkeys(range(4), 0.5))
    for class_id, count in zip(classes(model, list(counts)), counts.values()):
        class_totals[class_id] += count + 0.5

    texts = [*sentences(3, 5), "once\tunseen unseen\x0bTHE éel", ""]
    for doc_id, row in collect_by_id(model.score(documents(spark, texts))).items():
        words = tokens(texts[doc_id])
        class_ids = classes(model, [END_TOKEN, END_TOKEN, *words])
        probs = [
            transitions[tuple(class_ids[i : i + 3])]
            * (counts[word] + 0.5)
            / class_totals[class_ids[i + 2]]
            for i, word in enumerate(words)
        ]
        unigram_probs = [
            (counts[word] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            for word in words
        ]
        assert (row.n_tokens, row.n_known) == (
            len(words),
            sum(word in counts for word in words),
        )
        assert row.score == pytest.approx(sum(map(math.log10, probs)))
        assert row.base_score == pytest.approx(sum(map(math.log10, unigram_probs)))


def test_handles_edge_case_rows_and_empty_input(spark, model):
    df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    scores = ClassLanguageModel.fit(df, word_units=50).score(df).collect()
    assert Counter(row.n_tokens for row in scores) == Counter(
        len(tokens(r[1])) for r in make_edge_case_rows()
    )
    assert all(
        row.n_known == row.n_tokens and -math.inf < row.score < 0 for row in scores
    )
    assert model.score(documents(spark, [])).collect() == []
    untrained = ClassLanguageModel.fit(documents(spark, []))
    row = untrained.score(documents(spark, ["a b"])).first()
    assert (row.n_known, row.score) == (0, pytest.approx(0))
