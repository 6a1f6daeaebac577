import random

import numpy as np
import pytest

from nightporter.llm.language_id import LanguageIdentifier, Parser
from nightporter.llm.sampling import SampleLimits, sample_labelled_texts
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def count_greedy_phrases(text, reference):
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@pytest.mark.parametrize("seed", range(5))
def test_automaton_matches_greedy_longest_match_parsing(seed):
    rng = random.Random(seed)
    reference = bytes(rng.choices(b"abc", k=rng.choice([1, 30, 400])))
    texts = [bytes(rng.choices(b"aaabbbcd", k=rng.randrange(60))) for _ in range(50)]
    blocks = np.array(
        [list(text.ljust(60, b"\0")) for text in texts], np.uint8
    ).T.copy()
    counts = Parser.of(np.frombuffer(reference, np.uint8)).phrases(blocks)
    assert counts.tolist() == [count_greedy_phrases(text, reference) for text in texts]


@pytest.fixture(scope="module")
def identifier(spark):
    doc_counts = {"en": 150, "de": 20, "fi": 1}
    rows = [
        (i, generate_text(i, 80, lang), lang)
        for lang, count in doc_counts.items()
        for i in range(count)
    ]
    return LanguageIdentifier.fit(
        with_clashing_columns(documents(spark, rows + make_edge_case_rows()))
    )


def test_classifies_held_out_texts_despite_class_imbalance(spark, identifier):
    rows = [
        (i, generate_text(f"new {i}", 12, lang).upper(), lang)
        for lang in SYLLABLES
        for i in range(30)
    ]
    predictions_df = identifier.predict(documents(spark, rows))
    assert (
        predictions_df.filter(
            "lang_pred <> lang OR score NOT BETWEEN 0.5 AND 1"
        ).collect()
        == []
    )


def test_prediction_uses_full_text(spark, identifier):
    text = f"{generate_text(1, 2000, 'de')} {generate_text(2, 6000, 'fi')}"
    assert identifier.predict(documents(spark, [text])).first().lang_pred == "fi"


def test_handles_edge_case_rows_and_empty_input(spark, identifier):
    predictions_df = identifier.predict(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    assert predictions_df.count() == len(make_edge_case_rows())
    actual = collect_by_id(predictions_df)
    assert {(actual[i].lang_pred, actual[i].score) for i in (900, 901, 902, 903)} == {
        ("und", 0.0)
    }
    assert (actual[904].lang_pred, actual[904].label) == ("en", "mine")
    assert identifier.predict(documents(spark, [])).collect() == []


def test_ties_break_alphabetically_and_untrained_model_predicts_und(spark):
    same_text_df = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    prediction = LanguageIdentifier.fit(same_text_df).predict(same_text_df).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)
    assert (
        LanguageIdentifier.fit(documents(spark, []))
        .predict(same_text_df)
        .first()
        .lang_pred
        == "und"
    )


def test_sample_respects_limits_and_ignores_duplicates_and_partitioning(spark):
    rows = [(i, f"text {i:04}", "en") for i in range(900)] + [
        (i, "copy", "de") for i in range(500)
    ]
    df = documents(spark, rows)

    def collect_sample(input_df, max_texts=20, max_size=1000):
        return sorted(
            sample_labelled_texts(
                input_df, "lang", SampleLimits(max_texts, max_size)
            ).collect()
        )

    sampled_rows = collect_sample(df)
    assert [(row.label, row.weight) for row in sampled_rows] == [
        ("de", 1.0),
        *[("en", 45.0)] * 20,
    ]
    assert collect_sample(df.repartition(5)) == sampled_rows
    assert len(collect_sample(df, max_size=45)) == 1 + 5
    with pytest.raises(ValueError, match="more than 1 values"):
        sample_labelled_texts(df, "lang", SampleLimits(20, 1000, labels=1))
