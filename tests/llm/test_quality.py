import random
import re
from collections import Counter

import numpy as np
import pytest

from nightporter.llm.quality import DistanceThreshold, QualityRules, jensen_shannon
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

RULES = QualityRules()


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (i, generate_text(i, 200, lang), lang)
        for lang in ("en", "de")
        for i in range(30)
    ]
    rows += [
        (1, "spam " * 50_000, "de"),
        (2, generate_text(0, 100, "fi"), "fi"),
        *make_edge_case_rows(),
    ]
    return RULES.profiles(with_clashing_columns(documents(spark, rows)))


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_jensen_shannon_is_zero_for_equal_and_one_for_disjoint_histograms():
    distances = jensen_shannon(
        np.array([[2, 2, 0], [0, 0, 5], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.5579], abs=1e-4)


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    chars = [
        "a",
        "A",
        "é",
        "#",
        "<",
        " ",
        "\x1c",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
    ]
    texts = ["".join(rng.choices(chars, k=rng.randrange(700))) for _ in range(150)]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    for row in RULES.judge(documents(spark, texts), {}).collect():
        assert tuple(row[name] for name in columns) == brute_force(row.text)
        assert (row.kept, row.char_distance) == (not row.base_failed, None)


def test_profiles_exclude_failed_texts_and_languages_with_few_words(profiles):
    assert sorted(profiles) == ["de", "en"]
    assert "spam" not in profiles["de"].common_words.to_pylist()
    assert profiles["de"].words.sum() == pytest.approx(1)


def test_histogram_filters_keep_prose_and_reject_low_quality_text(spark, profiles):
    words = generate_text("new", 300, "de").split()
    texts = [
        " ".join(words),
        " ".join(words[:50]),
        " ".join(words[:49]),
        " ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(word for word in words if len(word) > 6),
    ]
    actual = collect_by_id(RULES.judge(documents(spark, texts), profiles))
    assert [actual[i].kept for i in range(6)] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert [actual[i].base_failed for i in range(6)] == [
        False,
        False,
        True,
        False,
        False,
        False,
    ]
    assert actual[0].nearest_lang == "de"
    assert actual[5].char_distance < RULES.characters.distance < actual[3].char_distance


def test_histogram_filter_skips_text_below_min_length(spark, profiles):
    uppercase_df = documents(spark, [generate_text("new", 60).upper()])
    assert not RULES.judge(uppercase_df, profiles).first().kept
    min_length_rules = QualityRules(characters=DistanceThreshold(0.2, min_length=5000))
    assert min_length_rules.judge(uppercase_df, profiles).first().kept


def test_handles_edge_case_rows_and_empty_input(spark, profiles):
    result_df = RULES.judge(
        with_clashing_columns(documents(spark, make_edge_case_rows())), profiles
    )
    assert result_df.count() == len(make_edge_case_rows())
    actual = collect_by_id(result_df)
    assert (actual[900].n_words, actual[900].kept, actual[900].nearest_lang) == (
        0,
        False,
        None,
    )
    assert (actual[904].n_words, actual[906].kept, actual[906].word) == (
        40_000,
        True,
        "mine",
    )
    assert RULES.profiles(documents(spark, [])) == {}
    assert RULES.judge(documents(spark, []), profiles).collect() == []
