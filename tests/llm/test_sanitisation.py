"""All names, addresses and numbers in these tests are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col

from nightporter.llm import sanitisation
from nightporter.llm.identifiers import find_identifiers
from nightporter.llm.sanitisation import Sanitiser
from tests.llm import plain
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, stage_figures, without_broadcasts


def collect_findings(spark, texts):
    rows = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(find_identifiers(col("text")))
        .collect()
    )
    return [[finding[:3] for finding in row[0]] for row in rows]


def test_identifiers_match_brute_force(spark):
    rng = random.Random(0)
    parts = (
        "a @ . . .. - + +1 ( 0 00 7 25 255 256 0255 4242 424242424242 1.2.3 b.c x@y.z é"
    )
    parts = [*parts.split(), "\U0001f600", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(1500)]
    expected = list(map(plain.identifiers, texts))
    assert {kind for findings in expected for *_, kind in findings} == set(
        plain._IDENTIFIERS
    )
    assert collect_findings(spark, texts) == expected


def test_long_runs_and_many_findings_avoid_quadratic_time_and_stack_overflow(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "x@y" + ".z" * 200_000,
        "é a@b.c " * 30_000,
    ]
    assert list(map(len, collect_findings(spark, texts))) == [0, 0, 1, 30_000]


FILLER = " ".join(["often a carpet"] * 3)


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        f"{generate_text(i, 20)} Zanzibar cardiologist, {FILLER} Ann@x.example."
        for i in range(12)
    ]
    texts += ["The cardiologist came."]
    texts += [f"Unique words {FILLER} Carsten: bob@x.example"] * 5
    texts += [f"{generate_text(i, 60)} often a carpet" for i in range(100, 282)]
    return documents(spark, texts)


def test_disclosure_is_pmi_divided_by_entity_information_content(corpus):
    result = collect_by_id(Sanitiser().revealing_terms(corpus), "term")
    assert set(result) == {
        "zanzibar",
        "zan*",
        "cardiologist",
        "ann",
        "ann*",
        "bob",
        "bob*",
        "carsten",
    }
    assert (result["zanzibar"].disclosure, result["zanzibar"].entity) == (
        1,
        "email:ann@x.example",
    )
    expected = math.log(12 / 13 / (12 / 200)) / -math.log(12 / 200)
    assert result["cardiologist"].disclosure == pytest.approx(expected)


def test_revealing_terms_are_generalised_or_redacted_without_python_udfs(corpus):
    sanitised_df = Sanitiser().sanitise(corpus)
    assert not re.search(
        "Python|Arrow|Pandas", sanitised_df._jdf.queryExecution().simpleString()
    )
    result = collect_by_id(sanitised_df)
    assert (
        result[0].sanitised
        == f"{generate_text(0, 20)} [REDACTED] car*, {FILLER} [EMAIL]."
    )
    span_texts = [result[0].text[span.start : span.end] for span in result[0].spans]
    assert span_texts == ["Zanzibar", "cardiologist", "Ann@x.example"]
    assert result[13].sanitised == f"Unique words {FILLER} car*: [EMAIL]"
    assert result[12].sanitised == "The car* came."
    assert all(result[i].sanitised == result[i].text for i in range(18, 200))


def test_only_associations_from_unrelated_texts_apply_to_texts_without_identifiers(
    spark,
):
    texts = ["A falconer met a glassblower."] * 2
    texts += [
        f"{generate_text(i, 30)} falconer {FILLER} ann@x.example" for i in range(30)
    ]
    texts += [
        f"v{i} {generate_text('copied', 30)} glassblower {FILLER} bob@x.example"
        for i in range(30)
    ]
    texts += [f"{generate_text(i, 60)} often a carpet" for i in range(100, 400)]
    result = collect_by_id(Sanitiser().sanitise(documents(spark, texts)))
    assert (
        result[0].sanitised == result[1].sanitised == "A [REDACTED] met a glassblower."
    )
    assert "glassblower" not in result[40].sanitised


def test_corpus_wide_replacement_does_not_shuffle_unaffected_words_or_texts(spark):
    texts = [
        f"{generate_text(i, 20)} falconer {FILLER} ann@x.example" for i in range(12)
    ]
    texts += ["The Falconer came.", *[f"{FILLER} " * 20 + f"n{i}" for i in range(1000)]]
    docs_df = documents(without_broadcasts(spark), texts)
    with stage_figures(spark, "shuffleWriteRecords") as search_shuffle_counts:
        sanitised_df = Sanitiser().sanitise(docs_df)
    with stage_figures(spark, "shuffleWriteRecords") as replace_shuffle_counts:
        result = collect_by_id(sanitised_df)
    assert result[12].sanitised == "The [REDACTED] came."
    assert [result[i].sanitised for i in range(13, 1013)] == texts[13:]
    assert max(search_shuffle_counts) < 10_000
    assert sum(replace_shuffle_counts) < 100


def test_many_revealing_terms_do_not_inflate_plan_or_row_size(spark, monkeypatch):
    plans, materialize = [], sanitisation.materialize
    monkeypatch.setattr(
        sanitisation,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    texts = [
        f"{generate_text(i, 20)} falconer {FILLER} ann@x.example" for i in range(12)
    ]
    texts += ["The Falconer came.", *[f"name{i} box{i}@x.example" for i in range(4000)]]
    sanitised_df = Sanitiser().sanitise(documents(spark, texts))
    plans.append(get_physical_plan(sanitised_df))
    result = collect_by_id(sanitised_df)
    assert result[12].sanitised == "The [REDACTED] came."
    assert {result[i].sanitised for i in range(13, 4013)} == {"nam* [EMAIL]"}
    assert max(map(len, plans)) < 100_000
    assert not any("AS cells#" in plan for plan in plans)


def test_named_entities_are_protected_in_texts_with_only_revealing_terms(corpus):
    result = collect_by_id(
        Sanitiser(names=["ZANZIBAR", "came.x", "word"], everywhere=True).sanitise(
            corpus
        )
    )
    assert result[0].sanitised.endswith(f"[NAME] car*, {FILLER} [EMAIL].")
    assert result[12].sanitised == "The car* came."
    assert result[13].sanitised.startswith("Unique words")


def test_handles_overlapping_spans_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "\U0001f600 +4242 4242 4242 and 1.2.3.4@5.6.7.8!"),
        *make_edge_case_rows(),
    ]
    sanitised_rows = (
        Sanitiser().sanitise(with_clashing_columns(documents(spark, rows))).collect()
    )
    assert len(sanitised_rows) == len(rows)
    (changed,) = [row for row in sanitised_rows if row.sanitised != row.text]
    assert (changed.sanitised, changed.digest) == (
        "\U0001f600 [PHONE] and [EMAIL]!",
        "mine",
    )
    assert [span.kind for span in changed.spans] == [
        "phone",
        "card",
        "email",
        "ip",
        "ip",
    ]
    assert Sanitiser().sanitise(documents(spark, [])).collect() == []
