import random

import pytest

from nightporter.llm.toxicity import ToxicityModel
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# Nonsense words used as placeholders for real insults.
INSULTS = ("blorg", "snarfling", "snarfled", "snarfles", "Zünk")


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed).split()
    words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 4 == 0 else generate_text(i))
        for i in range(600)
    ]
    # Add label noise: one text in fifty is non-toxic but labelled toxic.
    label_rows = [(i, int(i % 4 == 0 or i % 50 == 1)) for i in range(600)]
    label_rows += [(None, 1), (900, 1), (904, None), (906, 0), (906, 0), (5000, 1)]
    docs_df = with_clashing_columns(documents(spark, rows + make_edge_case_rows()))
    return ToxicityModel.fit(docs_df, with_clashing_columns(labels(spark, label_rows)))


def test_classifies_held_out_documents_correctly(spark, model):
    rows = [
        (i, generate_toxic_text(i) if i % 2 else generate_text(i))
        for i in range(1000, 1200)
    ]
    scored_df = model.score(documents(spark, rows))
    assert scored_df.filter("(score >= 0.5) <> (doc_id % 2 = 1)").collect() == []


def test_locates_offending_sentence_near_end_of_long_text(spark, model):
    texts = [
        f"{generate_text('long', 30_000, 'de')} Ärger and ZÜNK here! {generate_text(7)}",
        "a snarflify",
    ]
    for row in model.score(documents(spark, texts)).collect():
        span_texts = [row.text[span.start : span.end] for span in row.offending]
        assert span_texts == [["Ärger and ZÜNK here"], ["a snarflify"]][row.doc_id]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    result = collect_by_id(
        model.score(documents(spark, ["blorg", "zünk", "blorg.\nzünk"]))
    )
    assert 1 - result[2].score == pytest.approx(
        (1 - result[0].score) * (1 - result[1].score)
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    scored_rows = model.score(docs_df).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(0 <= row.score < 0.5 and row.offending == [] for row in scored_rows)
    assert model.score(documents(spark, [])).collect() == []
    for label_rows in ([], [(906, 0)]):
        untrained_model = ToxicityModel.fit(docs_df, labels(spark, label_rows))
        assert untrained_model.score(documents(spark, ["blorg"])).first().score == 0
