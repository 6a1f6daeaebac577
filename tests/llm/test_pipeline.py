"""Tests for the full pipeline on the sample corpus and each stage on synthetic edge cases."""

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.support import (
    CLASHING_COLUMNS,
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import stage_figures, without_broadcasts

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def outcomes(spark, folder):
    def run_stage(stage, rows):
        return stage(
            spark, with_clashing_columns(documents(spark, rows)), folder
        ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        pipeline_future = pool.submit(
            lambda: corpus_pipeline.run(spark, folder).toArrow().to_pandas()
        )
        yield {"whole": pipeline_future} | {
            name: [
                pool.submit(run_stage, stage, rows)
                for rows in (make_edge_case_rows(), [])
            ]
            for name, stage in STAGES.items()
        }


def windows(text):
    words = plain.words(text)
    return set(zip(*(words[offset:] for offset in range(10))))


def test_pipeline_output_reflects_every_stage(outcomes, folder):
    source_df, labels_df, benchmark_df = (
        pd.read_parquet(f"{folder}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    output_df = outcomes["whole"].result()
    retained_df = output_df.query("copy == 1").merge(
        source_df, on="doc_id", suffixes=("", "_before")
    )
    assert retained_df.merge(labels_df).toxic.mean() < labels_df.toxic.mean()
    component_ids = plain.components(
        list(map(plain.fingerprint, retained_df.text_before))
    )
    assert len(set(component_ids)) == len(retained_df) > 50
    assert not set.union(*map(windows, retained_df.text)) & set.union(
        *map(windows, benchmark_df.text)
    )
    assert not any(map(plain.identifiers, retained_df.text))
    has_pii = retained_df.text_before.map(plain.identifiers).map(bool)
    assert has_pii.any() and has_pii.equals(retained_df.text != retained_df.text_before)
    assert retained_df.n_chars.equals(retained_df.text.str.len())
    assert output_df["copy"].max() > 1
    assert (output_df.lang == "en").mean() < 0.4 < (source_df.lang == "en").mean()


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_clashing_columns_and_empty_input(
    spark, outcomes, name
):
    edge_case_result, empty_result = (future.result() for future in outcomes[name])
    assert (
        len(empty_result) == 0
        and empty_result.column_names == edge_case_result.column_names
    )
    if name != "mixing":
        assert (
            edge_case_result.column_names
            == with_clashing_columns(documents(spark, [])).columns
        )
        assert {
            value
            for column in CLASHING_COLUMNS
            for value in edge_case_result[column].to_pylist()
        } == {"mine"}
        assert len(edge_case_result) == len(make_edge_case_rows()) - (
            4 if name == "simhash_near_dedup" else 0
        )


def test_pii_redaction_shuffles_only_modified_documents(spark, folder):
    # The email address is synthetic.
    texts = [f"{generate_text(i, 20)} falconer ann@x.example" for i in range(12)]
    texts += ["The Falconer came.", *[f"harmless text n{i}" for i in range(1000)]]
    redacted_df = STAGES["pii"](
        spark, documents(without_broadcasts(spark), texts), folder
    )
    with stage_figures(spark, "shuffleWriteRecords") as shuffle_records:
        actual = collect_by_id(redacted_df)
    assert (actual[12].text, actual[12].n_chars) == ("The [REDACTED] came.", 20)
    assert [actual[i].text for i in range(13, 1013)] == texts[13:]
    assert sum(shuffle_records) < 100
