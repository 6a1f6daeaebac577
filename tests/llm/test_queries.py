"""Validate built-in queries on the sample corpus against SQL, brute force and held-out labels."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import duckdb
import numpy as np
import pandas as pd
import pytest

from nightporter.llm import queries
from tests.llm import plain

STATEMENTS = {
    queries.class_model_scores: "unigram_scores",
    queries.quality_verdicts: "repetition_counts",
    queries.benchmark_contamination: "benchmark_contamination",
    queries.archived_pages: "payload_revisits",
}
OTHER_QUERIES = (
    queries.simhash_groups,
    queries.repeated_passages,
    queries.personal_data,
    queries.language_predictions,
    queries.toxicity_scores,
    queries.mixing_rates,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def corpus(folder):
    documents_df, labels_df = (
        pd.read_parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")
    )
    return documents_df.merge(labels_df, how="left").sort_values(
        "doc_id", ignore_index=True
    )


def sort_by_first_column(df):
    return df.sort_values(df.columns[0], ignore_index=True)


@pytest.fixture(scope="module")
def result(spark, folder):
    def run_query(query):
        return sort_by_first_column(query(spark, folder).toArrow().to_pandas())

    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(run_query, query)
            for query in (*STATEMENTS, *OTHER_QUERIES)
        }
        yield lambda query: futures[query].result()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", STATEMENTS)
def test_sql_expressible_columns_match_duckdb(result, folder, query):
    conn = duckdb.connect()
    conn.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["TEXT"], "BIGINT"
    )
    for table in ("documents", "benchmark", "pages"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    sql_file = resources.files("nightporter.llm") / "sql" / f"{STATEMENTS[query]}.sql"
    expected = conn.sql(sql_file.read_text())
    result_df = result(query)[expected.columns].astype(object).replace({np.nan: None})
    for row, expected_row in zip(
        result_df.itertuples(index=False), sorted(expected.fetchall()), strict=True
    ):
        assert list(row) == [
            pytest.approx(v) if isinstance(v, float) else v for v in expected_row
        ]


def test_near_duplicate_groups_match_brute_force(result, corpus):
    result_df = result(queries.simhash_groups)
    fingerprints = list(map(plain.fingerprint, corpus.text))
    assert list(result_df.fingerprint) == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert list(result_df.component_id) == list(
        corpus.doc_id[plain.components(fingerprints)]
    )


def test_repeated_passages_match_brute_force(result, corpus):
    result_df = result(queries.repeated_passages)
    assert list(
        zip(
            result_df.kept_sha256,
            result_df.n_bytes - result_df.n_removed,
            result_df.n_spans,
        )
    ) == [
        (sha256(kept_bytes), len(kept_bytes), n_spans)
        for kept_bytes, n_spans in plain.without_repeats(corpus.text, 100)
    ]


def test_pii_detection_matches_brute_force(result, corpus):
    for row, text in zip(
        result(queries.personal_data).itertuples(), corpus.text, strict=True
    ):
        spans = [
            f"{pii_type}:{start}:{end}"
            for start, end, pii_type in plain.identifiers(text)
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode())
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            spans
        )


def test_language_and_toxicity_accuracy_on_held_out_data(result, corpus):
    language_df = result(queries.language_predictions)
    toxicity_df = result(queries.toxicity_scores)
    assert (language_df.lang_pred == corpus.lang)[language_df.held_out].mean() > 0.98
    eval_mask = toxicity_df.held_out & corpus.toxic.notna()
    assert (toxicity_df.predicted == corpus.toxic)[eval_mask].mean() > 0.95


def test_distance_filters_agree_with_quality_labels(result, corpus):
    result_df = result(queries.quality_verdicts)
    assert (result_df.kept == corpus.quality)[
        ~result_df.base_failed & corpus.quality.notna()
    ].mean() > 0.98


def test_mixing_rates_meet_domain_and_source_targets(result):
    rates_df = result(queries.mixing_rates)
    shares = (
        (rates_df.rate * rates_df.n_tokens)
        @ np.stack(rates_df.posterior)
        / rates_df.n_tokens.sum()
    )
    assert shares == pytest.approx(np.array([1, 1, 1, 1, 0.2]) / 4.2, abs=0.002)
    shares = (rates_df.rate * rates_df.n_tokens).groupby(
        rates_df.source
    ).sum() / rates_df.n_tokens.sum()
    assert shares.to_numpy() == pytest.approx(1 / len(shares), abs=0.001)
