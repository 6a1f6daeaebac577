"""Tests for word counts and lookups on synthetic text spanning many chunks and buckets."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col

from nightporter.llm import pieces
from tests.llm.support import collect_by_id, generate_text


def test_word_hash_uses_all_bytes_and_is_independent_of_batch():
    words = [
        "",
        "\x00",
        "é",
        *[f"https://x.example/{i}/index.html" for i in range(500)],
    ]
    words += ["a" * length for length in range(1, 20)]
    batch_hashes = pieces.hash_words(pa.array(words)).tolist()
    assert batch_hashes == [pieces.hash_words(pa.array([word]))[0] for word in words]
    assert len(set(batch_hashes)) == len(words)


def test_counts_and_lookups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pieces, "_BUCKET_WORDS", 100)
    texts = {f"{'ab'[i % 2]}{i}": generate_text(i) for i in range(30)} | {
        "a": None,
        "b": " \n",
    }
    words = {name: [*(text or "").split(), ""] for name, text in texts.items()}
    counts = Counter(
        word for name in texts if name.startswith("a") for word in words[name]
    )
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    tokens = pieces.Tokens.of(df, "", col("name").startswith("a"))
    assert tokens.n_buckets > 5
    assert sorted(map(tuple, tokens.counts().collect())) == sorted(counts.items())

    def split_by_document(values, ids, doc_lengths):
        return {"numbers": np.split(values[ids], np.cumsum(doc_lengths)[:-1])}

    lookup_df = tokens.counts().withColumnRenamed("count", "number")
    encoded = tokens.numbered(
        lookup_df, lambda oov_words: -pc.utf8_length(oov_words).to_numpy()
    )
    actual = collect_by_id(
        tokens.per_text(encoded, split_by_document, "numbers array<long>"), "name"
    )
    assert {name: row.numbers for name, row in actual.items()} == {
        name: [counts.get(word, -len(word)) for word in doc_words]
        for name, doc_words in words.items()
    }
