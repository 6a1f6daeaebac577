import os
import random

import pytest

from nightporter.llm.repeats import remove_repeats
from nightporter.llm.suffix_runs import loser_tree_merge
from tests.llm import plain
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def get_kept_text_and_span_counts(spark, texts, **options):
    result_df = remove_repeats(
        documents(spark, texts).repartition(3), **options
    ).orderBy("doc_id")
    return [(row.kept, len(row.spans)) for row in result_df.collect()]


def generate_overlapping_texts(seed, alphabet, count):
    """Generate texts by concatenating random characters, periodic runs and shared substrings."""
    rng, texts = random.Random(seed), [""]
    for _ in range(count):
        text = ""
        for _ in range(rng.randrange(8)):
            source = rng.choice([*texts, text])
            start = rng.randrange(len(source) + 1)
            text += "".join(rng.choices(alphabet, k=rng.randrange(60)))
            text += source[start : start + rng.randrange(260)]
            text += "".join(rng.choices(alphabet, k=3)) * rng.choice([0, 0, 0, 45])
        texts.append(text)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("alphabet", "options"),
    [
        ("abcdefgh é€", {}),
        ("a\0", {"window": 20}),
        ("ab", {"window": 17, "run_suffixes": 2000, "fan_out": 4}),
        ("abc \0", {"run_suffixes": 60, "fan_out": 16}),
    ],
)
def test_matches_brute_force_across_levels_and_skewed_seeds(spark, alphabet, options):
    texts = generate_overlapping_texts(alphabet, alphabet, 200)
    expected = plain.without_repeats(texts, options.get("window", 100))
    assert get_kept_text_and_span_counts(spark, texts, **options) == expected


def test_keeps_only_first_occurrence_of_shared_passage(spark):
    passage = generate_text("shared", 30)
    texts = [
        f"{generate_text(i, 15)} {passage} {generate_text(-i - 1, 15)}"
        for i in range(600)
    ]
    assert get_kept_text_and_span_counts(
        spark, texts, run_suffixes=200
    ) == plain.without_repeats(texts, 100)


def test_minimum_repeat_length_is_100_bytes(spark):
    text = generate_text("edge", 60)[:100]
    actual = get_kept_text_and_span_counts(
        spark, [text, f"[{text[:99]}]", f"<{text}>", text[:50], text[50:]]
    )
    assert [len(kept_bytes) for kept_bytes, _ in actual] == [100, 101, 2, 50, 50]


def test_deduplicates_long_text_across_chunk_boundaries(spark):
    text = generate_text("long", 30_000)
    texts = [text + text[60_000:70_000], text[65_400:65_700]]
    assert get_kept_text_and_span_counts(spark, texts) == plain.without_repeats(
        texts, 100
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*make_edge_case_rows(), (1, generate_text("nameless"))]
    result_df = remove_repeats(with_clashing_columns(documents(spark, rows)))
    assert result_df.count() == len(rows)
    assert result_df.filter("doc_id IS NULL AND length(kept) > 0").isEmpty()
    assert result_df.filter("doc_id IN (906, 907) AND size(spans) > 0").isEmpty()
    actual = collect_by_id(result_df)
    assert (actual[900].kept, actual[901].spans, actual[905].kept) == (b"", [], b"x")
    assert (actual[1].doc, actual[1].document, actual[1].spans) == ("mine", "mine", [])
    assert remove_repeats(documents(spark, [])).collect() == []


def front_encode(keys):
    return [
        (key, len(os.path.commonprefix([key, prev])))
        for prev, key in zip([b"", *keys], keys)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16])
def test_loser_tree_yields_sorted_keys_and_common_prefix_lengths(count):
    rng = random.Random(count)
    runs = [
        sorted(bytes(rng.choices(b"ab", k=6)) for _ in range(rng.randrange(30)))
        for _ in range(count)
    ]
    merged = loser_tree_merge([iter(front_encode(run)) for run in runs], 6)
    assert [(key, lcp) for _, key, lcp in merged] == front_encode(sorted(sum(runs, [])))


def test_loser_tree_reads_common_prefix_only_during_construction():
    read_offsets = []

    class TrackedBytes(bytes):
        def __getitem__(self, index):
            read_offsets.append(index.start if isinstance(index, slice) else index)
            return super().__getitem__(index)

    runs = [
        front_encode([b"p" * 50 + b"%03d" % n for n in range(k, 400, 4)])
        for k in range(4)
    ]
    tracked_runs = [
        iter([(TrackedBytes(key), lcp) for key, lcp in run]) for run in runs
    ]
    merged = loser_tree_merge(tracked_runs, 53)
    next(merged)
    read_offsets.clear()
    assert len(list(merged)) == 399
    assert min(read_offsets) >= 50
