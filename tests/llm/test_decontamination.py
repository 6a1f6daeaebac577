import random

import numpy as np
import pytest

from nightporter.llm.decontamination import find_contamination
from nightporter.llm.fm_index import FMIndex, suffix_array
from tests.llm import plain
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def brute_force(text, benchmark):
    words = plain.words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in benchmark:
        item = plain.words(item)
        ngram_size = min(10, len(item))
        ngrams = (
            [item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1)]
            if item
            else []
        )
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("size", [0, 1, 63, 64, 500])
def test_fm_index_finds_all_occurrences(size):
    text = np.random.default_rng(size).integers(1, 4, size)
    text[size // 2 :] = text[: size - size // 2]
    terminated = [*text.tolist(), 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(size + 1), key=lambda i: terminated[i:]
    )
    phrases = [text[i : i + 1 + i % 4].tolist() for i in range(0, size, 7)]
    padded = np.array([[*phrase, 0, 0, 0][:4] for phrase in phrases], int).reshape(
        -1, 4
    )
    assert sorted(zip(*FMIndex(text).occurrences(padded))) == [
        (phrase_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(size)
        if terminated[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 900, "block_bytes": 700}])
def test_matches_brute_force_across_shard_and_block_sizes(spark, options):
    rng = random.Random(3)
    benchmark = [
        (i, generate_text(i, rng.choice([2, 9, 10, 11, 40]), "de")) for i in range(14)
    ]
    benchmark += [
        (20, benchmark[0][1]),
        (3, generate_text("again", 12)),
        (21, None),
        (22, "?!"),
    ]
    texts = []
    for seed in range(60):
        excerpts = [(text or "").split() for _, text in rng.sample(benchmark, seed % 4)]
        excerpts = [
            " - ".join(excerpt[rng.randrange(2) : rng.randrange(45)])
            for excerpt in excerpts
        ]
        texts.append(
            " ".join([generate_text(-seed - 1, seed % 3 * 9), *excerpts]).replace(
                "g", "G"
            )
        )
    result_df = find_contamination(
        documents(spark, texts), items(spark, benchmark), **options
    )
    for row in result_df.collect():
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force(
            row.text, benchmark
        )
        assert len(plain.words(row.clean_text)) == row.n_words - row.n_hit


def test_merged_spans_use_code_point_offsets_and_never_cross_documents(spark):
    texts = [
        "Über: one two, THREE four! rest",
        "ends with one",
        "two begins",
        "é one two",
    ]
    benchmark = items(spark, [(10, "one two"), (9, "three four"), (None, "begins")])
    actual = collect_by_id(
        find_contamination(documents(spark, texts).coalesce(1), benchmark)
    )
    assert (actual[0].spans, actual[0].word_spans) == ([(6, 27)], [(1, 5)])
    assert (actual[0].clean_text, actual[0].item_ids) == ("Über: rest", ["10", "9"])
    assert (actual[1].n_hit, actual[2].n_hit, actual[2].item_ids) == (0, 1, [])
    assert actual[3].clean_text == "é "


def test_handles_edge_case_rows_and_empty_input(spark):
    df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    result_df = find_contamination(df, items(spark, [(1, generate_text("twice"))] * 2))
    assert [row.doc_id for row in result_df.filter("n_hit > 0").collect()] == [906, 906]
    assert (
        collect_by_id(result_df)[900].clean_text,
        collect_by_id(result_df)[900].document,
    ) == (None, "mine")
    unchanged_df = find_contamination(df, items(spark, [])).filter(
        "text <=> clean_text"
    )
    assert unchanged_df.count() == len(make_edge_case_rows())
    assert (
        find_contamination(documents(spark, []), items(spark, [(1, "a")])).collect()
        == []
    )
