import random
from itertools import combinations

import numpy as np
import pytest

from nightporter.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from nightporter.operators import graphs
from tests.llm import plain
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_any_bit_flips_within_radius_are_excluded_by_some_mask(radius):
    flips = [sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)]
    for seed in range(3):
        masks = np.array(build_covering_masks(radius, seed)).view(np.uint64)
        assert (np.array(flips, np.uint64)[:, None] & masks == 0).any(axis=1).all()


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "\x0b", "One", "ONE  two", "one\ttwo", "É a b c d", "é a b c d"]
    for seed in range(12):
        words = generate_text(seed, 250).split()
        for _ in range(8):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = [plain.fingerprint(text) for text in texts]
    result = (
        find_near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.fingerprint % 2**64 for row in result] == fingerprints
    assert [row.component_id for row in result] == plain.components(fingerprints)
    assert len({row.component_id for row in result}) < len(set(fingerprints))


def test_bucket_splitting_and_graph_contraction_preserve_connectivity(spark):
    rng = random.Random(2)
    values = sorted(
        {-77 ^ sum(1 << b for b in rng.sample(range(40), 4)) for _ in range(250)}
    )
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    labels = dict(
        graphs.connected_components(link_fingerprints(df, 3, bucket_size=8)).collect()
    )
    component_ids = [labels.get(value, value) for value in values]
    assert [component_ids.index(label) for label in component_ids] == plain.components(
        values
    )


def test_small_graph_is_contracted_by_joins_until_no_edges_remain(spark, monkeypatch):
    contract, edge_counts = graphs.contract, []

    def contract_spy(edges_df, seed):
        mapping_df, remaining_edges_df = contract(edges_df, seed)
        edge_counts.append(remaining_edges_df.count())
        return mapping_df, remaining_edges_df

    monkeypatch.setattr(graphs, "contract", contract_spy)
    texts = [f"{generate_text('shared', 250)} ending{i}" for i in range(20)]
    result = (
        find_near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert edge_counts[-1:] == [0]
    assert [row.component_id for row in result] == plain.components(
        [*map(plain.fingerprint, texts)]
    )


def test_grouping_preserves_row_count_for_edge_cases(spark):
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    assert groups_df.count() == len(make_edge_case_rows())
    assert {
        row.component_id for row in groups_df.filter("doc_id IS NULL").collect()
    } == {900, None}
    assert collect_by_id(groups_df)[902].component_id == 900
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        (5, generate_text("one").upper()),
        *[(i, generate_text("copy")) for i in range(10, 300)],
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert ids == [None, 5, 10, 900, 903, 904, 905, 906, 907]
    assert drop_near_duplicates(documents(spark, [])).collect() == []
