"""Tests for graph algorithms on worst-case topologies: long chains, hubs and cycles."""

import pytest

from nightporter.operators import graphs
from tests.support import to_multiset, create_df, collect_rows


@pytest.fixture
def writes(monkeypatch):
    """Track materialize calls. Each iteration writes one or two intermediate results."""
    calls, materialize = [], graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    return calls


def test_connected_components_handles_long_chain_hub_and_pairs(spark, writes):
    chain = [(f"chain-{n:04}", f"chain-{n + 1:04}") for n in range(2000)]
    hub = [("hub-centre", f"hub-{n}") for n in range(2000)]
    pairs = [(f"pair{n}-a", f"pair{n}-b") for n in range(20)]
    edges = create_df(
        spark, chain + hub + pairs + pairs, node="string", neighbour="string"
    )

    labels = collect_rows(graphs.connected_components(edges), "node", "label")

    assert sum(labels.values()) == 2001 + 2001 + 40
    assert all(node.split("-")[0] == label.split("-")[0] for node, label in labels)
    assert len({label for _, label in labels}) == 22
    assert len(writes) < 25


def test_find_roots_converges_in_logarithmic_iterations(spark, writes):
    edges = [(n, n - 1) for n in range(1, 300)] + [(n, 1000) for n in range(1001, 1100)]
    roots = graphs.find_roots(create_df(spark, edges, node="int", parent="int"))
    assert collect_rows(roots) == to_multiset(
        (n, 0, n) if n < 300 else (n, 1000, 1) for n, _ in edges
    )
    assert len(writes) <= 10


def test_shortest_distances_are_computed_per_scope(spark):
    edges = [("x", *pair) for pair in ("ab", "bc", "cd", "ad", "da", "ab")] + [
        ("y", "b", "e")
    ]
    distances = graphs.compute_shortest_distances(
        create_df(
            spark, [("x", "a"), ("x", "a"), ("y", "a")], scope="string", origin="string"
        ),
        create_df(spark, edges, scope="string", node="string", child="string"),
        ["scope"],
    )
    assert collect_rows(distances, "scope", "node", "depth") == to_multiset(
        [("x", "a", 0), ("x", "b", 1), ("x", "c", 2), ("x", "d", 1), ("y", "a", 0)]
    )


def test_propagate_scores_updates_nodes_synchronously(spark):
    edges = create_df(
        spark, [("a", "b"), ("b", "c")], node="string", neighbour="string"
    )
    base_scores = create_df(
        spark, [("a", 1.0), ("b", 0.0), ("c", 0.0)], node="string", base="double"
    )
    scores = graphs.propagate_scores(edges, base_scores, damping=0.5, steps=2)
    assert collect_rows(scores, "node", "score") == to_multiset(
        [("a", 0.625), ("b", 0.125), ("c", 0.125)]
    )
