"""Graph algorithms implemented as iterative joins.

When the number of iterations depends on the data, each is materialized to shared storage. This
truncates the lineage and limits recomputation after executor loss to one iteration. Neighbours are
always aggregated, never collected, so a high-degree node's edges stay spread over many tasks.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, inline, least, lit, struct

from nightporter.operators.joins import disable_broadcast, skew_join
from nightporter.sources.scratch import materialize

_LEVELS_PER_PASS = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge between ``node`` and ``neighbour`` in both directions."""
    forward = struct("node", "neighbour")
    backward = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, backward)))


def contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract the graph, returning the ``label`` of each ``node`` and the edges between labels.

    This is one iteration of randomised contraction (after Bögeholz, Brand and Todor, 2020). Each
    node points to its lowest-hash neighbour and is labelled with that neighbour or the neighbour's
    own target, whichever hashes lower. A star collapses in one iteration, and any graph loses a
    constant fraction of its nodes.
    """

    def hash_rank(column: str) -> Column:
        return expr(f"struct(xxhash64({seed}, {column}) AS rank, {column} AS name)")

    pointers = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(hash_rank("neighbour"))["name"])
    )
    labels = skew_join(
        pointers.toDF("node", "first"), pointers.toDF("first", "second"), ["first"]
    )
    label = least(hash_rank("first"), hash_rank("second"))["name"]
    labels = materialize(labels.select("node", label.alias("label")))
    relabelled = skew_join(edges, labels, ["node"]).selectExpr(
        "neighbour node", "label near"
    )
    relabelled = skew_join(relabelled, labels, ["node"]).filter("near <> label")
    remaining_edges = relabelled.selectExpr(
        "least(near, label) node", "greatest(near, label) neighbour"
    )
    return labels, materialize(remaining_edges.distinct())


def resolve_final_labels(label_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the mappings to get the final ``label`` of each ``node`` in the first one."""

    def compose(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = skew_join(earlier, later.toDF("label", "final"), ["label"], "left")
        return joined.selectExpr("node", "coalesce(final, label) label")

    return reduce(compose, reversed(label_mappings))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` with an edge, with a ``label`` identifying its component.

    The number of iterations is logarithmic, even for a long chain.
    """
    edges, label_mappings = materialize(edges), []
    while not label_mappings or not edges.isEmpty():
        labels, edges = contract(edges, seed=len(label_mappings))
        label_mappings.append(labels)
    return resolve_final_labels(label_mappings)


def propagate_scores(
    edges: DataFrame, base_scores: DataFrame, damping: float, steps: int
) -> DataFrame:
    """Iteratively blend each node's ``base`` with the mean ``score`` of its neighbours.

    The edges must be distinct and ``base_scores`` must have a row for every node.
    """
    symmetric_edges = materialize(
        skew_join(symmetrize_edges(edges), base_scores, ["node"])
    )
    scores = base_scores.withColumn("score", col("base"))
    updated_score = (1 - damping) * col("base") + damping * avg("score")
    for _ in range(steps):
        incoming = skew_join(
            symmetric_edges, scores.selectExpr("node neighbour", "score"), ["neighbour"]
        )
        scores = incoming.groupBy("node", "base").agg(updated_score.alias("score"))
    return scores


def compute_shortest_distances(
    origins: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Compute the minimum ``depth`` of every ``node`` reachable from each ``origin``.

    Edges lead from ``node`` to ``child`` within one scope; an origin reaches itself at depth 0.
    The breadth-first search expands each pair once, so cycles and parallel paths add no work.
    """

    def expand_frontier(visited: DataFrame, depth: int) -> DataFrame:
        frontier_edges = disable_broadcast(edges.withColumn("depth", lit(depth)))
        return (
            skew_join(visited, frontier_edges, [*scope, "node", "depth"], "left")
            .selectExpr(
                *scope,
                "origin",
                "stack(2, node, depth, child, depth + 1) (node, steps)",
            )
            .filter("node IS NOT NULL")
            .groupBy(*scope, "origin", "node")
            .agg(F.min("steps").alias("depth"))
        )

    visited = origins.selectExpr(*scope, "origin", "origin node", "0 depth").distinct()
    for max_depth in count(_LEVELS_PER_PASS, _LEVELS_PER_PASS):
        visited = materialize(
            reduce(
                expand_frontier, range(max_depth - _LEVELS_PER_PASS, max_depth), visited
            )
        )
        if visited.filter(col("depth") == max_depth).isEmpty():
            return visited


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers to find the ``root`` of each ``node`` and its distance in ``hops``.

    The edges must form a forest. Pointer jumping doubles the distance covered in each iteration;
    nodes that have reached their root drop out.
    """
    pointers = edges.selectExpr("node", "parent root", "1 hops", "false arrived")
    resolved = pointers.filter("arrived")
    while not (unresolved := pointers.filter("NOT arrived")).isEmpty():
        ancestors = resolved.unionByName(unresolved).toDF(
            "root", "next", "more", "next_arrived"
        )
        pointers = materialize(
            skew_join(unresolved, ancestors, ["root"], "left").selectExpr(
                "node",
                "coalesce(next, root) root",
                "hops + coalesce(more, 0) hops",
                "coalesce(next_arrived, true) arrived",
            )
        )
        resolved = resolved.unionByName(pointers.filter("arrived"))
    return resolved.drop("arrived")
