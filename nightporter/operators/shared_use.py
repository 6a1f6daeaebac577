"""Analyse the bipartite login-client graph to estimate the blast radius of a compromise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, when

from nightporter.operators.graphs import (
    symmetrize_edges,
    connected_components,
    propagate_scores,
)
from nightporter.operators.joins import skew_join
from nightporter.sources.scratch import materialize


def _encode_node(kind: str) -> Column:
    """Build a node ID, prefixed by kind so a login and a client with the same name don't collide."""
    return concat(lit(f"{kind}:"), kind)


def _decode_nodes(nodes: DataFrame) -> DataFrame:
    kind = "substring_index(node, ':', 1)"
    name = "substr(node, instr(node, ':') + 1)"
    return nodes.selectExpr(f"{kind} node_kind", f"{name} node_name", "*").drop("node")


def _build_edges(logins: DataFrame) -> DataFrame:
    pairs = logins.select("login", "client").distinct()
    return pairs.select(
        _encode_node("login").alias("node"), _encode_node("client").alias("neighbour")
    )


def find_login_client_components(logins: DataFrame) -> DataFrame:
    """Return each login and client with its connected component's name (minimum login) and size."""
    nodes = materialize(_decode_nodes(connected_components(_build_edges(logins))))
    is_login = col("node_kind") == "login"
    component_stats = nodes.groupBy("label").agg(
        F.min(when(is_login, col("node_name"))).alias("component"),
        count_if(is_login).alias("component_logins"),
        count_if(~is_login).alias("component_clients"),
    )
    return skew_join(nodes, component_stats, ["label"]).drop("label")


def threat_proximity(
    logins: DataFrame, reviews: DataFrame, damping: float = 0.85, steps: int = 10
) -> DataFrame:
    """Score each login and client by its proximity to clients with confirmed threats."""
    edges = materialize(_build_edges(logins))
    threat_nodes = (
        reviews.filter("is_threat = 1")
        .select(_encode_node("client").alias("node"))
        .distinct()
    )
    base_scores = (
        symmetrize_edges(edges)
        .select("node")
        .distinct()
        .join(threat_nodes.withColumn("base", lit(1.0)), "node", "left")
        .fillna({"base": 0.0})
    )
    scores = propagate_scores(edges, base_scores, damping, steps)
    return _decode_nodes(scores.selectExpr("node", "base > 0 is_confirmed", "score"))
