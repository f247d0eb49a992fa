"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.keyed import join_lookup
from courtledger.storage.scratch import ScratchDir

# The first iteration moves the lowest hash to the centre of a star graph, so a second one with the
# same seed contracts the whole star. A new seed would only halve it.
ITERATIONS_PER_SEED = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``edges (a, b)`` with its component's representative.

    Returns ``(node, component)`` for every node that has an edge. Each iteration merges every node
    into the neighbour with the lowest hash, which shrinks any graph by a constant factor. A chain
    takes a logarithmic number of iterations, and partial aggregation handles high-degree nodes.
    """
    scratch = ScratchDir(edges.sparkSession)
    edges = scratch.pin(_distinct_edges(edges))
    contractions = []
    for iteration in itertools.count():
        representatives = scratch.pin(
            _select_representatives(edges, seed=iteration // ITERATIONS_PER_SEED)
        )
        contractions.append(representatives)
        edges = scratch.pin(_contract_edges(edges, representatives))
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for representatives in reversed(contractions):
        roots = labels.selectExpr("node AS leader", "leader AS root")
        labels = join_lookup(representatives, roots, ["leader"]).selectExpr(
            "node", "coalesce(root, leader) AS leader"
        )
    return (scratch.pin(labels) if contractions else labels).withColumnRenamed(
        "leader", "component"
    )


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``; an isolated node is its own component."""
    joined_df = join_lookup(
        df, components.withColumnRenamed("node", node_col), [node_col]
    )
    return joined_df.withColumn("component", F.coalesce("component", node_col))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        f"struct(xxhash64({seed}, {col}) AS draw, {col} AS node)" for col in "ab"
    ]
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({', '.join(endpoints)}) AS best"
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for col in "ab":
        edges = join_lookup(
            edges, representatives.withColumnRenamed("node", col), [col]
        )
        edges = edges.drop(col).withColumnRenamed("leader", col)
    return _distinct_edges(edges.filter("a != b"))
