"""Connected components by iterative graph contraction.

Each pass merges every node into the node within two hops that ranks first in a pseudorandom order.
A constant fraction of nodes is eliminated regardless of graph shape, so the number of passes is
logarithmic, and finished components drop out. See Bögeholz, Brand and Todor, "In-database
connected component analysis" (ICDE 2020). Using two hops instead of the paper's one collapses a
hub and all its neighbours in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.operators.joins import null_safe_join
from boardwatch.sources.workspace import save, save_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges `a`-`b` with its connected `component`.

    The label is one of the component's nodes. Nodes with only self-loops are excluded.
    """
    edges, edge_count = save_and_count(_symmetrize_edges(edges))
    mappings = []
    while edge_count:
        mapping, edges, edge_count = _contract_graph(edges, seed=len(mappings))
        mappings.append(mapping)
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for previous in reversed(mappings):
        labels = previous.join(
            labels.toDF("component", "later"), "component", "left"
        ).selectExpr("node", "coalesce(later, component) AS component")
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, int]:
    """Run one pass and return the node-to-component mapping, remaining edges and edge count.

    Both sides of every join are plain shuffles, so adaptive execution can split a hub's partition.
    """
    a, b = (
        f"named_struct('place', xxhash64({seed}, {end}), 'node', {end})" for end in "ab"
    )
    one_hop_min = (
        edges.groupBy("a").agg(F.expr(f"min(least({a}, {b}))")).toDF("b", "nearby")
    )
    two_hop_groups = null_safe_join(edges, one_hop_min, ["b"]).groupBy("a")
    mapping = save(
        two_hop_groups.agg(F.expr("min(nearby).node")).toDF("node", "component")
    )
    relabeled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return mapping, *save_and_count(
        _symmetrize_edges(relabeled.selectExpr("new_a AS a", "new_b AS b"))
    )
