"""Test chain traversal and connected components against naive reference implementations."""

from random import Random

import pytest

from boardwatch.operators.chains import count_visited, follow_chains
from boardwatch.operators.components import connected_components
from tests.support import assert_rows_equal, frame, rows_of


def walk(edges: dict, node: int) -> tuple:
    visited = {}
    while node in edges and node not in visited:
        visited[node] = len(visited)
        node = edges[node]
    if node in visited:
        return min(list(visited)[visited[node] :]), None, len(visited)
    return None, node, len(visited)


def test_follow_chains_matches_sequential_traversal(spark):
    rng = Random(3)
    graphs = [
        {n: n + 1 for n in range(300)},
        {n: (n + 1) % 70 for n in range(70)},
        {n: n + 1 if n < 99 else 80 for n in range(100)},
        {n: n // 2 for n in range(200)},
        {0: None, 1: 0},
        *({n: rng.choice([*range(31), None]) for n in range(30)} for _ in range(40)),
    ]
    rows = [
        (graph_id, *edge)
        for graph_id, graph in enumerate(graphs)
        for edge in graph.items()
    ]
    edges = frame(spark, "graph INT, node INT, target INT", rows)
    traversals = count_visited(edges, follow_chains(edges, ["graph"]), ["graph"])
    assert_rows_equal(
        traversals.selectExpr(
            "graph", "node", "loop", "IF(loop IS NULL, reached, NULL)", "visited"
        ),
        [(graph_id, node, *walk(graphs[graph_id], node)) for graph_id, node, _ in rows],
    )


def naive_connected_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


@pytest.mark.parametrize(
    "edges",
    [
        [(n, n + 1) for n in range(300)] + [(-1, n) for n in range(1000, 1500)],
        [tuple(Random(n).choices(range(400), k=2)) for n in range(250)],
        [(1, 1), (2, 3), (3, 2), (2, 3)],
        [],
    ],
    ids=["path and hub", "random", "self and repeated", "none"],
)
def test_connected_components(spark, edges):
    labels = rows_of(connected_components(frame(spark, "a INT, b INT", edges)))
    members = {
        label: frozenset(n for n, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert set(members.values()) == naive_connected_components(edges)
    assert all(label in nodes for label, nodes in members.items())
    assert len(labels) == len(dict(labels))
