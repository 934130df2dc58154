"""Resolve chains of links, such as redirects, ownership or pagination, to their final target.

Every node has at most one outgoing link, so a path either terminates or enters a cycle. Paths grow
by pointer jumping: each is extended by the known path from its current endpoint. A chain of n
links takes about log4(n) passes, and there is no limit on its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.operators.joins import null_safe_join
from boardwatch.sources.workspace import save_and_count

_JUMPS_PER_PASS = 3


def follow_chains(links: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Follow `target` from every `node` in `links`, within each group defined by `group_keys`.

    Returns one row per node. `loop` is the smallest node of the cycle that the path enters, or null
    if it terminates. A terminating path follows `hops` links to `reached`, which is a value with no
    outgoing link, or null after a null target. For a cyclic path, `reached` is a node on the cycle.
    """
    is_unresolved = F.expr("NOT ended AND loop IS NULL")
    paths = links.selectExpr(
        *group_keys,
        "node",
        "target AS reached",
        "1L AS hops",
        "target IS NULL AS ended",
        "node AS smallest",
        "IF(node = target, node, NULL) AS loop",
    )
    paths, n_unresolved = save_and_count(paths, is_unresolved)
    while n_unresolved:
        # Both sides of each join are plain shuffles, so adaptive query execution can split the
        # skewed partition of a node where many paths converge.
        active = paths.where("NOT ended")
        for _ in range(_JUMPS_PER_PASS):
            active = _jump_pointers(active, paths, group_keys)
        paths, n_unresolved = save_and_count(
            active.union(paths.where("ended")), is_unresolved
        )
    return paths.drop("ended", "smallest")


def count_visited(
    links: DataFrame, paths: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add `visited`, the number of distinct linked nodes on each path from `follow_chains`."""
    cyclic = paths.where("loop IS NOT NULL")
    # All cyclic paths have the same hop count, so their endpoints cover every cycle node.
    cycle_nodes = cyclic.selectExpr(*group_keys, "reached AS node", "loop").distinct()
    lengths = cycle_nodes.groupBy(*group_keys, "loop").agg(
        F.count("*").alias("loop_length")
    )
    node_keys = [*group_keys, "node"]
    tail_links = links.join(cyclic, node_keys, "left_semi").join(
        cycle_nodes, node_keys, "left_anti"
    )
    tails = follow_chains(tail_links, group_keys).selectExpr(
        *node_keys, "hops AS approach"
    )
    joined = null_safe_join(cyclic, lengths, [*group_keys, "loop"]).join(
        tails, node_keys, "left"
    )
    return (
        paths.where("loop IS NULL")
        .selectExpr("*", "hops AS visited")
        .union(joined.selectExpr(*paths.columns, "loop_length + coalesce(approach, 0)"))
    )


def _jump_pointers(
    paths: DataFrame, known_paths: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Extend each path by the known path from its current endpoint.

    If both parts have the same smallest node, that node was visited twice. The path has therefore
    traversed a full cycle, and that node is the cycle's minimum.
    """
    # Key terminated paths by their own node to avoid skew on a common endpoint.
    conditions = ["IF(a.ended, a.node, a.reached) = b.node", "NOT a.ended"]
    conditions += [f"a.`{name}` = b.`{name}`" for name in group_keys]
    joined = paths.alias("a").join(
        known_paths.alias("b"), F.expr(" AND ".join(conditions)), "left"
    )
    return joined.selectExpr(
        *(f"a.`{name}`" for name in group_keys),
        "a.node",
        "IF(b.node IS NULL, a.reached, b.reached) AS reached",
        "a.hops + coalesce(b.hops, 0) AS hops",
        "coalesce(b.ended, true) AS ended",
        "least(a.smallest, b.smallest) AS smallest",
        "coalesce(a.loop, b.loop, IF(a.smallest = b.smallest, a.smallest, NULL)) AS loop",
    )
