"""Compute the root and depth of each node in a forest of child-parent edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerfold.operators.id_sets import build_id_bitmap, members, exclude_ids
from ledgerfold.workspace import materialize

# Each pass multiplies the distance to a node's known ancestor by this value plus one.
_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` edges to ``(node, parent, root, depth)``.

    Each node must have at most one edge, and the graph must be acyclic. Most nodes are direct children of a root and
    skip the iteration. The rest use pointer jumping, so the number of passes is logarithmic in the depth. Join inputs
    are materialized so that Spark can split the skewed partitions caused by widely shared ancestors.
    """
    edges = materialize(edges.select("node", "parent")).selectExpr(
        "*", "parent AS root", "1 AS depth"
    )
    child_ids = build_id_bitmap(edges, "node")
    root_children = exclude_ids(edges, "parent", child_ids)
    deep_nodes = materialize(members(edges, "parent", child_ids))

    changed = True
    while changed:
        pointers = deep_nodes
        for _ in range(_JUMPS_PER_PASS):
            deep_nodes = _jump_pointers(deep_nodes, pointers)
        deep_nodes = materialize(deep_nodes)
        changed = not deep_nodes.filter("moved").isEmpty()
    return materialize(
        root_children.unionByName(_jump_pointers(deep_nodes, edges).drop("moved"))
    )


def _jump_pointers(nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    ancestors = pointers.selectExpr(
        "node AS root", "root AS higher", "depth AS further"
    )
    return nodes.join(ancestors, "root", "left").selectExpr(
        "node",
        "parent",
        "coalesce(higher, root) AS root",
        "depth + coalesce(further, 0) AS depth",
        "higher IS NOT NULL AS moved",
    )
