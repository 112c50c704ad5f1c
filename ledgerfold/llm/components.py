"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from ledgerfold.operators.forest import find_roots
from ledgerfold.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, given ``(node, other)`` edges.

    The root is the smallest node in a component. Each iteration links nodes to their smallest neighbour and contracts
    the resulting trees. Every two iterations at least halve the number of nodes that still have edges. Each iteration
    is materialized, so losing an executor only recomputes the current one.
    """
    edges_df = materialize(_canonicalize_edges(edges_df))
    roots_df = edges_df.select("node", col("other").alias("root")).limit(0)
    while not edges_df.isEmpty():
        new_roots_df = find_roots(
            edges_df.groupBy("node").agg(F.min("other").alias("parent"))
        ).select("node", "root")
        roots_df = relabel(roots_df, "root", new_roots_df).unionByName(new_roots_df)
        edges_df = materialize(
            _canonicalize_edges(
                relabel(relabel(edges_df, "node", new_roots_df), "other", new_roots_df)
            )
        )
    return roots_df


def relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root from ``roots_df``, leaving unmatched nodes unchanged."""
    joined_df = df.join(
        roots_df.select(col("node").alias(column), col("root").alias("_root")),
        column,
        "left",
    )
    return joined_df.withColumn(column, coalesce("_root", column)).select(*df.columns)


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_edges_df = edges_df.filter("node != other")
    return non_loop_edges_df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).distinct()
