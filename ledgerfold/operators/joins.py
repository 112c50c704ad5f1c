"""Null-safe joins on grouping keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``rows`` on the shared ``keys`` using null-safe equality, matching ``groupBy`` semantics.

    Use this whenever ``table`` is an aggregate. A plain equi-join would reuse the aggregate's partitioning, and Spark's
    skew join optimization applies only when both sides come directly from a shuffle. Null-safe keys hash differently,
    so a table too large to broadcast is reshuffled, and hot keys in ``rows`` are spread across many tasks.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def combine_totals(totals: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine several DataFrames of totals on ``keys`` in a single shuffle, filling missing totals with 0."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), totals
    )
    measures = [column for column in unioned.columns if column not in keys]
    return unioned.groupBy(*keys).agg(
        *(coalesce(F.sum(measure), lit(0)).alias(measure) for measure in measures)
    )
