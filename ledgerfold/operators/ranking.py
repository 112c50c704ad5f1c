"""Top-N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Column, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group by descending ``order_by``, including ties, with the rank in ``rank_col``.

    Spark also applies the rank limit before the shuffle, so each task emits only its local top rows and a large group
    never lands on a single task in full. Adding another window function alongside the rank would disable this.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(order_by.desc()))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
