"""Partition pruning and data skipping filters that limit a large table scan to the data relevant to a small table."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    last_day,
    lit,
    shiftright,
    sort_array,
    to_date,
)

from ledgerfold.functions.periods import MONTH_COLUMN, month_start

MAX_ID_RANGES = 32
_CELLS = 1024


def partition_values(df: DataFrame, column: Column | str) -> list[str]:
    """Return the distinct values of a partition column, such as month, sorted ascending and cast to strings."""
    return df.agg(sort_array(collect_set(column)).cast("array<string>")).first()[0]


def filter_by_months(entries: DataFrame, months: Sequence[str]) -> DataFrame:
    """Return the entries dated in ``months``, given as month start dates in ascending order.

    Tables partitioned by month use partition pruning. Other tables get a date range filter pushed down to the file scan.
    """
    if not months:
        return entries.limit(0)
    if MONTH_COLUMN in entries.columns:
        return entries.filter(col(MONTH_COLUMN).isin(*months))
    in_date_range = col("journal_date").between(
        to_date(lit(months[0])), last_day(lit(months[-1]))
    )
    return entries.filter(in_date_range & month_start().isin(*months))


def build_id_range_filter(df: DataFrame, id_col: str) -> Column:
    """Build a predicate of at most ``MAX_ID_RANGES`` ranges that covers every id in ``df``, allowing false positives.

    Apply it to a table roughly sorted by id before joining to ``df`` to skip irrelevant row groups. Ids are grouped
    into bins, and the ranges are split at the largest gaps between bins. If that excludes most of the span, as with an
    outlier id, the process repeats with finer bins.
    """
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return lit(False)
    coverage = max_id - min_id
    while True:
        bin_bits = (coverage // _CELLS).bit_length()
        bins = (
            df.groupBy(shiftright(id_col, bin_bits))
            .agg(F.min(id_col), F.max(id_col))
            .collect()
        )
        ranges = _split_at_largest_gaps(sorted(row[1:] for row in bins))
        previous_coverage = coverage
        coverage = sum(last - first for first, last in ranges)
        if not bin_bits or coverage > previous_coverage // 8:
            return expr(
                " OR ".join(
                    f"{id_col} >= {first}L AND {id_col} <= {last}L"
                    for first, last in ranges
                )
            )


def _split_at_largest_gaps(bins: list[tuple[int, int]]) -> list[tuple[int, int]]:
    split_indices = nlargest(
        MAX_ID_RANGES - 1,
        range(1, len(bins)),
        key=lambda i: bins[i][0] - bins[i - 1][1],
    )
    return [
        (bins[start][0], bins[end - 1][1])
        for start, end in pairwise([0, *sorted(split_indices), len(bins)])
    ]
