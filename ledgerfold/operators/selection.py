"""Exact medians and systematic samples, computed without sorting large groups.

Keys are first aggregated into blocks in one pass, so only block totals are shuffled. The few blocks that contain a
sample point are then repeatedly subdivided until each is small enough to sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, shiftright

from ledgerfold.operators.joins import lookup
from ledgerfold.operators.slices import get_max_slice_rows
from ledgerfold.workspace import materialize

# More blocks leave fewer rows for the next pass, but make the shuffle and cumulative sum of block totals slower.
_MIN_BLOCKS = 128
_MAX_BLOCKS_PER_POINT = 512


def select_keys_at_points(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    weight: Column,
    points: int,
    position: Column | None = None,
) -> DataFrame:
    """Select the keys at evenly spaced points along each group's cumulative weight, in ascending key order.

    ``weight`` is an exact, additive aggregate that gives the length of a key's ``(start, end]`` interval. Point k is
    the midpoint of the kth of ``points`` equal intervals, so a single point is the lower median. Returns
    ``group_cols``, ``key``, ``length`` (the key's weight), ``group_length``, ``first_point`` and ``point_count``.

    Non-integer keys require ``position``: an integer expression that is non-decreasing in the key, with few collisions.
    """
    position = col(key) if position is None else position
    max_sort_rows = get_max_slice_rows(df.sparkSession)
    row_count, low, high = df.agg(count("*"), F.min(position), F.max(position)).first()
    block_bits = (high - low).bit_length() if row_count > max_sort_rows else 0
    n_blocks = max(
        min(math.isqrt(row_count * points) // 4, points * _MAX_BLOCKS_PER_POINT),
        _MIN_BLOCKS,
    )

    candidates = df.selectExpr("*", "0 AS start", "int(NULL) AS group_length")
    while block_bits:
        block_bits = max(block_bits - n_blocks.bit_length(), 0)
        with_blocks = candidates.withColumn("block", shiftright(position, block_bits))
        covering_blocks = materialize(
            _find_covering_segments(with_blocks, group_cols, "block", weight, points)
        )
        block_offsets = covering_blocks.select(
            *group_cols, "block", "start", "group_length"
        )
        candidates = lookup(
            with_blocks.drop("start", "group_length"),
            block_offsets,
            [*group_cols, "block"],
            "inner",
        )
        if covering_blocks.filter(col("rows") > max_sort_rows).isEmpty():
            break
        candidates = materialize(
            candidates.groupBy(*group_cols, "start", "group_length", key).agg(
                weight.alias("length")
            )
        )
        weight = F.sum("length")
    return _find_covering_segments(candidates, group_cols, key, weight, points).drop(
        "start", "rows"
    )


def _find_covering_segments(
    df: DataFrame,
    group_cols: Sequence[str],
    segment_col: str,
    weight: Column,
    points: int,
) -> DataFrame:
    """Return the ``segment_col`` values that contain a sample point. Input ``start`` is the enclosing block's offset."""

    def count_points_up_to(offset: str) -> str:
        return f"int(({2 * points} * ({offset}) + group_length) div nullif(2 * group_length, 0))"

    running_window = Window.partitionBy(*group_cols, "start").orderBy(segment_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_cols = {
        "start": col("start") + F.sum("length").over(running_window) - col("length"),
        "group_length": coalesce("group_length", F.sum("length").over(full_window)),
    }
    points_before = count_points_up_to("start")
    points_through = count_points_up_to("start + length")
    return (
        df.groupBy(*group_cols, "start", "group_length", segment_col)
        .agg(weight.alias("length"), count("*").alias("rows"))
        .withColumns(offset_cols)
        .selectExpr(
            "*",
            f"{points_before} + 1 AS first_point",
            f"{points_through} - {points_before} AS point_count",
        )
        .filter("point_count > 0")
    )
