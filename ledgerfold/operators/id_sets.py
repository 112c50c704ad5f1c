"""Exact sets of 64-bit ids, stored as bitmaps with 64 consecutive ids per row.

Entry ids are nearly consecutive, so a bitmap deduplicates them and compresses them up to 64x before the shuffle. Sparse
ids take one row each, which is no worse than ``distinct``. Bit ``b`` of ``_bits`` represents the id ``64 * _word + b``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
)

from ledgerfold.operators.joins import lookup


def word_index(id_col: str) -> Column:
    """Return the index of the bitmap word that contains an id."""
    return shiftright(id_col, 6).alias("_word")


def bit_mask(id_col: str) -> Column:
    """Return the mask for an id's bit within its bitmap word."""
    return expr(f"shiftleft(1L, int({id_col} & 63))")


def build_id_bitmap(
    df: DataFrame, id_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a bitmap of the ids in ``id_col``, or one bitmap per group if ``group_cols`` is given."""
    return df.groupBy(*group_cols, word_index(id_col)).agg(
        bit_or(bit_mask(id_col)).alias("_bits")
    )


def find_candidate_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """Return a bitmap of all duplicated ids, possibly with a few false positives.

    Ids with an even row count cancel out under XOR. If one extra row for each of them accounts for a word's total row
    count, they are its only duplicates. Otherwise, every id present in the word is kept as a candidate.
    """
    word_stats = df.groupBy(word_index(id_col)).agg(
        bit_or(bit_mask(id_col)).alias("seen"),
        bit_xor(bit_mask(id_col)).alias("odd"),
        count("*").alias("rows"),
    )
    candidate_bits = (
        "IF(rows = bit_count(seen) + bit_count(seen ^ odd), seen ^ odd, seen) AS _bits"
    )
    return word_stats.filter("rows > bit_count(seen)").selectExpr(
        "_word", candidate_bits
    )


def members(df: DataFrame, id_col: str, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose ``id_col`` is in ``bitmap``."""
    return _with_membership(df, id_col, bitmap).filter("_member").drop("_member")


def exclude_ids(df: DataFrame, id_col: str, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose ``id_col`` is null or not in ``bitmap``."""
    return _with_membership(df, id_col, bitmap).filter("NOT _member").drop("_member")


def bitmap_to_ranges(bitmap: DataFrame) -> DataFrame:
    """Decode each bitmap word into inclusive ranges of consecutive ids, as ``first_id`` and ``last_id``."""

    def bit_positions(bits: str) -> str:
        return f"filter(sequence(0, 63), b -> bit_get({bits}, b) = 1)"

    starts = bit_positions("_bits & ~shiftleft(_bits, 1)")
    ends = bit_positions("_bits & ~shiftrightunsigned(_bits, 1)")
    bounds = (
        f"IF(_bits = -1, arrays_zip(array(0), array(63)), arrays_zip({starts}, {ends}))"
    )
    ranges = bitmap.selectExpr("_word", f"inline({bounds}) AS (_low, _high)")
    return ranges.selectExpr(
        "_word * 64 + _low AS first_id", "_word * 64 + _high AS last_id"
    )


def _with_membership(df: DataFrame, id_col: str, bitmap: DataFrame) -> DataFrame:
    is_member = coalesce(col("_bits").bitwiseAND(bit_mask(id_col)), lit(0)) != 0
    return lookup(df.select("*", word_index(id_col)), bitmap, ["_word"]).select(
        *df.columns, is_member.alias("_member")
    )
