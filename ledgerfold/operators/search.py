"""Binary search in a sorted array column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def with_count_below(
    df: DataFrame,
    output_col: str,
    array: str,
    value: str,
    max_length: int,
    *,
    or_equal: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the number of elements in ``array`` less than ``value``, or 0 for a null array.

    Arrays must have at most ``max_length`` elements. Each search step is a separate projection, which supports codegen
    and reads the array in place; a higher-order function would copy and scan it for every row.
    """
    comparison = "<=" if or_equal else "<"
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_length.bit_length())):
        step = 2**power
        element = f"get({array}, {output_col} + {step - 1})"
        df = df.withColumn(
            output_col,
            expr(f"{output_col} + IF({element} {comparison} {value}, {step}, 0)"),
        )
    return df
