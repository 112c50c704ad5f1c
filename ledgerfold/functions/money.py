"""Exact arithmetic on monetary amounts stored as doubles.

Amounts are rounded to four decimal places, half away from zero, and must be below 10^15 in absolute value. Totals are
exact, so they do not depend on partitioning, and offsetting entries sum to 0.

Casting a double to a decimal goes through a string and costs more than the rest of a typical aggregation. These
expressions only fall back to that cast for the rare amount that is very large or has more than four decimal places.
They take SQL strings so that persistent views can use them too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

TOTAL_TYPE = "DECIMAL(38, 4)"
UNSCALED_TYPE = "DECIMAL(38, 0)"


def _is_rounded_sql(amount: str) -> str:
    return f"abs({amount}) < 1e11 AND rint(({amount}) * 1e4) / 1e4 = ({amount})"


def round_amount(amount: str) -> Column:
    """Round the amount to four decimal places. The result stays a double, making it a cheap grouping and sort key."""
    return expr(f"IF({_is_rounded_sql(amount)}, {amount}, round({amount}, 4))")


def to_decimal(amount: str) -> Column:
    """Convert the amount to a decimal with a scale of 4."""
    fast_path_sql = (
        f"CAST(CAST(rint(({amount}) * 1e4) AS BIGINT) AS DECIMAL(23, 0)) * 0.0001"
    )
    return expr(
        f"IF({_is_rounded_sql(amount)}, {fast_path_sql}, CAST({amount} AS DECIMAL(28, 4)))"
    )


def to_unscaled(decimal_amount: Column) -> Column:
    """Convert a decimal amount to its unscaled integer value, so that Spark never rounds when multiplying it."""
    return (decimal_amount * 10000).cast(UNSCALED_TYPE)


def exact_sum_sql(amount: str, weight: str = "1") -> str:
    """Build SQL for the exact sum of an amount, with each row multiplied by an integer ``weight``.

    Each amount is split into three integers of at most 22 bits. These are summed in 64-bit accumulators, which hold
    2^41 rows of the maximum amount without overflow, and only the three sums per group are cast to decimal.
    """
    integer_part = f"CAST({amount} AS BIGINT)"
    unscaled_fraction = (
        f"IF({_is_rounded_sql(amount)}, CAST(rint((({amount}) - {integer_part}) * 1e4) AS BIGINT),"
        f" CAST((CAST({amount} AS DECIMAL(24, 4)) - {integer_part}) * 10000 AS BIGINT))"
    )
    parts_by_multiplier = {
        2**28: f"shiftright({integer_part}, 28)",
        2**7: f"shiftright({integer_part}, 7) & {2**21 - 1}",
        "0.0001": f"({integer_part} & {2**7 - 1}) * 10000 + {unscaled_fraction}",
    }
    partial_sums = (
        f"CAST(sum(({part}) * ({weight})) AS DECIMAL(19, 0)) * {multiplier}"
        for multiplier, part in parts_by_multiplier.items()
    )
    return f"CAST({' + '.join(partial_sums)} AS {TOTAL_TYPE})"


def exact_sum(amount: str, weight: str = "1") -> Column:
    """Return the exact decimal sum of an amount times an integer ``weight``, or null if there are no amounts."""
    return expr(exact_sum_sql(amount, weight))
