"""Benford's law first-digit test for amounts.

In naturally occurring amounts, the first digit is d with probability log10(1 + 1/d) (Benford, 1938). Fabricated
amounts, and amounts kept just under an approval limit, show up as a heavily overrepresented digit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, map_from_arrays

from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY

BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}

# Minimum sample size at which even the rarest digit has an expected count of five, as the z-score requires.
MIN_AMOUNT_COUNT = 110


def compute_first_digit_stats(entries: DataFrame, least_amounts: int) -> DataFrame:
    """Return the observed count, expected count and z-score of all nine first digits per posting type and currency.

    Absolute amounts below 1 are ignored, as are groups with fewer than ``least_amounts`` remaining amounts.
    """
    group_keys = ("posting_type_id", "currency_code")
    digit_counts = (
        entries.filter("abs(amount) >= 1")
        .groupBy(
            *group_keys,
            expr("int(left(string(bigint(abs(amount))), 1))").alias("digit"),
        )
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("amounts"),
            expr("map_from_entries(collect_list((digit, count))) AS counts"),
        )
        .filter(col("amounts") >= least_amounts)
    )
    probabilities = map_from_arrays(
        lit(list(BENFORD_PROBABILITIES)), lit(list(BENFORD_PROBABILITIES.values()))
    )
    return (
        digit_counts.select("*", explode(probabilities).alias("first_digit", "share"))
        .selectExpr(
            "*",
            "ifnull(counts[first_digit], 0) AS entry_count",
            "amounts * share AS expected_count",
        )
        .withColumn(
            "z_score",
            expr("(entry_count - expected_count) / sqrt(expected_count * (1 - share))"),
        )
        .select(*group_keys, "first_digit", "entry_count", "expected_count", "z_score")
    )


def first_digit_deviations(
    spark: SparkSession, source: str, least_amounts: int = MIN_AMOUNT_COUNT
) -> DataFrame:
    """Compare the first-digit distribution of amounts with Benford's law, per posting type and currency."""
    return compute_first_digit_stats(
        read_extract(spark, source, JOURNAL_ENTRY), least_amounts
    )


# DuckDB reference query for cross-checking results.
FIRST_DIGITS_SQL = f"""
SELECT posting_type_id, currency_code, first_digit,
       count(*) FILTER (starts_with(abs(amount)::VARCHAR, first_digit::VARCHAR)) AS entry_count,
       count(*) * log10(1 + 1 / first_digit) AS expected_count,
       (entry_count - expected_count) / sqrt(expected_count * (1 - log10(1 + 1 / first_digit))) AS z_score
FROM (SELECT *, unnest(range(1, 10))::INT AS first_digit FROM journal_entry WHERE abs(amount) >= 1)
GROUP BY posting_type_id, currency_code, first_digit
HAVING count(*) >= {MIN_AMOUNT_COUNT}
"""
