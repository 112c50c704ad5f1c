"""Outlier detection and monetary unit sampling on journal entry amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, floor, log2

from ledgerfold.functions.money import to_decimal, exact_sum, round_amount
from ledgerfold.layers.silver import WITH_SILVER_SQL, filter_complete_entries
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.selection import select_keys_at_points
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY
from ledgerfold.workspace import materialize

OUTLIER_FACTOR = 20
MIN_GROUP_ROWS = 10
SAMPLE_POINTS = 100


def find_outliers(entries: DataFrame, factor: int, least_rows: int) -> DataFrame:
    """Return rows whose absolute amount exceeds ``factor`` times the exact median for their posting type and currency.

    Zero amounts are ignored, as are groups with fewer than ``least_rows`` rows, whose median is unreliable.
    """
    group_keys = ["posting_type_id", "currency_code"]
    nonzero_entries = (
        filter_complete_entries(entries)
        .withColumn("size", round_amount("abs(amount)"))
        .filter("size > 0")
    )
    # Amounts are evenly distributed only on a log scale. At this resolution, fewer than 2^15 doubles share a position.
    position = floor(log2("size") * 2**38)
    medians = materialize(
        select_keys_at_points(
            nonzero_entries.select(*group_keys, "size"),
            group_keys,
            "size",
            count("*"),
            points=1,
            position=position,
        )
        .filter(col("group_length") >= least_rows)
        .select(*group_keys, col("size").alias("median_size"))
    )
    # Prefilter in double precision, with a safety margin, so most rows skip the exact decimal comparison.
    is_outlier = expr(f"size > median_size * {factor} * 0.99") & (
        to_decimal("size") > to_decimal("median_size") * factor
    )
    return (
        lookup(nonzero_entries, medians, group_keys, "inner")
        .filter(is_outlier)
        .withColumn("size_ratio", expr("size / median_size"))
        .select(
            "journal_entry_id",
            "journal_date",
            *group_keys,
            "amount",
            "median_size",
            "size_ratio",
        )
    )


def sample_monetary_units(entries: DataFrame, points: int) -> DataFrame:
    """Sample entry ids at evenly spaced ``points`` in each currency's cumulative gross amount, ordered by id."""
    amounts = filter_complete_entries(entries).select(
        "currency_code", "journal_entry_id", "amount"
    )
    return select_keys_at_points(
        amounts, ["currency_code"], "journal_entry_id", exact_sum("abs(amount)"), points
    ).selectExpr(
        "currency_code",
        "journal_entry_id",
        "double(length) AS gross_amount",
        "first_point",
        "point_count AS hit_count",
    )


def amount_outliers(
    spark: SparkSession,
    source: str,
    factor: int = OUTLIER_FACTOR,
    least_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Flag unusually large amounts for their posting type and currency, e.g. from a misplaced decimal point."""
    return find_outliers(read_extract(spark, source, JOURNAL_ENTRY), factor, least_rows)


def monetary_unit_sample(
    spark: SparkSession, source: str, points: int = SAMPLE_POINTS
) -> DataFrame:
    """Draw a deterministic audit sample per currency, weighted by absolute amount."""
    return sample_monetary_units(read_extract(spark, source, JOURNAL_ENTRY), points)


# DuckDB reference queries for cross-checking results.
OUTLIERS_SQL = f"""{WITH_SILVER_SQL}
SELECT journal_entry_id, journal_date, posting_type_id, currency_code, amount, middle::DOUBLE AS median_size,
       abs(exact)::DOUBLE / middle::DOUBLE AS size_ratio
FROM (
    SELECT *, quantile_disc(abs(exact), 0.5) OVER peers AS middle, count(*) OVER peers AS peer_rows
    FROM complete WHERE exact <> 0
    WINDOW peers AS (PARTITION BY posting_type_id, currency_code)
)
WHERE peer_rows >= {MIN_GROUP_ROWS} AND abs(exact) > {OUTLIER_FACTOR} * middle
"""

MONETARY_UNIT_SAMPLE_SQL = f"""{WITH_SILVER_SQL}, laid_out AS (
    SELECT currency_code, journal_entry_id, sum(abs(exact)) AS gross,
           sum(gross) OVER (PARTITION BY currency_code ORDER BY journal_entry_id) AS reach,
           sum(gross) OVER (PARTITION BY currency_code) AS whole
    FROM complete GROUP BY currency_code, journal_entry_id
), hit AS (
    SELECT *, [k FOR k IN generate_series(1, {SAMPLE_POINTS})
               IF (reach - gross) * {2 * SAMPLE_POINTS} < whole * (2 * k - 1)
                  AND whole * (2 * k - 1) <= reach * {2 * SAMPLE_POINTS}] AS points
    FROM laid_out
)
SELECT currency_code, journal_entry_id, gross::DOUBLE AS gross_amount, points[1]::INT AS first_point,
       len(points)::INT AS hit_count
FROM hit WHERE len(points) > 0
"""
