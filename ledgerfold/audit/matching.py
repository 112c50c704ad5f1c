"""Match entries by amount to find duplicate postings and offsetting pairs.

Both jobs sort equal amounts by date and compare adjacent rows or ranks, so their cost scales with the number of
entries rather than the number of candidate pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, struct

from ledgerfold.functions.money import round_amount
from ledgerfold.layers.silver import WITH_SILVER_SQL
from ledgerfold.operators.slices import Slices
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY

DUPLICATE_WINDOW_DAYS = 3

_OLDEST_FIRST = ("journal_date", "journal_entry_id")


def find_duplicate_postings(entries: DataFrame, within_days: int) -> DataFrame:
    """Return entries up to ``within_days`` after another id with the same cost centre, type, currency and amount."""
    match_keys = ("cost_centre_id", "posting_type_id", "currency_code", "amount")

    def with_previous_entry(df: DataFrame, slices: Slices) -> DataFrame:
        return slices.with_previous(
            _deduplicate_entries(df, slices.group), "previous", struct(*_OLDEST_FIRST)
        )

    candidates = _get_matchable_entries(entries)
    return (
        Slices.plan(candidates, match_keys, _OLDEST_FIRST)
        .apply(candidates, with_previous_entry, least_rows=2)
        .select(
            *match_keys,
            "journal_entry_id",
            "journal_date",
            col("previous.journal_entry_id").alias("previous_entry_id"),
            datediff("journal_date", "previous.journal_date").alias("days_apart"),
        )
        .filter(col("days_apart") <= within_days)
    )


def find_offsetting_pairs(entries: DataFrame) -> DataFrame:
    """Pair the nth positive and nth negative entry per cost centre, currency and absolute amount, oldest first."""
    match_keys = ("cost_centre_id", "currency_code", "abs_amount")
    sign_indicators = {
        "positives": expr("int(positive)"),
        "negatives": expr("int(NOT positive)"),
    }

    def pair_by_rank(df: DataFrame, slices: Slices) -> DataFrame:
        ranked = slices.running_sums(
            _deduplicate_entries(df, [*slices.group, "positive"]), sign_indicators
        )
        return ranked.groupBy(
            *slices.group, expr("IF(positive, positives, negatives)").alias("place")
        ).agg(
            expr("max(journal_entry_id) FILTER (WHERE positive) AS positive_entry_id"),
            expr(
                "max(journal_entry_id) FILTER (WHERE NOT positive) AS negative_entry_id"
            ),
            datediff(
                expr("max(journal_date) FILTER (WHERE NOT positive)"),
                expr("max(journal_date) FILTER (WHERE positive)"),
            ).alias("days_between"),
        )

    candidates = _get_matchable_entries(entries).withColumns(
        {"abs_amount": F.abs("amount"), "positive": col("amount") > 0}
    )
    pairs = Slices.plan(candidates, match_keys, _OLDEST_FIRST).apply(
        candidates, pair_by_rank, least_rows=2
    )
    return pairs.filter("days_between IS NOT NULL").drop("place")


def suspected_double_postings(
    spark: SparkSession, source: str, within_days: int = DUPLICATE_WINDOW_DAYS
) -> DataFrame:
    """Find entries that appear to duplicate an earlier entry under a different id."""
    return find_duplicate_postings(
        read_extract(spark, source, JOURNAL_ENTRY), within_days
    )


def offsetting_entry_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Match entries to their reversals by pairing equal and opposite amounts one-to-one."""
    return find_offsetting_pairs(read_extract(spark, source, JOURNAL_ENTRY))


def _get_matchable_entries(entries: DataFrame) -> DataFrame:
    non_null_entries = entries.filter(
        "cost_centre_id IS NOT NULL AND amount IS NOT NULL"
    )
    return non_null_entries.withColumn("amount", round_amount("amount")).filter(
        "amount != 0"
    )


def _deduplicate_entries(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_keys, "journal_entry_id").agg(
        F.min("journal_date").alias("journal_date")
    )


# DuckDB reference queries for cross-checking results.
DUPLICATE_POSTINGS_SQL = f"""{WITH_SILVER_SQL}
SELECT cost_centre_id, posting_type_id, currency_code, exact::DOUBLE AS amount, journal_entry_id, day AS journal_date,
       lag(journal_entry_id) OVER alike AS previous_entry_id, (day - lag(day) OVER alike)::INT AS days_apart
FROM (
    SELECT cost_centre_id, posting_type_id, currency_code, exact, journal_entry_id, min(journal_date) AS day
    FROM complete WHERE cost_centre_id IS NOT NULL AND exact <> 0 GROUP BY ALL
)
WINDOW alike AS (PARTITION BY cost_centre_id, posting_type_id, currency_code, exact ORDER BY day, journal_entry_id)
QUALIFY days_apart <= {DUPLICATE_WINDOW_DAYS}
"""

OFFSETTING_PAIRS_SQL = f"""{WITH_SILVER_SQL}, placed AS (
    SELECT cost_centre_id, currency_code, exact, journal_entry_id, min(journal_date) AS day,
           row_number() OVER (PARTITION BY cost_centre_id, currency_code, exact ORDER BY day, journal_entry_id) AS place
    FROM complete WHERE cost_centre_id IS NOT NULL
    GROUP BY cost_centre_id, currency_code, exact, journal_entry_id
)
SELECT p.cost_centre_id, p.currency_code, p.exact::DOUBLE AS abs_amount, p.journal_entry_id AS positive_entry_id,
       n.journal_entry_id AS negative_entry_id, (n.day - p.day)::INT AS days_between
FROM placed p
JOIN placed n ON p.cost_centre_id = n.cost_centre_id AND p.currency_code IS NOT DISTINCT FROM n.currency_code
             AND p.exact = -n.exact AND p.place = n.place
WHERE p.exact > 0
"""
