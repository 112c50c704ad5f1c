"""Housekeeping reports for cost centre owners: incomplete entries and dormant cost centres."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, lit

from ledgerfold.functions.periods import YEAR_END
from ledgerfold.layers.silver import cleanse, filter_complete_entries
from ledgerfold.operators.id_sets import build_id_bitmap, exclude_ids
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import COST_CENTRE, JOURNAL_ENTRY

IDLE_DAYS = 90


def summarise_backlog(entries: DataFrame, as_of: date) -> DataFrame:
    """Count the entry ids whose amount is null in every row, per cost centre and in three ageing buckets."""
    complete_ids = build_id_bitmap(filter_complete_entries(entries), "journal_entry_id")
    age_days = datediff(lit(as_of), "opened")
    return (
        exclude_ids(entries.filter("amount IS NULL"), "journal_entry_id", complete_ids)
        .groupBy("cost_centre_id", "journal_entry_id")
        .agg(F.min("journal_date").alias("opened"))
        .groupBy("cost_centre_id")
        .agg(
            count("*").alias("open_entries"),
            count_if(age_days <= 30).alias("upto_30_days"),
            count_if(age_days.between(31, 90)).alias("upto_90_days"),
            count_if(age_days > 90).alias("over_90_days"),
            F.min("opened").alias("oldest_date"),
        )
    )


def find_dormant_centres(
    cost_centres: DataFrame, entries: DataFrame, as_of: date, idle_days: int
) -> DataFrame:
    """Return active cost centres whose last complete entry up to ``as_of`` is at least ``idle_days`` old or absent."""
    activity = (
        filter_complete_entries(entries)
        .filter(col("journal_date") <= as_of)
        .groupBy("cost_centre_id")
        .agg(
            count("*").alias("entry_count"),
            F.max("journal_date").alias("last_entry_date"),
        )
    )
    return (
        cleanse(COST_CENTRE, cost_centres)
        .groupBy("cost_centre_id")
        .agg(F.min("cost_centre_code").alias("cost_centre_code"))
        .join(activity, "cost_centre_id", "left")
        .fillna({"entry_count": 0})
        .withColumn("idle_days", datediff(lit(as_of), "last_entry_date"))
        .filter(isnull("idle_days") | (col("idle_days") >= idle_days))
    )


def incomplete_entry_backlog(
    spark: SparkSession, source: str, as_of: date = YEAR_END
) -> DataFrame:
    """Report the age of entries excluded from silver for a null amount, by the cost centre responsible for them."""
    return summarise_backlog(read_extract(spark, source, JOURNAL_ENTRY), as_of)


def dormant_cost_centres(
    spark: SparkSession, source: str, as_of: date = YEAR_END, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """List the active cost centres without recent entries, as candidates for closing."""
    cost_centres, entries = (
        read_extract(spark, source, extract) for extract in (COST_CENTRE, JOURNAL_ENTRY)
    )
    return find_dormant_centres(cost_centres, entries, as_of, idle_days)


# DuckDB reference queries for cross-checking results.
BACKLOG_SQL = f"""
SELECT cost_centre_id, count(*) AS open_entries, count(*) FILTER (age <= 30) AS upto_30_days,
       count(*) FILTER (age > 30 AND age <= 90) AS upto_90_days, count(*) FILTER (age > 90) AS over_90_days,
       min(opened) AS oldest_date
FROM (
    SELECT cost_centre_id, min(journal_date) AS opened, DATE '{YEAR_END}' - opened AS age
    FROM (FROM journal_entry QUALIFY count(amount) OVER (PARTITION BY journal_entry_id) = 0)
    GROUP BY cost_centre_id, journal_entry_id
)
GROUP BY ALL
"""

DORMANT_SQL = f"""
SELECT cost_centre_id, cost_centre_code, count(amount) AS entry_count, max(journal_date) AS last_entry_date,
       (DATE '{YEAR_END}' - last_entry_date)::INT AS idle_days
FROM (SELECT cost_centre_id, min(cost_centre_code) AS cost_centre_code FROM cost_centre WHERE is_active GROUP BY 1)
LEFT JOIN (FROM journal_entry WHERE amount IS NOT NULL AND journal_date <= '{YEAR_END}') USING (cost_centre_id)
GROUP BY 1, 2
HAVING entry_count = 0 OR idle_days >= {IDLE_DAYS}
"""
