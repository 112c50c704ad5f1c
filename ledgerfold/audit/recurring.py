"""Detect missed recurring postings, such as a forgotten rent or depreciation entry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, lag, last_day, lead

from ledgerfold.functions.money import exact_sum
from ledgerfold.functions.periods import MONTH_COLUMN, YEAR_END, month_start
from ledgerfold.layers.silver import WITH_SILVER_SQL, filter_complete_entries
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY

MIN_RECURRING_MONTHS = 6

_SERIES_KEYS = ("cost_centre_id", "posting_type_id", "currency_code")


def find_skipped_months(
    entries: DataFrame, as_of: date, regular_months: int
) -> DataFrame:
    """Return the months ending on or before ``as_of`` in which a cost centre missed a recurring posting type.

    A type is recurring if it was posted in the same currency in each of the previous ``regular_months`` months.
    ``usual_amount`` is the mean monthly total over those months, and ``resumed_month`` is the next month with a
    matching entry, if any.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy(MONTH_COLUMN)
    monthly_totals = (
        filter_complete_entries(entries)
        .filter("cost_centre_id IS NOT NULL AND posting_type_id IS NOT NULL")
        .filter(col("journal_date") <= as_of)
        .groupBy(*_SERIES_KEYS, month_start())
        .agg(exact_sum("amount").alias("total"))
    )
    gap_cols = {
        "missed_month": add_months(MONTH_COLUMN, 1),
        "resumed_month": lead(MONTH_COLUMN).over(series_window),
        "since": lag(MONTH_COLUMN, regular_months - 1).over(series_window),
        "total_since": F.sum("total").over(
            series_window.rowsBetween(1 - regular_months, 0)
        ),
    }
    return (
        monthly_totals.withColumns(gap_cols)
        .filter(add_months("since", regular_months) == col("missed_month"))
        .filter(
            expr("NOT resumed_month <=> missed_month")
            & (last_day("missed_month") <= as_of)
        )
        .withColumn("usual_amount", col("total_since").cast("double") / regular_months)
        .select(*_SERIES_KEYS, "missed_month", "usual_amount", "resumed_month")
    )


def missed_recurring_entries(
    spark: SparkSession,
    source: str,
    as_of: date = YEAR_END,
    regular_months: int = MIN_RECURRING_MONTHS,
) -> DataFrame:
    """List the months in which a cost centre missed a recurring monthly posting."""
    return find_skipped_months(
        read_extract(spark, source, JOURNAL_ENTRY), as_of, regular_months
    )


# DuckDB reference query for cross-checking results.
SKIPPED_MONTHS_SQL = f"""{WITH_SILVER_SQL}, monthly AS (
    SELECT ({", ".join(_SERIES_KEYS)}) AS series, {", ".join(_SERIES_KEYS)},
           date_trunc('month', journal_date)::DATE AS month_start, sum(exact) AS total
    FROM complete
    WHERE cost_centre_id IS NOT NULL AND posting_type_id IS NOT NULL AND journal_date <= '{YEAR_END}'
    GROUP BY ALL
), due AS (
    SELECT series, {", ".join(_SERIES_KEYS)}, (month_start + to_months(ahead::INT))::DATE AS missed_month,
           sum(total)::DOUBLE / count(*) AS usual_amount
    FROM (SELECT *, unnest(generate_series(1, {MIN_RECURRING_MONTHS})) AS ahead FROM monthly)
    GROUP BY ALL HAVING count(*) = {MIN_RECURRING_MONTHS}
)
FROM (
    SELECT * EXCLUDE (series),
           (SELECT min(month_start) FROM monthly
            WHERE series IS NOT DISTINCT FROM due.series AND month_start >= missed_month) AS resumed_month
    FROM due WHERE last_day(missed_month) <= '{YEAR_END}'
)
WHERE resumed_month IS DISTINCT FROM missed_month
"""
