"""Late postings: entries created or modified after month end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr, last_day, to_date

from ledgerfold.functions.money import exact_sum
from ledgerfold.functions.periods import month_start
from ledgerfold.layers.silver import WITH_SILVER_SQL, build_weighted_entries
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables


def summarise_late_entries(tables: LedgerTables) -> DataFrame:
    """Summarise rows created after month end, and those only modified after it, per month, department and currency."""
    month_end = last_day("journal_date")
    days_late_exprs = {
        "keyed_after": datediff(to_date("created_date"), month_end),
        "edited_after": datediff(to_date("modified_date"), month_end),
    }
    return (
        build_weighted_entries(tables, "department")
        .withColumns(days_late_exprs)
        .groupBy(month_start(), "department", "currency_code")
        .agg(
            expr("sum(copies) AS entry_count"),
            expr("sum(IF(keyed_after > 0, copies, 0)) AS late_count"),
            exact_sum("amount", "IF(keyed_after > 0, copies, 0)")
            .cast("double")
            .alias("late_amount"),
            expr(
                "sum(IF((keyed_after > 0) IS NOT TRUE AND edited_after > 0, copies, 0)) AS edited_count"
            ),
            expr("sum(IF(created_date IS NULL, copies, 0)) AS undated_count"),
            expr("max(keyed_after) FILTER (WHERE keyed_after > 0) AS max_days_late"),
        )
    )


def late_postings(spark: SparkSession, source: str) -> DataFrame:
    """Report the volume of entries created or modified after month end, by month and department."""
    return summarise_late_entries(read_ledger_tables(spark, source))


# DuckDB reference query for cross-checking results.
LATE_ENTRIES_SQL = f"""{WITH_SILVER_SQL}
SELECT date_trunc('month', journal_date)::DATE AS month_start, department, currency_code, count(*) AS entry_count,
       count(*) FILTER (late) AS late_count, coalesce(sum(exact) FILTER (late), 0)::DOUBLE AS late_amount,
       count(*) FILTER (NOT late AND modified_date::DATE > month_end) AS edited_count,
       count(*) - count(created_date) AS undated_count,
       max(created_date::DATE - month_end) FILTER (late)::INT AS max_days_late
FROM (
    SELECT *, last_day(journal_date) AS month_end, coalesce(created_date::DATE > month_end, false) AS late FROM enriched
)
GROUP BY ALL
"""
