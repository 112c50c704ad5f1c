"""Budget versus actuals reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ledgerfold.functions.money import exact_sum
from ledgerfold.functions.periods import MONTH_COLUMN, month_start
from ledgerfold.layers.silver import WITH_SILVER_SQL, build_weighted_entries
from ledgerfold.operators.joins import combine_totals
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables, read_extract
from ledgerfold.sources.schemas import DEPARTMENT_BUDGET

_SERIES_KEYS = ("department", "currency_code")


def compute_budget_variance(tables: LedgerTables, budget_df: DataFrame) -> DataFrame:
    """Compare monthly actuals with the budget per department and currency. Variance is null if there is no budget."""
    grouped_actuals = build_weighted_entries(tables, "department").groupBy(
        *_SERIES_KEYS, month_start()
    )
    grouped_budget = budget_df.filter("amount IS NOT NULL").groupBy(
        *_SERIES_KEYS, month_start("budget_date")
    )
    monthly_totals = [
        grouped_actuals.agg(
            F.sum("copies").alias("entry_count"),
            exact_sum("amount", "copies").alias("actual"),
        ),
        grouped_budget.agg(
            count("*").alias("lines"), exact_sum("amount").alias("budget")
        ),
    ]
    return (
        combine_totals(monthly_totals, [*_SERIES_KEYS, MONTH_COLUMN])
        .withColumn("budget", expr("IF(lines > 0, budget, NULL)"))
        .selectExpr(
            *_SERIES_KEYS,
            MONTH_COLUMN,
            "entry_count",
            "double(actual) AS actual_amount",
            "double(budget) AS budget_amount",
            "double(actual - budget) AS variance_amount",
            "try_divide(double(actual - budget), abs(double(budget))) AS variance_ratio",
        )
    )


def budget_variance(spark: SparkSession, source: str) -> DataFrame:
    """Compare each department's monthly total with its budget, including months where only one of the two exists."""
    return compute_budget_variance(
        read_ledger_tables(spark, source),
        read_extract(spark, source, DEPARTMENT_BUDGET),
    )


# DuckDB reference queries for cross-checking results. The first requires the ``enriched`` relation.
ENTRIES_AND_BUDGETS_SQL = """
SELECT true AS is_entry, department, currency_code, journal_date AS day, exact FROM enriched
UNION ALL
SELECT false, department, currency_code, budget_date, amount::VARCHAR::DECIMAL(38, 4)
FROM department_budget WHERE amount IS NOT NULL
"""

BUDGET_VARIANCE_SQL = f"""{WITH_SILVER_SQL}, totals AS (
    SELECT department, currency_code, date_trunc('month', day)::DATE AS month_start,
           count(*) FILTER (is_entry) AS entry_count, sum(if(is_entry, exact, 0)) AS actual,
           sum(exact) FILTER (NOT is_entry) AS budget
    FROM ({ENTRIES_AND_BUDGETS_SQL}) GROUP BY ALL
)
SELECT * EXCLUDE (actual, budget), actual::DOUBLE AS actual_amount, budget::DOUBLE AS budget_amount,
       (actual - budget)::DOUBLE AS variance_amount, variance_amount / nullif(abs(budget_amount), 0) AS variance_ratio
FROM totals
"""
