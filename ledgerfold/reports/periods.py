"""Gold metrics by month, quarter and year.

Entries are aggregated to monthly metrics in one pass. Rollups, pivots and period comparisons run on that small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    element_at,
    grouping_id,
    lag,
    lead,
    lit,
    months_between,
    quarter,
    year,
)

from ledgerfold.functions.periods import MONTH_COLUMN, month_start
from ledgerfold.layers import gold
from ledgerfold.layers.silver import WITH_SILVER_SQL, build_weighted_entries
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables

# Maps each rollup level to the grouping column it adds to its parent level.
ROLLUP_LEVELS = {
    "currency": "currency_code",
    "department": "department",
    "year": "period_year",
    "quarter": "period_quarter",
    "month": "period_month",
}


def compute_monthly_metrics(tables: LedgerTables, *keys: str) -> DataFrame:
    """Aggregate the enriched entries by ``keys`` and month."""
    return gold.aggregate_metrics(
        build_weighted_entries(tables, *keys), [*keys, month_start()]
    )


def build_rollup(tables: LedgerTables) -> DataFrame:
    """Aggregate metrics at each of the five ``ROLLUP_LEVELS``, omitting the grand total as it would mix currencies."""
    keys = list(ROLLUP_LEVELS.values())
    period_exprs = {
        "period_year": year(MONTH_COLUMN),
        "period_quarter": quarter(MONTH_COLUMN),
        "period_month": F.month(MONTH_COLUMN),
    }
    level = element_at(lit(list(ROLLUP_LEVELS)), len(keys) - bit_count(grouping_id()))
    rollup_df = (
        compute_monthly_metrics(tables, "currency_code", "department")
        .withColumns(period_exprs)
        .groupingSets([keys[:depth] for depth in range(1, len(keys) + 1)], *keys)
        .agg(level.alias("rollup_level"), *gold.metric_merge_exprs())
    )
    return gold.format_summary(rollup_df, ["rollup_level", *keys])


def build_crosstab(tables: LedgerTables) -> DataFrame:
    """Pivot monthly totals into columns ``m01`` to ``m12`` per department, posting type code, currency and year."""
    keys = ("department", "posting_type_code", "currency_code")
    total_exprs = {
        f"m{month:02}": f"IF(month({MONTH_COLUMN}) = {month}, exact_total, NULL)"
        for month in range(1, 13)
    }
    total_exprs["year_total"] = "exact_total"
    return (
        compute_monthly_metrics(tables, *keys)
        .groupBy(*keys, year(MONTH_COLUMN).alias("period_year"))
        .agg(
            *(
                F.expr(f"double(sum({expr})) AS {name}")
                for name, expr in total_exprs.items()
            )
        )
    )


def compute_period_variance(tables: LedgerTables) -> DataFrame:
    """Compare each department's monthly total per currency with prior periods, filling missing months with 0.

    Each series has at most one row per calendar month, so window partitions stay small regardless of entry count.
    """
    series_keys = ("department", "currency_code")
    window = Window.partitionBy(*series_keys).orderBy(MONTH_COLUMN)
    months_to_next = coalesce(
        months_between(lead(MONTH_COLUMN).over(window), MONTH_COLUMN).cast("int"),
        lit(1),
    )
    gap_filled_df = (
        compute_monthly_metrics(tables, *series_keys)
        .withColumn("span", months_to_next)
        .withColumn("step", F.expr("explode(sequence(0, span - 1))"))
        .selectExpr(
            *series_keys,
            f"add_months({MONTH_COLUMN}, step) AS {MONTH_COLUMN}",
            "IF(step = 0, exact_total, 0) AS total",
        )
    )
    total = col("total")
    metrics = {
        "total_amount": total,
        "change_on_month": total - lag(total, 1).over(window),
        "change_on_year": total - lag(total, 12).over(window),
        "year_to_date": F.sum(total).over(
            Window.partitionBy(*series_keys, year(MONTH_COLUMN)).orderBy(MONTH_COLUMN)
        ),
    }
    return gap_filled_df.select(
        *series_keys,
        MONTH_COLUMN,
        *(metric.cast("double").alias(name) for name, metric in metrics.items()),
    )


def gold_period_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll the summary up to months, quarters, years and departments, with subtotals per currency."""
    return build_rollup(read_ledger_tables(spark, source))


def gold_month_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Pivot the totals into one column per month."""
    return build_crosstab(read_ledger_tables(spark, source))


def gold_period_variance(spark: SparkSession, source: str) -> DataFrame:
    """Report each department's month-over-month change, year-over-year change and year-to-date total."""
    return compute_period_variance(read_ledger_tables(spark, source))


# DuckDB reference queries for cross-checking results.
ROLLUP_SQL = f"""{WITH_SILVER_SQL}
SELECT CASE WHEN grouping(department) = 1 THEN 'currency' WHEN period_year IS NULL THEN 'department'
            WHEN period_quarter IS NULL THEN 'year' WHEN period_month IS NULL THEN 'quarter'
            ELSE 'month' END AS rollup_level,
       {", ".join(ROLLUP_LEVELS.values())}, {gold.OUTPUT_METRICS_SQL}
FROM (
    SELECT *, year(journal_date)::INT AS period_year, quarter(journal_date)::INT AS period_quarter,
           month(journal_date)::INT AS period_month
    FROM enriched
)
GROUP BY currency_code, ROLLUP (department, period_year, period_quarter, period_month)
"""

CROSSTAB_SQL = f"""{WITH_SILVER_SQL}
SELECT department, posting_type_code, currency_code, year(journal_date)::INT AS period_year,
       {", ".join(f"sum(exact) FILTER (month(journal_date) = {n})::DOUBLE AS m{n:02}" for n in range(1, 13))},
       sum(exact)::DOUBLE AS year_total
FROM enriched GROUP BY ALL
"""

VARIANCE_SQL = f"""{WITH_SILVER_SQL}, dated AS (
    SELECT department, currency_code, date_trunc('month', journal_date)::DATE AS month_start, exact FROM enriched
), calendar AS (
    SELECT department, currency_code, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)), 0
    FROM dated GROUP BY department, currency_code
), totals AS (
    SELECT department, currency_code, month_start::DATE AS month_start, sum(exact) AS total
    FROM (FROM dated UNION ALL FROM calendar) GROUP BY ALL
)
SELECT department, currency_code, month_start, total::DOUBLE AS total_amount,
       (total - lag(total, 1) OVER series)::DOUBLE AS change_on_month,
       (total - lag(total, 12) OVER series)::DOUBLE AS change_on_year,
       sum(total) OVER (PARTITION BY department, currency_code, year(month_start) ORDER BY month_start)::DOUBLE
           AS year_to_date
FROM totals
WINDOW series AS (PARTITION BY department, currency_code ORDER BY month_start)
"""
