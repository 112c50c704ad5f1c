"""Drivers of month-over-month variance in department totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, expr, lit

from ledgerfold.functions.money import exact_sum
from ledgerfold.functions.periods import MONTH_COLUMN, YEAR_END, month_start
from ledgerfold.layers.silver import WITH_SILVER_SQL, build_weighted_entries
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.ranking import top_n_per_group
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables

TOP_N_MOVEMENTS = 3


def find_largest_movements(tables: LedgerTables, as_of: date, places: int) -> DataFrame:
    """Return the top cost centre codes by absolute change per department, currency and month up to ``as_of``.

    Ties are included. Each entry counts towards its own month's total and the next month's baseline, so the result
    covers cost centres that stopped posting as well as those that started.
    """
    group_keys = ["department", "currency_code", MONTH_COLUMN]
    changes_df = (
        build_weighted_entries(tables, "department", "cost_centre_code")
        .filter(col("journal_date") <= as_of)
        .withColumn("months_on", explode(lit([0, 1])))
        .withColumn(MONTH_COLUMN, add_months(month_start(), col("months_on")))
        .groupBy(*group_keys, "cost_centre_code")
        .agg(
            exact_sum("amount", "IF(months_on = 0, copies, 0)").alias("total"),
            exact_sum("amount", "IF(months_on = 1, copies, 0)").alias("total_before"),
        )
        .withColumn("change", expr("total - total_before"))
        .filter((col(MONTH_COLUMN) <= as_of) & (col("change") != 0))
    )
    department_changes_df = changes_df.groupBy(*group_keys).agg(
        F.sum("change").alias("whole")
    )
    return lookup(
        top_n_per_group(changes_df, group_keys, F.abs("change"), places, "centre_rank"),
        department_changes_df,
        group_keys,
    ).selectExpr(
        *group_keys,
        "cost_centre_code",
        "centre_rank",
        "double(total) AS total_amount",
        "double(change) AS change_on_month",
        "double(whole) AS department_change",
    )


def department_variance_causes(
    spark: SparkSession,
    source: str,
    as_of: date = YEAR_END,
    places: int = TOP_N_MOVEMENTS,
) -> DataFrame:
    """Report the cost centres with the largest month-over-month changes in each department."""
    return find_largest_movements(read_ledger_tables(spark, source), as_of, places)


# DuckDB reference query for cross-checking results.
LARGEST_MOVEMENTS_SQL = f"""{WITH_SILVER_SQL}, monthly AS (
    SELECT department, currency_code, date_trunc('month', journal_date)::DATE AS month_start, cost_centre_code,
           sum(exact) AS total
    FROM enriched WHERE journal_date <= '{YEAR_END}' GROUP BY ALL
), moved AS (
    SELECT department, currency_code, month_start::DATE AS month_start, cost_centre_code,
           coalesce(sum(total), 0) AS closing, closing - coalesce(sum(earlier), 0) AS change
    FROM (
        FROM monthly UNION ALL BY NAME
        SELECT * EXCLUDE (total) REPLACE (month_start + INTERVAL 1 MONTH AS month_start), total AS earlier FROM monthly
    )
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (closing, change), rank() OVER (peers ORDER BY abs(change) DESC)::INT AS centre_rank,
       closing::DOUBLE AS total_amount, change::DOUBLE AS change_on_month,
       sum(change) OVER peers::DOUBLE AS department_change
FROM moved WHERE month_start <= '{YEAR_END}' AND change <> 0
WINDOW peers AS (PARTITION BY department, currency_code, month_start)
QUALIFY centre_rank <= {TOP_N_MOVEMENTS}
"""
