"""Allocation of a shared department's costs to the other cost centres, using the largest remainder method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from ledgerfold.functions.money import UNSCALED_TYPE, exact_sum, to_unscaled
from ledgerfold.functions.periods import MONTH_COLUMN, month_start
from ledgerfold.layers.silver import WITH_SILVER_SQL, build_weighted_entries
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.slices import Slices
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables
from ledgerfold.workspace import materialize

SHARED_DEPARTMENT = "Shared Services"

_POOL_KEYS = ("currency_code", MONTH_COLUMN)
_RECEIVER_KEYS = ("department", "cost_centre_code")


def allocate_shared_costs(tables: LedgerTables, shared_department: str) -> DataFrame:
    """Allocate the cost pool for each currency and month in proportion to the receivers' gross amounts.

    Shares are truncated to four decimal places. The receivers with the largest remainders each get an extra 0.0001
    until the shares sum to the pool. A pool with no receivers is returned as a single row with null receiver keys.
    """
    activity_df = materialize(
        build_weighted_entries(tables, *_RECEIVER_KEYS)
        .filter("department IS NOT NULL")
        .groupBy("currency_code", month_start(), *_RECEIVER_KEYS)
        .agg(
            to_unscaled(exact_sum("amount", "copies")).alias("net"),
            to_unscaled(exact_sum("abs(amount)", "copies")).alias("gross"),
        )
    )
    is_shared = col("department") == shared_department
    pools_df = activity_df.groupBy(*_POOL_KEYS).agg(
        F.sum(when(is_shared, col("net"))).alias("pool"),
        F.sum(when(is_shared, 0).otherwise(col("gross"))).alias("total"),
    )
    pools_df = materialize(pools_df.filter("pool != 0"))
    shares_df = materialize(
        _with_shares(
            lookup(
                activity_df.filter(~is_shared).filter("gross > 0"),
                pools_df,
                _POOL_KEYS,
                "inner",
            )
        )
    )

    ranked_df = Slices.plan(
        shares_df, _POOL_KEYS, ("short_of_next", *_RECEIVER_KEYS)
    ).running_sums(shares_df, {"place": lit(1)})
    residuals_df = shares_df.groupBy(*_POOL_KEYS).agg(
        expr("max(abs(pool)) - sum(share) AS leftover")
    )
    allocated_df = lookup(ranked_df, residuals_df, _POOL_KEYS).withColumn(
        "allocated", expr("IF(pool < 0, -1, 1) * (share + int(place <= leftover))")
    )
    unallocated_df = pools_df.filter("total = 0").selectExpr(
        "*", "total AS gross", "pool AS allocated"
    )
    return allocated_df.unionByName(
        unallocated_df, allowMissingColumns=True
    ).selectExpr(
        *_POOL_KEYS,
        *_RECEIVER_KEYS,
        *(
            f"double({name} / 10000) AS {name}_amount"
            for name in ("pool", "gross", "allocated")
        ),
    )


def shared_cost_allocation(
    spark: SparkSession, source: str, shared_department: str = SHARED_DEPARTMENT
) -> DataFrame:
    """Allocate the shared department's monthly total to the other cost centres without rounding loss."""
    return allocate_shared_costs(read_ledger_tables(spark, source), shared_department)


def _with_shares(receivers_df: DataFrame) -> DataFrame:
    """Compute ``abs(pool) * gross / total`` by long division in 9-digit chunks, as the product may exceed 38 digits."""
    df = receivers_df.withColumns({"share": lit(0), "rest": lit(0)})
    for start in (1, 10, 19):
        digits = f"int(substr(lpad(string(gross), 27, '0'), {start}, 9))"
        df = df.withColumn(
            "rest", expr(f"rest * 1000000000BD + abs(pool) * {digits}")
        ).withColumns(
            {
                "share": expr(
                    f"share * 1000000000BD + CAST((rest - rest % total) / total AS {UNSCALED_TYPE})"
                ),
                "rest": expr("rest % total"),
            }
        )
    return df.withColumn("short_of_next", expr("total - rest"))


# DuckDB reference query for cross-checking results.
ALLOCATION_SQL = f"""{WITH_SILVER_SQL}, activity AS (
    SELECT currency_code, date_trunc('month', journal_date)::DATE AS month_start, department, cost_centre_code,
           sum(exact * 10000)::HUGEINT AS net, sum(abs(exact) * 10000)::HUGEINT AS gross
    FROM enriched GROUP BY ALL
), pools AS (
    SELECT currency_code, month_start, sum(net) AS pool FROM activity WHERE department = '{SHARED_DEPARTMENT}'
    GROUP BY ALL HAVING pool != 0
), receivers AS (
    SELECT pools.*, department, cost_centre_code, gross,
           sum(gross) OVER (PARTITION BY pools.currency_code, pools.month_start) AS total
    FROM pools LEFT JOIN activity a
      ON a.currency_code IS NOT DISTINCT FROM pools.currency_code AND a.month_start = pools.month_start
         AND department != '{SHARED_DEPARTMENT}' AND gross > 0
), shares AS (
    SELECT *, abs(pool) * (gross // {10**11}) AS high, high % total * {10**11} + abs(pool) * (gross % {10**11}) AS low,
           high // total * {10**11} + low // total AS share
    FROM receivers
)
SELECT currency_code, month_start, department, cost_centre_code, pool / 10000 AS pool_amount,
       coalesce(gross, 0) / 10000 AS gross_amount,
       coalesce(sign(pool) * (share + (
           row_number() OVER (one_pool ORDER BY low % total DESC, department, cost_centre_code)
           <= abs(pool) - sum(share) OVER one_pool
       )::INT), pool) / 10000 AS allocated_amount
FROM shares WINDOW one_pool AS (PARTITION BY currency_code, month_start)
"""
