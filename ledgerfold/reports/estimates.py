"""Sketch-based approximate aggregations that scan the data once and shuffle only the sketches.

Sketches are merged in two stages, first per bucket of input partitions, so that no task receives a sketch from every
partition of a large table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    trim,
)

from ledgerfold.functions.periods import MONTH_COLUMN, month_start
from ledgerfold.functions.text import ascii_lower
from ledgerfold.layers.silver import filter_complete_entries, enriched_entries
from ledgerfold.session import session_defaults
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables, read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY
from ledgerfold.workspace import materialize

PARTITIONS_PER_BUCKET = 512

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A KLL sketch of this size has a rank error below 0.02% at 99% confidence, and is exact for small groups.
QUANTILE_SKETCH_SIZE = 16_384

# 2^15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15

FREQUENT_ONE_IN = 1000


def estimate_amount_quantiles(tables: LedgerTables) -> DataFrame:
    """Return row counts and three quantiles (always observed values) of signed amounts per department and currency."""
    group_keys = ("department", "currency_code")
    quantiles_df = (
        enriched_entries(tables)
        .withColumn("bundle", _partition_bucket())
        .groupBy(*group_keys, "bundle")
        .agg(
            count("*").alias("rows"),
            kll_sketch_agg_double("amount", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("entry_count"),
            kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumns(
            {
                name: kll_sketch_get_quantile_double("sketch", lit(q))
                for name, q in QUANTILES.items()
            }
        )
        .drop("sketch")
    )
    return _run_sketch_aggregation(quantiles_df, groups_per_task=512)


def estimate_distinct_counts(entries_df: DataFrame) -> DataFrame:
    """Count complete rows and estimate distinct entries and cost centres per posting type, by month and by year."""
    columns_by_alias = {
        "approx_entries": "journal_entry_id",
        "approx_centres": "cost_centre_id",
    }
    sketches_df = (
        filter_complete_entries(entries_df)
        .withColumn("bundle", _partition_bucket())
        .groupBy(month_start(), "posting_type_id", "bundle")
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
                for name, column in columns_by_alias.items()
            ),
        )
        .selectExpr(
            "*",
            f"stack(2, 'month', {MONTH_COLUMN}, 'year', trunc({MONTH_COLUMN}, 'year')) AS (period_kind, period_start)",
        )
        .groupBy("period_kind", "period_start", "posting_type_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(hll_union_agg(name).alias(name) for name in columns_by_alias),
        )
    )
    # The estimate of an unmerged sketch depends on insertion order. Unioning a sketch with itself forces a
    # register-only estimate, so duplicates and row order cannot affect the result.
    estimates_df = sketches_df.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in columns_by_alias}
    )
    return _run_sketch_aggregation(estimates_df, groups_per_task=2048)


def find_frequent_descriptions(entries_df: DataFrame, one_in: int) -> DataFrame:
    """Return the trimmed, ASCII-lowercased descriptions that make up at least ``1 / one_in`` of the non-blank ones.

    The sketch tracks ``10 * one_in`` items. It never undercounts, so there are no false negatives, and it overcounts by
    at most 0.35 times the threshold.
    """
    max_items_tracked, top_k = 10 * one_in, 2 * one_in
    return (
        filter_complete_entries(entries_df)
        .filter("trim(description) != ''")
        .select(
            ascii_lower(trim("description")).alias("wording"),
            _partition_bucket().alias("bundle"),
        )
        .groupBy("bundle")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(wording, {max_items_tracked}) AS sketch"),
        )
        # Group by a constant: in a global aggregation, a task with no rows must emit an empty sketch, and Spark fails.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "rows",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (wording, approx_count)",
        )
        .filter(f"approx_count * {one_in} >= rows")
        .drop("rows")
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the amounts per department and currency."""
    return estimate_amount_quantiles(read_ledger_tables(spark, source))


def approx_distinct_activity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct entries and cost centres for each posting type, per month and per year."""
    return estimate_distinct_counts(read_extract(spark, source, JOURNAL_ENTRY))


def frequent_descriptions(
    spark: SparkSession, source: str, one_in: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Find boilerplate descriptions that are too frequent to be informative."""
    return find_frequent_descriptions(
        read_extract(spark, source, JOURNAL_ENTRY), one_in
    )


def _run_sketch_aggregation(df: DataFrame, groups_per_task: int) -> DataFrame:
    """Materialize ``df``. Tasks exceeding ``groups_per_task`` in-memory groups fall back to sort-based aggregation."""
    spark_conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            groups_per_task
        )
    }
    with session_defaults(df.sparkSession, spark_conf):
        return materialize(df)


def _partition_bucket() -> Column:
    return expr(f"spark_partition_id() div {PARTITIONS_PER_BUCKET}")
