"""Reconciliation of the gold layer against silver and bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull

from ledgerfold.functions.money import TOTAL_TYPE, exact_sum
from ledgerfold.functions.periods import MONTH_COLUMN, month_start
from ledgerfold.layers import bronze, views
from ledgerfold.layers.gold import compute_daily_metrics
from ledgerfold.layers.silver import WITH_SILVER_SQL, filter_complete_entries
from ledgerfold.operators.joins import combine_totals
from ledgerfold.plans.incremental import summary_table
from ledgerfold.sources.extracts import read_ledger_tables
from ledgerfold.sources.namespaces import Layers
from ledgerfold.sources.schemas import JOURNAL_ENTRY


def reconcile(
    bronze_df: DataFrame, silver_df: DataFrame, gold_df: DataFrame
) -> DataFrame:
    """Compare row counts and totals across the raw entries, the complete entries and the summary.

    ``gold_df`` may be daily metrics or a stored summary, both of which have exact totals, or the deployed view.
    """
    keys = (month_start(), "currency_code")
    gold_total = (
        col("exact_total")
        if "exact_total" in gold_df.columns
        else col("total_amount").cast(TOTAL_TYPE)
    )
    dropped_count = count_if(isnull("amount"))
    layer_totals = [
        bronze_df.groupBy(*keys).agg(
            count("*").alias("bronze_rows"), dropped_count.alias("dropped_rows")
        ),
        silver_df.groupBy(*keys).agg(
            count("*").alias("silver_rows"), exact_sum("amount").alias("silver_amount")
        ),
        gold_df.groupBy(*keys).agg(
            F.sum("entry_count").alias("gold_entries"),
            F.sum(gold_total).alias("gold_amount"),
        ),
    ]
    return (
        combine_totals(layer_totals, [MONTH_COLUMN, "currency_code"])
        .withColumn(
            "balanced",
            expr("gold_entries = silver_rows AND gold_amount = silver_amount"),
        )
        .withColumns(
            {
                name: col(name).cast("double")
                for name in ("silver_amount", "gold_amount")
            }
        )
    )


def reconcile_stored(spark: SparkSession, layers: Layers) -> DataFrame:
    """Reconcile the stored journal with the deployed silver view and the stored summary (or the gold view if absent).

    Any layer that has not been deployed is computed from bronze.
    """
    tables = bronze.stored_books(spark, layers)
    summary = summary_table(layers)
    silver_df = filter_complete_entries(tables.entries)
    gold_df = compute_daily_metrics(tables)
    if views.reopen(spark, layers):
        silver_df = spark.table(layers.silver.qualify(JOURNAL_ENTRY.name))
        gold_df = views.deployed_summary(spark, layers)
    return reconcile(
        tables.entries,
        silver_df,
        summary.read(spark) if summary.exists(spark) else gold_df,
    )


def layer_reconciliation(
    spark: SparkSession, source: str, layers: Layers | None = None
) -> DataFrame:
    """Compare the counts and amounts of bronze, silver and gold for each month and currency.

    If ``layers`` contains a journal table, the stored layers are compared to detect stale data. Otherwise all three are
    computed from the source.
    """
    if layers and bronze.table(layers, JOURNAL_ENTRY).exists(spark):
        return reconcile_stored(spark, layers)
    tables = read_ledger_tables(spark, source)
    return reconcile(
        tables.entries,
        filter_complete_entries(tables.entries),
        compute_daily_metrics(tables),
    )


# DuckDB reference query for cross-checking results.
RECONCILIATION_SQL = f"""{WITH_SILVER_SQL}
SELECT date_trunc('month', journal_date)::DATE AS month_start, currency_code,
       count(*) FILTER (layer = 'bronze') AS bronze_rows, count(*) FILTER (amount IS NULL) AS dropped_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows, sum(if(layer = 'silver', exact, 0))::DOUBLE AS silver_amount,
       count(*) FILTER (layer = 'gold') AS gold_entries, sum(if(layer = 'gold', exact, 0))::DOUBLE AS gold_amount,
       gold_entries = silver_rows AND gold_amount = silver_amount AS balanced
FROM (
    SELECT *, 'bronze' AS layer FROM journal_entry
    UNION ALL BY NAME SELECT *, 'silver' AS layer FROM complete
    UNION ALL BY NAME SELECT *, 'gold' AS layer FROM enriched
)
GROUP BY month_start, currency_code
"""
