"""Incrementally apply new and corrected entries to the stored layers, rewriting only the affected months.

Changes are upserted into the bronze journal, and the stored summary is refreshed from bronze. The summary tracks the
partition versions it was built from, so it needs no change feed of its own and also picks up merges or reloads that
ran without a refresh.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import LongType, StructField

from ledgerfold.functions.periods import (
    MONTH_COLUMN,
    timestamp_ntz_literal,
    month_start,
)
from ledgerfold.layers import bronze, gold, views
from ledgerfold.layers.changes import CHANGED_JOURNAL_SQL, ENTRY_ID, ChangeFeed
from ledgerfold.layers.silver import WITH_SILVER_SQL
from ledgerfold.operators.joins import combine_totals
from ledgerfold.plans.full_refresh import set_up
from ledgerfold.session import LARGE_TASK_SETTINGS, run_concurrently, session_defaults
from ledgerfold.sources.extracts import LedgerTables, read_extract
from ledgerfold.sources.namespaces import Layers
from ledgerfold.sources.published import PublishedTable
from ledgerfold.sources.schemas import (
    BRONZE_EXTRACTS,
    JOURNAL_ENTRY,
    JOURNAL_ENTRY_CHANGE,
)
from ledgerfold.workspace import materialize

FIRST_CUT = datetime(2026, 1, 11)
SECOND_CUT = datetime(2026, 1, 21)

# Merged rows store their change id in the data files. The column is not part of the table schema.
_CHANGE_ID = StructField("change_id", LongType())


def summary_table(layers: Layers) -> PublishedTable:
    """Return the materialized gold summary table."""
    return PublishedTable(layers.gold, "journal_summary_stored", MONTH_COLUMN)


def delivery_totals_table(layers: Layers) -> PublishedTable:
    """Return the table of control totals recorded after each delivery."""
    return PublishedTable(layers.gold, "delivery_figures", "delivery_number")


def merge_changes(layers: Layers, changes: DataFrame) -> list[str]:
    """Upsert the latest change for each entry, replacing all its existing rows, and return the rewritten months.

    A change no newer than one already merged is ignored, so feeds may overlap and arrive out of order.
    """
    spark = changes.sparkSession
    table = bronze.table(layers, JOURNAL_ENTRY)
    target_df = table.read(spark, hidden=[_CHANGE_ID])
    _, feed = run_concurrently(
        spark,
        lambda: bronze.check_input(JOURNAL_ENTRY_CHANGE, changes),
        lambda: ChangeFeed(_filter_unmerged_changes(changes, target_df)),
    )
    months = feed.months(target_df)
    if months:
        with session_defaults(spark, LARGE_TASK_SETTINGS):
            table.replace_parts(
                feed.applied(table.read(spark, months, [_CHANGE_ID])), months
            )
    return months


def refresh_summary(spark: SparkSession, layers: Layers) -> list[str]:
    """Recompute the summary months whose bronze partitions changed since the last refresh, and return them.

    Whole months are recomputed because a minimum or maximum cannot be updated incrementally when its entry is removed.
    A change to a dimension table invalidates all months.
    """
    table = summary_table(layers)
    *dim_tables, journal = (
        bronze.table(layers, extract) for extract in BRONZE_EXTRACTS
    )
    dim_versions = [dim.parts(spark) for dim in dim_tables]
    versions = journal.parts(spark)
    lineage = table.marks(spark)
    dims_match = lineage.get("labels") == dim_versions
    old_versions = lineage.get("entries", {})
    stale_months = sorted(
        month
        for month in versions | old_versions
        if not dims_match or versions.get(month) != old_versions.get(month)
    )
    if stale_months or not dims_match:
        ledger = LedgerTables(
            *(dim.read(spark) for dim in dim_tables), journal.read(spark, stale_months)
        )
        metrics = gold.format_for_storage(gold.compute_daily_metrics(ledger)).hint(
            "rebalance", MONTH_COLUMN
        )
        table.replace_parts(
            metrics, stale_months, {"labels": dim_versions, "entries": versions}
        )
    return stale_months


def confirm_summary(spark: SparkSession, layers: Layers) -> None:
    """Raise ``LoadError`` unless the stored summary has exactly the same rows as the gold view."""
    table_df = gold.format_summary(summary_table(layers).read(spark))
    view_df = views.deployed_summary(spark, layers)
    signed = table_df.withColumn("sign", lit(1)).unionByName(
        view_df.withColumn("sign", lit(-1))
    )
    if (
        not signed.groupBy(*table_df.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .isEmpty()
    ):
        raise bronze.LoadError(
            f"{summary_table(layers).qualified} differs from the gold view."
        )


def journal_entry_upsert(
    spark: SparkSession, source: str, layers: Layers | None = None
) -> DataFrame:
    """Upsert new and corrected entries into the bronze journal, loading it first if missing, and return it."""
    layers = layers or Layers.trial()
    bronze.load_missing(spark, layers, source, JOURNAL_ENTRY)
    merge_changes(layers, read_extract(spark, source, JOURNAL_ENTRY_CHANGE))
    return (
        bronze.table(layers, JOURNAL_ENTRY).read(spark).select(*JOURNAL_ENTRY.columns)
    )


def gold_incremental_refresh(
    spark: SparkSession, source: str, layers: Layers | None = None
) -> DataFrame:
    """Merge the changes into bronze, refresh only the affected months of the stored gold summary, and return it.

    The first run loads bronze and builds the summary.
    """
    layers = layers or Layers.trial()
    bronze.load_missing(spark, layers, source, *BRONZE_EXTRACTS)
    if not summary_table(layers).exists(spark):
        refresh_summary(spark, layers)
    merge_changes(layers, read_extract(spark, source, JOURNAL_ENTRY_CHANGE))
    refresh_summary(spark, layers)
    return gold.format_summary(summary_table(layers).read(spark))


def journal_delivery_cycle(
    spark: SparkSession,
    source: str,
    layers: Layers | None = None,
    first_cut: datetime = FIRST_CUT,
    second_cut: datetime = SECOND_CUT,
) -> DataFrame:
    """Load the layers, ingest the changes in three deliveries, and return bronze and gold control totals for each.

    The full load is delivery 0. The cutoffs split the changes by ``received_at``, and a change exactly on a cutoff goes
    into the later delivery. After an interruption, the job resumes at the first delivery without stored totals.
    """
    layers = layers or Layers.trial()
    changes = read_extract(spark, source, JOURNAL_ENTRY_CHANGE)
    totals_table = delivery_totals_table(layers)
    delivery = 1 + sum(
        (col("received_at") >= timestamp_ntz_literal(cutoff)).cast("int")
        for cutoff in (first_cut, second_cut)
    )
    cycle_key = [str(source), str(first_cut), str(second_cut)]
    checkpoint = totals_table.marks(spark)

    set_up(spark, layers, source)
    for number in range(
        checkpoint["next"] if checkpoint.get("cycle") == cycle_key else 0, 4
    ):
        if number:
            merge_changes(layers, changes.filter(delivery == number))
        refresh_summary(spark, layers)
        confirm_summary(spark, layers)
        totals_table.replace_parts(
            _compute_control_totals(spark, layers, number),
            [number],
            {"cycle": cycle_key, "next": number + 1},
        )
    return totals_table.read(spark)


def _filter_unmerged_changes(changes: DataFrame, target_df: DataFrame) -> DataFrame:
    merged = target_df.filter("change_id IS NOT NULL").selectExpr(
        f"{ENTRY_ID} AS merged_id", "change_id AS merged_change"
    )
    # The count is cheap because file statistics let the scan skip rows that were never changed.
    if not merged.count():
        return changes
    is_superseded = expr(f"{ENTRY_ID} = merged_id AND change_id <= merged_change")
    return materialize(changes.join(merged, is_superseded, "left_anti"))


def _compute_control_totals(
    spark: SparkSession, layers: Layers, number: int
) -> DataFrame:
    keys = (month_start(), "currency_code")
    bronze_counts = (
        bronze.table(layers, JOURNAL_ENTRY)
        .read(spark)
        .groupBy(*keys)
        .agg(count("*").alias("bronze_rows"))
    )
    gold_totals = (
        summary_table(layers).read(spark).select(*keys, "entry_count", "exact_total")
    )
    return combine_totals(
        [bronze_counts, gold_totals], [MONTH_COLUMN, "currency_code"]
    ).selectExpr(
        f"{number} AS delivery_number",
        MONTH_COLUMN,
        "currency_code",
        "bronze_rows",
        "entry_count AS gold_entries",
        "double(exact_total) AS gold_amount",
    )


# DuckDB reference queries for cross-checking results.
REFRESHED_SUMMARY_SQL = f"""
WITH changed AS ({CHANGED_JOURNAL_SQL})
SELECT * FROM (WITH journal_entry AS (FROM changed) SELECT * FROM ({gold.JOURNAL_SUMMARY_SQL}))
"""

_MONTHLY_TOTALS_SQL = f"""{WITH_SILVER_SQL}
SELECT date_trunc('month', journal_date)::DATE AS month_start, currency_code, count(*) - count(exact) AS bronze_rows,
       count(exact) AS gold_entries, coalesce(sum(exact), 0)::DOUBLE AS gold_amount
FROM (FROM journal_entry UNION ALL BY NAME FROM enriched) GROUP BY ALL
"""

DELIVERY_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT {number} AS delivery_number, * FROM (
        WITH changed AS (
            WITH journal_entry_change AS (FROM journal_entry_change WHERE received_at < '{cutoff}') {CHANGED_JOURNAL_SQL}
        )
        FROM (WITH journal_entry AS (FROM changed) FROM ({_MONTHLY_TOTALS_SQL}))
    )"""
    for number, cutoff in enumerate(("-infinity", FIRST_CUT, SECOND_CUT, "infinity"))
)
