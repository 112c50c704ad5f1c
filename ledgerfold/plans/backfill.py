"""Backfill the enriched journal into monthly partitions for fast reads by period."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, count, expr

from ledgerfold.functions.money import exact_sum
from ledgerfold.functions.periods import (
    ENTRY_MONTH_SQL,
    MONTH_COLUMN,
    month_start,
    with_month,
)
from ledgerfold.layers.silver import (
    WITH_SILVER_SQL,
    filter_complete_entries,
    enriched_entries,
)
from ledgerfold.operators.id_sets import build_id_bitmap
from ledgerfold.operators.joins import combine_totals
from ledgerfold.operators.pruning import filter_by_months
from ledgerfold.session import LARGE_TASK_SETTINGS, run_concurrently, session_defaults
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables
from ledgerfold.sources.namespaces import Layers
from ledgerfold.sources.published import PublishedTable
from ledgerfold.sources.tables import Table
from ledgerfold.workspace import make_folder, list_folder

MONTHS_PER_BATCH = 4

log = logging.getLogger(__name__)


def monthly_table(layers: Layers) -> Table:
    """Return the table of enriched entries, partitioned by month."""
    return Table(layers.silver, "journal_entry_monthly", MONTH_COLUMN)


def get_completed_months(spark: SparkSession, layers: Layers) -> list[str]:
    """Return the months that have a completion marker."""
    return list_folder(spark, _progress_folder(spark, layers))


def backfill(
    layers: Layers, ledger: LedgerTables, months_at_once: int = MONTHS_PER_BATCH
) -> list[str]:
    """Write the months not yet marked complete, oldest first, and return them.

    Entries are first staged in monthly partitions to avoid scanning the source once per month. Each month is then
    enriched, written and marked complete independently, so an interruption loses only the months in progress.
    """
    spark = ledger.entries.sparkSession
    monthly_table(layers).create_like(with_month(enriched_entries(ledger)))
    monthly_counts_df = (
        filter_complete_entries(ledger.entries).groupBy(month_start()).count()
    )
    row_counts = dict(
        monthly_counts_df.selectExpr(f"string({MONTH_COLUMN})", "count").collect()
    )
    months = sorted(row_counts.keys() - get_completed_months(spark, layers))
    staging_table = _stage_entries_by_month(
        layers, ledger.entries, {month: row_counts[month] for month in months}
    )

    def write_month(month: str) -> None:
        _store(
            layers, ledger._replace(entries=staging_table.read(spark, [month])), month
        )

    for batch in batched(months, months_at_once):
        run_concurrently(spark, *(partial(write_month, month) for month in batch))
    return months


def reprocess_month(layers: Layers, ledger: LedgerTables, day: date) -> None:
    """Overwrite only the month containing ``day``, even if the source no longer has entries for it."""
    month = day.replace(day=1).isoformat()
    ledger = ledger._replace(entries=filter_by_months(ledger.entries, [month]))
    monthly_table(layers).create_like(with_month(enriched_entries(ledger)))
    if filter_complete_entries(ledger.entries).isEmpty():
        monthly_table(layers).empty_partition(ledger.entries.sparkSession, month)
    else:
        _store(layers, ledger, month)


def compute_control_totals(entries: DataFrame) -> DataFrame:
    """Compute row counts and total amounts of the stored entries per month and currency.

    Distinct ids are counted exactly, by counting the set bits in 64-bit id bitmaps.
    """
    keys = (MONTH_COLUMN, "currency_code")
    id_counts = build_id_bitmap(entries, "journal_entry_id", keys).select(
        *keys, bit_count("_bits").alias("distinct_entries")
    )
    totals = entries.groupBy(*keys).agg(
        count("*").alias("row_count"),
        expr("count_if(posting_type_code IS NULL OR cost_centre_code IS NULL)").alias(
            "unlabelled_rows"
        ),
        exact_sum("amount").alias("total"),
    )
    return combine_totals([totals, id_counts], keys).selectExpr(
        *keys,
        "row_count",
        "distinct_entries",
        "unlabelled_rows",
        "double(total) AS total_amount",
    )


def silver_monthly_backfill(
    spark: SparkSession,
    source: str,
    layers: Layers | None = None,
    months_at_once: int = MONTHS_PER_BATCH,
) -> DataFrame:
    """Backfill the enriched journal by month, resuming any interrupted run, and return control totals."""
    layers = layers or Layers.trial()
    backfill(layers, read_ledger_tables(spark, source), months_at_once)
    return compute_control_totals(monthly_table(layers).read(spark))


def _stage_entries_by_month(
    layers: Layers, entries: DataFrame, row_counts: Mapping[str, int]
) -> PublishedTable:
    """Stage complete entries for the months in ``row_counts``, reusing an earlier run's data if the counts match."""
    table = PublishedTable(
        layers.silver, "journal_entry_monthly_input", ENTRY_MONTH_SQL
    )
    if not row_counts.items() <= table.marks(entries.sparkSession).items():
        with session_defaults(entries.sparkSession, LARGE_TASK_SETTINGS):
            table.replace(
                filter_complete_entries(filter_by_months(entries, list(row_counts))),
                marks=row_counts,
            )
    return table


def _store(layers: Layers, ledger: LedgerTables, month: str) -> None:
    """Overwrite a month, then mark it complete. If interrupted in between, the next run repeats the overwrite."""
    spark = ledger.entries.sparkSession
    monthly_table(layers).overwrite(with_month(enriched_entries(ledger)))
    make_folder(spark, f"{_progress_folder(spark, layers)}/{month}")
    log.info("Stored the month of %s", month)


def _progress_folder(spark: SparkSession, layers: Layers) -> str:
    return f"{layers.silver.folder(spark)}/_complete_months"


# DuckDB reference query for cross-checking results.
CONTROL_TOTALS_SQL = f"""{WITH_SILVER_SQL}
SELECT date_trunc('month', journal_date)::DATE AS month_start, currency_code, count(*) AS row_count,
       count(DISTINCT journal_entry_id) AS distinct_entries,
       count(*) FILTER (posting_type_code IS NULL OR cost_centre_code IS NULL) AS unlabelled_rows,
       sum(exact)::DOUBLE AS total_amount
FROM enriched GROUP BY ALL
"""
