"""Streaming ingestion of raw journal entries into the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerfold.functions.periods import MONTH_COLUMN, with_month
from ledgerfold.operators.id_sets import build_id_bitmap, members
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.pruning import build_id_range_filter, partition_values
from ledgerfold.session import LARGE_TASK_SETTINGS, run_concurrently, session_defaults
from ledgerfold.sources import landing
from ledgerfold.sources.extracts import stream_extract
from ledgerfold.sources.namespaces import Layers
from ledgerfold.sources.schemas import JOURNAL_ENTRY, JOURNAL_LANDING
from ledgerfold.sources.tables import Table
from ledgerfold.streaming.sinks import run_stream
from ledgerfold.workspace import cached


def ingest_tables(layers: Layers) -> tuple[Table, Table]:
    """Return the typed entry table and the quarantine table, partitioned by journal and receipt month respectively."""
    entry_table = Table(layers.bronze, "ingested_entry", MONTH_COLUMN)
    return entry_table, Table(layers.bronze, "ingested_entry_quarantine", MONTH_COLUMN)


def ingest(layers: Layers, landing_df: DataFrame) -> None:
    """Deduplicate the ``landing_df`` stream, appending valid rows to bronze and invalid rows to quarantine.

    Each micro-batch appends only rows not already stored. This handles both resent rows, however late, and replayed
    batches.
    """
    entry_table, quarantine_table = ingest_tables(layers)

    def get_valid_rows(df: DataFrame) -> DataFrame:
        return with_month(landing.get_accepted_rows(df).select(*JOURNAL_ENTRY.columns))

    def get_invalid_rows(df: DataFrame) -> DataFrame:
        return with_month(landing.get_rejected_rows(df), "received_at")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: _append_missing(
                entry_table, get_valid_rows(batch_df), JOURNAL_ENTRY.columns
            ),
            lambda: _append_missing(
                quarantine_table, get_invalid_rows(batch_df), ["landing_id"]
            ),
        )

    for table, df in (
        (entry_table, get_valid_rows(landing_df)),
        (quarantine_table, get_invalid_rows(landing_df)),
    ):
        table.create_like(df)
    with session_defaults(landing_df.sparkSession, LARGE_TASK_SETTINGS):
        run_stream(
            landing_df.sparkSession,
            landing_df.writeStream.foreachBatch(write_batch),
            entry_table,
        )


def stream_bronze_ingest(
    spark: SparkSession, source: str, layers: Layers | None = None
) -> DataFrame:
    """Stream landing files into bronze, dropping duplicates and quarantining invalid rows, and return the entries."""
    layers = layers or Layers.trial()
    ingest(layers, stream_extract(spark, source, JOURNAL_LANDING))
    entry_table, _ = ingest_tables(layers)
    return entry_table.read(spark).drop(MONTH_COLUMN)


def _append_missing(table: Table, df: DataFrame, key_columns: Sequence[str]) -> None:
    """Append the distinct rows of ``df`` whose keys are not already in ``table``.

    The first key column must be an ID, which is used with the month partitions to prune the scan of existing rows.
    Writes are range-partitioned so that each new file covers one ID range, which keeps that pruning effective.
    """

    def append(new_df: DataFrame) -> None:
        table.append(new_df.repartitionByRange(MONTH_COLUMN, *key_columns))

    if not table.has_partitions(df.sparkSession):
        append(df.distinct())
        return
    with cached(df):
        pruning_filter = col(MONTH_COLUMN).isin(
            partition_values(df, MONTH_COLUMN)
        ) & build_id_range_filter(df, key_columns[0])
        existing_df = (
            table.read(df.sparkSession).filter(pruning_filter).select(*key_columns)
        )
        candidates_df = members(
            existing_df, key_columns[0], build_id_bitmap(df, key_columns[0])
        )
        append(lookup(df.distinct(), candidates_df, key_columns, "left_anti"))


# Equivalent DuckDB query, used to cross-check the results.
INGESTED_ENTRIES_SQL = f"""
SELECT DISTINCT {", ".join(JOURNAL_ENTRY.columns)} FROM ({landing.VALIDATED_SQL}) WHERE bad_field IS NULL
"""
