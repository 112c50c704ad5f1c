"""Incremental streaming updates to the silver and gold layers, using the same models as the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.functions.periods import MONTH_COLUMN
from ledgerfold.layers import gold
from ledgerfold.layers.silver import enriched_entries
from ledgerfold.operators.pruning import partition_values
from ledgerfold.sources.extracts import LedgerTables, read_extract, stream_extract
from ledgerfold.sources.namespaces import Layers
from ledgerfold.sources.published import PublishedTable
from ledgerfold.sources.schemas import COST_CENTRE, JOURNAL_ENTRY, POSTING_TYPE
from ledgerfold.sources.tables import Table
from ledgerfold.streaming.sinks import LAST_BATCH, run_stream, run_once_per_batch
from ledgerfold.workspace import cached


def enriched_table(layers: Layers) -> Table:
    """Return the live silver table of enriched entries."""
    return Table(layers.silver, "journal_entry_enriched_live")


def summary_table(layers: Layers) -> PublishedTable:
    """Return the live gold summary table."""
    return PublishedTable(layers.gold, "journal_summary_live", MONTH_COLUMN)


def stream_ledger_tables(spark: SparkSession, source: str) -> LedgerTables:
    """Read journal entries as a stream, with posting types and cost centres as static dimensions."""
    dimensions = (
        read_extract(spark, source, extract) for extract in (POSTING_TYPE, COST_CENTRE)
    )
    return LedgerTables(*dimensions, stream_extract(spark, source, JOURNAL_ENTRY))


def append_enriched(layers: Layers, ledger: LedgerTables) -> None:
    """Enrich and append streamed entries. The file sink's metadata log hides output from interrupted batches."""
    spark = ledger.entries.sparkSession
    table = enriched_table(layers)
    enriched_df = enriched_entries(ledger)
    table.create_like(enriched_df)
    run_stream(
        spark,
        enriched_df.writeStream.format(layers.silver.table_format).option(
            "path", table.path(spark)
        ),
        table,
    )


def maintain_summary(layers: Layers, ledger: LedgerTables) -> None:
    """Merge each micro-batch's metrics into the affected month partitions of the summary table.

    Each micro-batch is aggregated as a batch query. Unlike a stateful stream, this lets Spark split a skewed cost centre.
    """
    table = summary_table(layers)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            gold.format_for_storage(
                gold.compute_daily_metrics(ledger._replace(entries=batch_df))
            )
        ) as metrics_df:
            months = partition_values(metrics_df, MONTH_COLUMN)
            combined_df = metrics_df.unionByName(
                table.read(batch_df.sparkSession, months)
            )
            merged_df = gold.format_for_storage(
                combined_df.groupBy(*gold.SUMMARY_KEYS).agg(*gold.metric_merge_exprs())
            )
            table.replace_parts(
                merged_df.hint("rebalance", MONTH_COLUMN),
                months,
                {LAST_BATCH: batch_id},
            )

    table.create_like(gold.format_for_storage(gold.compute_daily_metrics(ledger)))
    run_once_per_batch(ledger.entries, table, merge_batch)


def stream_silver_enriched(
    spark: SparkSession, source: str, layers: Layers | None = None
) -> DataFrame:
    """Enrich streamed journal entries, append them to a silver table, and return its contents."""
    layers = layers or Layers.trial()
    append_enriched(layers, stream_ledger_tables(spark, source))
    return enriched_table(layers).read(spark)


def stream_gold_summary(
    spark: SparkSession, source: str, layers: Layers | None = None
) -> DataFrame:
    """Incrementally update the gold summary from streamed entries, including backdated ones, and return it."""
    layers = layers or Layers.trial()
    maintain_summary(layers, stream_ledger_tables(spark, source))
    return gold.format_summary(summary_table(layers).read(spark))
