"""Batch-load untyped entries into bronze and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.layers.bronze import LoadError
from ledgerfold.session import run_concurrently
from ledgerfold.sources import landing
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.namespaces import Layers
from ledgerfold.sources.published import PublishedTable
from ledgerfold.sources.schemas import JOURNAL_ENTRY, JOURNAL_LANDING


def landing_tables(layers: Layers) -> tuple[PublishedTable, PublishedTable]:
    """Return the typed table and the quarantine table for the batch load."""
    return PublishedTable(layers.bronze, "landed_entry"), PublishedTable(
        layers.bronze, "landed_entry_quarantine"
    )


def load_landed(layers: Layers, landing_df: DataFrame) -> None:
    """Overwrite the typed and quarantine tables, and reconcile their row counts with the input."""
    spark = landing_df.sparkSession
    typed_table, quarantine_table = landing_tables(layers)

    def write_and_count(table: PublishedTable, df: DataFrame) -> int:
        table.replace(df)
        return table.read(spark).count()

    layers.bronze.create(spark)
    accepted_count, rejected_count, input_count = run_concurrently(
        spark,
        lambda: write_and_count(typed_table, landing.get_accepted_rows(landing_df)),
        lambda: write_and_count(
            quarantine_table, landing.get_rejected_rows(landing_df)
        ),
        landing_df.count,
    )
    if accepted_count + rejected_count != input_count:
        raise LoadError(
            f"{input_count} rows landed, but {accepted_count} were stored and {rejected_count} quarantined."
        )


def landing_typed_load(
    spark: SparkSession, source: str, layers: Layers | None = None
) -> DataFrame:
    """Cast landed entries to the journal schema, quarantine invalid rows, and report the outcome for each row."""
    layers = layers or Layers.trial()
    load_landed(layers, read_extract(spark, source, JOURNAL_LANDING))
    typed_df, quarantine_df = (table.read(spark) for table in landing_tables(layers))
    outcomes = typed_df.unionByName(
        quarantine_df.select("landing_id", "bad_field"), allowMissingColumns=True
    )
    return outcomes.select("landing_id", "bad_field", *JOURNAL_ENTRY.columns)


# DuckDB reference query for cross-checking results.
LANDING_OUTCOMES_SQL = (
    f"SELECT * EXCLUDE (source_system, received_at) FROM ({landing.VALIDATED_SQL})"
)
