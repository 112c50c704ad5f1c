"""Export the gold summary as CSV files partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.functions.periods import MONTH_COLUMN, with_month
from ledgerfold.layers.gold import journal_summary
from ledgerfold.sources.csv_files import read_csv, write_csv
from ledgerfold.sources.extracts import read_ledger_tables
from ledgerfold.workspace import new_path

EXPORT_NAME = "journal_summary_csv"


def export_summary(summary: DataFrame, folder: str) -> DataFrame:
    """Export ``summary`` and return it as read back from the files.

    The export uses a dedicated subfolder of ``folder``, so overwriting it cannot affect other files there.
    """
    path = f"{str(folder).rstrip('/')}/{EXPORT_NAME}"
    write_csv(with_month(summary), path, folder_per=MONTH_COLUMN)
    return read_csv(summary.sparkSession, path, summary.schema)


def gold_export_csv(spark: SparkSession, source: str, folder: str = "") -> DataFrame:
    """Export the gold summary as CSV partitioned by month, and read it back. ``folder`` defaults to a scratch path."""
    return export_summary(
        journal_summary(read_ledger_tables(spark, source)), folder or new_path(spark)
    )
