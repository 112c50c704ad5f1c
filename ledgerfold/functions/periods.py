"""Helpers for accounting periods (calendar months)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, to_date, trunc

MONTH_COLUMN = "month_start"

# SQL expression for an entry's month.
ENTRY_MONTH_SQL = "trunc(journal_date, 'month')"

# Default as-of date for ageing jobs.
YEAR_END = date(2025, 12, 31)

# Default cutoff date (exclusive) for model training data.
LAST_QUARTER_START = date(2025, 10, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in ledger time. A plain literal would be shifted by the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(date_col: str = "journal_date") -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(to_date(date_col), "month").alias(MONTH_COLUMN)


def with_month(df: DataFrame, date_col: str = "journal_date") -> DataFrame:
    """Add the partition column used by monthly tables."""
    return df.withColumn(MONTH_COLUMN, month_start(date_col))
