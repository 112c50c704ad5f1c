"""Freshness checks for the source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from ledgerfold.functions.periods import timestamp_ntz_literal
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables
from ledgerfold.sources.schemas import BRONZE_EXTRACTS

CHECK_TIME = datetime(2026, 1, 1)


def check_freshness(ledger: LedgerTables, checked_at: datetime) -> DataFrame:
    """Return each table's latest change as of ``checked_at``, its age, and counts of undated and future-dated rows."""
    check_time = timestamp_ntz_literal(checked_at)
    changed_at = coalesce("modified_date", "created_date")
    return ledger.per_table(
        lambda _, df: df.agg(
            count("*").alias("row_count"),
            count_if(changed_at.isNull()).alias("undated_rows"),
            count_if(changed_at > check_time).alias("future_rows"),
            F.max(when(changed_at <= check_time, changed_at)).alias("last_change"),
        )
    ).withColumn("age_seconds", (check_time - col("last_change")).cast("bigint"))


def source_freshness(
    spark: SparkSession, source: str, checked_at: datetime = CHECK_TIME
) -> DataFrame:
    """Report the time since each source table last changed, as of ``checked_at``."""
    return check_freshness(read_ledger_tables(spark, source), checked_at)


# DuckDB reference query for cross-checking results.
FRESHNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{extract.name}' AS table_name, count(*) AS row_count, count(*) - count(changed) AS undated_rows,
               count(*) FILTER (changed > '{CHECK_TIME}') AS future_rows,
               max(changed) FILTER (changed <= '{CHECK_TIME}') AS last_change,
               date_sub('second', last_change, TIMESTAMP '{CHECK_TIME}') AS age_seconds
        FROM (SELECT coalesce(modified_date, created_date) AS changed FROM {extract.name})"""
    for extract in BRONZE_EXTRACTS
)
