"""Point-in-time gold summary, used to reproduce previously issued reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from ledgerfold.functions.periods import timestamp_ntz_literal
from ledgerfold.layers.changes import CHANGED_JOURNAL_SQL, ENTRY_ID, ChangeFeed
from ledgerfold.layers.gold import JOURNAL_SUMMARY_SQL, journal_summary
from ledgerfold.operators.id_sets import build_id_bitmap, exclude_ids
from ledgerfold.sources.extracts import read_ledger_tables, read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY_CHANGE

KNOWN_AT = datetime(2026, 1, 15)


def get_entries_known_at(
    entries: DataFrame, changes: DataFrame, known_at: datetime
) -> DataFrame:
    """Return entries created by ``known_at`` (or with a null creation date), applying the changes received by then.

    A row modified after the cutoff is excluded if its entry has a row that was known at the cutoff. Otherwise it is
    kept, because it was updated in place and there is no earlier version to restore.
    """
    cutoff = timestamp_ntz_literal(known_at)
    received_changes = changes.filter(col("received_at") <= cutoff)
    created_entries = entries.filter(
        isnull("created_date") | (col("created_date") <= cutoff)
    )
    is_modified_later = coalesce(col("modified_date") > cutoff, lit(False))
    known = created_entries.filter(~is_modified_later)
    updated_in_place = exclude_ids(
        created_entries.filter(is_modified_later),
        ENTRY_ID,
        build_id_bitmap(known, ENTRY_ID),
    )
    return ChangeFeed(received_changes).applied(known.union(updated_in_place))


def gold_summary_as_known(
    spark: SparkSession, source: str, known_at: datetime = KNOWN_AT
) -> DataFrame:
    """Build the gold summary from the entries and corrections known at ``known_at``."""
    tables = read_ledger_tables(spark, source)
    changes = read_extract(spark, source, JOURNAL_ENTRY_CHANGE)
    return journal_summary(
        tables._replace(entries=get_entries_known_at(tables.entries, changes, known_at))
    )


# DuckDB reference query.
KNOWN_SUMMARY_SQL = f"""
WITH known AS (
    WITH journal_entry AS (
        FROM journal_entry WHERE (created_date > '{KNOWN_AT}') IS NOT TRUE
        QUALIFY rank() OVER (PARTITION BY journal_entry_id ORDER BY (modified_date > '{KNOWN_AT}') IS TRUE) = 1
    ), journal_entry_change AS (FROM journal_entry_change WHERE received_at <= '{KNOWN_AT}')
    {CHANGED_JOURNAL_SQL}
)
SELECT * FROM (WITH journal_entry AS (FROM known) SELECT * FROM ({JOURNAL_SUMMARY_SQL}))
"""
