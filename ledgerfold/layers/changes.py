"""Resolve the current row of each entry, by deduplicating the raw journal or applying a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from ledgerfold.functions.periods import month_start
from ledgerfold.operators.id_sets import (
    build_id_bitmap,
    find_candidate_duplicates,
    members,
    exclude_ids,
)
from ledgerfold.operators.pruning import build_id_range_filter, partition_values
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY, Extract
from ledgerfold.workspace import materialize

ENTRY_ID = JOURNAL_ENTRY.id_column


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the entire change row with the highest ``change_id`` for each entry, regardless of timestamps."""
    value_columns = [column for column in changes.columns if column != ENTRY_ID]
    latest = changes.groupBy(ENTRY_ID).agg(
        max_by(struct(*value_columns), "change_id").alias("latest")
    )
    return latest.select(ENTRY_ID, "latest.*")


class ChangeFeed:
    """A batch of changes to upsert into the journal."""

    def __init__(self, changes: DataFrame) -> None:
        self._changes = changes
        # Materialize the id set so that Spark can tell whether it is small enough to broadcast.
        self._ids = materialize(build_id_bitmap(changes, ENTRY_ID))

    def replaced(self, entries: DataFrame) -> DataFrame:
        """Return the rows of ``entries`` whose id has a change. Id ranges without changes are pruned from the scan."""
        return members(
            entries.filter(build_id_range_filter(self._changes, ENTRY_ID)),
            ENTRY_ID,
            self._ids,
        )

    def applied(self, entries: DataFrame) -> DataFrame:
        """Upsert each id's latest change into ``entries``, replacing all its rows. Columns a change lacks are null."""
        unchanged = exclude_ids(entries, ENTRY_ID, self._ids)
        return unchanged.unionByName(
            get_latest_changes(self._changes), allowMissingColumns=True
        ).select(*entries.columns)

    def months(self, entries: DataFrame) -> list[str]:
        """Return the affected month partitions: those of the replaced rows and those of the latest changes."""
        old_dates = self.replaced(entries).select("journal_date")
        new_dates = get_latest_changes(
            self._changes.select(ENTRY_ID, "change_id", "journal_date")
        ).select("journal_date")
        return partition_values(old_dates.union(new_dates), month_start())


def get_latest_rows(extract: Extract, df: DataFrame) -> DataFrame:
    """Return the last modified row per id, with ``row_count``. Ties go to the highest-sorting row, nulls lowest."""
    tiebreak_columns = [
        column
        for column in extract.columns
        if column not in (extract.id_column, "modified_date")
    ]
    latest = df.groupBy(extract.id_column).agg(
        F.max(struct("modified_date", *tiebreak_columns)).alias("newest"),
        count("*").alias("row_count"),
    )
    return latest.select(extract.id_column, "newest.*", "row_count").select(
        *extract.columns, "row_count"
    )


def get_current_rows(entries: DataFrame) -> DataFrame:
    """Deduplicate the journal using :func:`get_latest_rows`.

    Nearly all ids are unique, so a scan of the id column finds candidate duplicates and only those rows are compared.
    """
    candidate_ids = materialize(find_candidate_duplicates(entries, ENTRY_ID))
    unique_rows = exclude_ids(entries, ENTRY_ID, candidate_ids).selectExpr(
        *JOURNAL_ENTRY.columns, "1L AS row_count"
    )
    return unique_rows.union(
        get_latest_rows(JOURNAL_ENTRY, members(entries, ENTRY_ID, candidate_ids))
    )


def journal_entry_latest(spark: SparkSession, source: str) -> DataFrame:
    """Reduce the raw journal, which contains duplicates and corrections, to one current row per entry."""
    return get_current_rows(read_extract(spark, source, JOURNAL_ENTRY))


# DuckDB reference queries.
CURRENT_ROWS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY journal_entry_id) AS row_count
FROM journal_entry
QUALIFY row_number() OVER (
    PARTITION BY journal_entry_id
    ORDER BY {", ".join(f"{column} DESC NULLS LAST" for column in ("modified_date", *JOURNAL_ENTRY.columns))}
) = 1
"""

CHANGED_JOURNAL_SQL = """
SELECT * FROM journal_entry ANTI JOIN journal_entry_change USING (journal_entry_id)
UNION ALL
SELECT * EXCLUDE (change_id, received_at) FROM journal_entry_change
QUALIFY row_number() OVER (PARTITION BY journal_entry_id ORDER BY change_id DESC) = 1
"""
