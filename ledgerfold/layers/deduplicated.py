"""Gold summary computed from bronze tables deduplicated by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.layers.changes import get_current_rows, get_latest_rows
from ledgerfold.layers.gold import JOURNAL_SUMMARY_SQL, journal_summary
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables
from ledgerfold.sources.schemas import BRONZE_EXTRACTS, COST_CENTRE, POSTING_TYPE
from ledgerfold.workspace import materialize


def deduplicate_books(tables: LedgerTables) -> LedgerTables:
    """Keep only the last modified row per id in each table, even if that row is inactive or has no amount.

    Cost centres are materialized because Spark cannot split a skewed key in a join that reuses the aggregation shuffle.
    """
    return LedgerTables(
        get_latest_rows(POSTING_TYPE, tables.posting_types).drop("row_count"),
        materialize(
            get_latest_rows(COST_CENTRE, tables.cost_centres).drop("row_count")
        ),
        get_current_rows(tables.entries).drop("row_count"),
    )


def gold_deduplicated_summary(spark: SparkSession, source: str) -> DataFrame:
    """Build the gold summary counting each entry once, using its current row and current labels."""
    return journal_summary(deduplicate_books(read_ledger_tables(spark, source)))


# DuckDB reference query.
_LATEST_ROWS_SQL = ", ".join(f"""{extract.name} AS (
        SELECT DISTINCT ON ({extract.id_column}) * FROM {extract.name}
        ORDER BY {", ".join(f"{column} DESC NULLS LAST" for column in ("modified_date", *extract.columns))}
    )""" for extract in BRONZE_EXTRACTS)

DEDUPLICATED_SUMMARY_SQL = (
    f"WITH {_LATEST_ROWS_SQL} SELECT * FROM ({JOURNAL_SUMMARY_SQL})"
)
