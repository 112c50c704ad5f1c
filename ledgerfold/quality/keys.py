"""Checks for duplicate ids and gaps in entry ids. Bronze has no key constraints, so nothing else detects them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    shiftright,
    sort_array,
    struct,
    try_add,
)

from ledgerfold.layers.silver import FILTER_CONDITIONS
from ledgerfold.operators.id_sets import (
    build_id_bitmap,
    find_candidate_duplicates,
    members,
    bitmap_to_ranges,
)
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables, read_extract
from ledgerfold.sources.schemas import BRONZE_EXTRACTS, JOURNAL_ENTRY, Extract
from ledgerfold.workspace import materialize

# Sizes of the nested id blocks, as powers of two. There are at most 2^13 blocks of the largest size.
_BLOCK_BITS = (17, 34, 51)


def repeated_ids(extract: Extract, rows: DataFrame) -> DataFrame:
    """Return duplicate ids with their counts of total rows, distinct rows and rows that pass the silver filter."""
    return (
        rows.groupBy(*extract.columns)
        .agg(count("*").alias("copies"))
        .groupBy(col(extract.id_column).alias("id_value"))
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            expr(f"sum(IF({FILTER_CONDITIONS[extract.name]}, copies, 0))").alias(
                "silver_rows"
            ),
        )
        .filter("row_count > 1")
    )


def find_duplicate_ids(ledger: LedgerTables) -> DataFrame:
    """Find duplicate ids in all three tables. An id-only scan first filters out nearly all journal rows."""
    key = JOURNAL_ENTRY.id_column
    candidates = members(
        ledger.entries, key, materialize(find_candidate_duplicates(ledger.entries, key))
    )
    return ledger._replace(entries=candidates).per_table(repeated_ids)


def find_id_gaps(df: DataFrame, id_col: str) -> DataFrame:
    """Return the ranges of integers missing between the minimum and maximum of ``id_col``.

    Gaps are found within blocks of ids, then between the blocks within larger blocks, and so on, which limits each
    window partition to 2^17 rows. ``missing_count`` is null if the gap size overflows 64 bits.
    """
    id_ranges = bitmap_to_ranges(build_id_bitmap(df, id_col))
    lagged_dfs = []
    for bits in _BLOCK_BITS:
        block = shiftright("first_id", bits).alias("block")
        block_window = Window.partitionBy("block").orderBy("first_id")
        blocks = id_ranges.select("first_id", "last_id", block).repartition("block")
        lagged_dfs.append(
            blocks.select(
                "first_id", lag("last_id").over(block_window).alias("id_before")
            )
        )
        id_ranges = blocks.groupBy("block").agg(
            F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
        )

    top_level = id_ranges.agg(
        sort_array(collect_list(struct("first_id", "last_id"))).alias("spans")
    )
    lagged_dfs.append(
        top_level.selectExpr(
            "inline(arrays_zip(spans.first_id, array_prepend(spans.last_id, NULL)))"
        )
    )
    return (
        reduce(DataFrame.union, lagged_dfs)
        .withColumn("gap_start", try_add("id_before", lit(1)))
        .filter("gap_start < first_id")
        .selectExpr(
            "gap_start",
            "first_id - 1 AS gap_end",
            "try_subtract(first_id, gap_start) AS missing_count",
        )
    )


def bronze_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the ids that occur more than once in each raw table."""
    return find_duplicate_ids(read_ledger_tables(spark, source))


def entry_id_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List the ranges of entry ids that are missing from the journal."""
    return find_id_gaps(
        read_extract(spark, source, JOURNAL_ENTRY), JOURNAL_ENTRY.id_column
    )


# DuckDB reference queries for cross-checking results.
DUPLICATE_IDS_SQL = " UNION ALL ".join(
    f"""SELECT '{extract.name}' AS table_name, {extract.id_column} AS id_value, count(*) AS row_count,
               count(DISTINCT whole_row) AS distinct_rows, count(*) FILTER ({FILTER_CONDITIONS[extract.name]}) AS silver_rows
        FROM {extract.name} whole_row GROUP BY {extract.id_column} HAVING count(*) > 1"""
    for extract in BRONZE_EXTRACTS
)

ID_GAPS_SQL = """
SELECT id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - gap_start AS missing_count
FROM (SELECT journal_entry_id AS id, lead(id) OVER (ORDER BY id) AS next_id FROM journal_entry GROUP BY id)
WHERE next_id - 1 > id
"""
