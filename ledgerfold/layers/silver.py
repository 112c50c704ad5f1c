"""Silver layer: active dimension rows, complete entries, and the enriched entries that join them.

Bronze has no primary keys and silver does not enforce any. Duplicate rows are kept, and a dimension id with several
active rows causes join fan-out; the jobs in :mod:`ledgerfold.quality` report where that happens.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, expr, lit

from ledgerfold.operators.joins import lookup
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables, read_extract
from ledgerfold.sources.schemas import COST_CENTRE, JOURNAL_ENTRY, POSTING_TYPE, Extract

# The bronze-to-silver filter condition for each table.
FILTER_CONDITIONS = {
    POSTING_TYPE.name: "is_active",
    COST_CENTRE.name: "is_active",
    JOURNAL_ENTRY.name: "amount IS NOT NULL",
}


class Dimension(NamedTuple):
    """A dimension table that entries reference by id, and the label columns it provides."""

    extract: Extract
    labels: tuple[str, ...]


POSTING_TYPES = Dimension(
    POSTING_TYPE, ("posting_type_code", "posting_type_description")
)
COST_CENTRES = Dimension(
    COST_CENTRE, ("cost_centre_code", "cost_centre_name", "department")
)

# Join order. Only the cost centre join may need a shuffle, so it runs first, while the entries have the fewest columns.
DIMENSIONS = (COST_CENTRES, POSTING_TYPES)

ENRICHED_COLUMNS = (
    "journal_entry_id",
    "journal_date",
    "amount",
    "currency_code",
    "description",
    *POSTING_TYPES.labels,
    *COST_CENTRES.labels,
    "created_date",
    "modified_date",
)


def cleanse(extract: Extract, df: DataFrame) -> DataFrame:
    """Apply the silver filter to a bronze table and select only its declared columns."""
    return df.filter(FILTER_CONDITIONS[extract.name]).select(*extract.columns)


def filter_complete_entries(entries: DataFrame) -> DataFrame:
    """Return the entries with a non-null amount."""
    return cleanse(JOURNAL_ENTRY, entries)


def get_dimensions(books: LedgerTables) -> list[tuple[Dimension, DataFrame]]:
    """Pair each dimension with its raw DataFrame."""
    return list(zip(DIMENSIONS, (books.cost_centres, books.posting_types)))


def enriched_entries(books: LedgerTables) -> DataFrame:
    """Join complete entries, batch or streaming, to the labels of their active posting type and cost centre.

    Dimensions are filtered before the joins, so an entry with a null, unknown or inactive id is kept with null labels.
    Spark broadcasts small dimension tables. For larger ones it shuffles, and splits skewed keys across tasks.
    """
    df = filter_complete_entries(books.entries)
    for (extract, labels), dim_df in get_dimensions(books):
        df = df.join(
            cleanse(extract, dim_df).select(extract.id_column, *labels),
            extract.id_column,
            "left",
        )
    return df.select(*ENRICHED_COLUMNS)


def build_weighted_entries(books: LedgerTables, *columns: str) -> DataFrame:
    """Return complete entries with the labels in ``columns`` and ``copies``, the enriched row count each represents.

    This is the input for aggregations. Dimension rows with the same id and requested labels are counted before the
    join, so a heavily duplicated id increases a weight instead of causing join fan-out.
    """
    df = filter_complete_entries(books.entries).withColumn(
        "copies", lit(1).cast("bigint")
    )
    for (extract, labels), dim_df in get_dimensions(books):
        join_key = extract.id_column
        selected = [label for label in labels if label in columns]
        counts = (
            cleanse(extract, dim_df)
            .groupBy(join_key, *selected)
            .agg(count("*").alias("matches"))
        )
        df = (
            df.join(counts, join_key, "left")
            if selected
            else lookup(df, counts.filter("matches > 1"), [join_key])
        )
        df = df.withColumn("copies", expr("copies * coalesce(matches, 1)")).drop(
            "matches"
        )
    return df


def with_status(
    entries: DataFrame, extract: Extract, dim_df: DataFrame, output_column: str
) -> DataFrame:
    """Add the status of each entry's dimension id: ``active``, ``inactive``, ``unknown`` or ``missing``."""
    join_key = extract.id_column
    active_flags = dim_df.groupBy(join_key).agg(bool_or("is_active").alias("_active"))
    status = expr(
        f"CASE WHEN _active THEN 'active' WHEN NOT _active THEN 'inactive' WHEN {join_key} IS NULL THEN 'missing'"
        " ELSE 'unknown' END"
    )
    return (
        lookup(entries, active_flags, [join_key])
        .withColumn(output_column, status)
        .drop("_active")
    )


def silver_posting_type(spark: SparkSession, source: str) -> DataFrame:
    """Return the active posting types."""
    return cleanse(POSTING_TYPE, read_extract(spark, source, POSTING_TYPE))


def silver_cost_centre(spark: SparkSession, source: str) -> DataFrame:
    """Return the active cost centres."""
    return cleanse(COST_CENTRE, read_extract(spark, source, COST_CENTRE))


def silver_journal_entry(spark: SparkSession, source: str) -> DataFrame:
    """Return the journal entries with a non-null amount."""
    return filter_complete_entries(read_extract(spark, source, JOURNAL_ENTRY))


def silver_journal_entry_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Return every complete entry with its posting type and cost centre labels."""
    return enriched_entries(read_ledger_tables(spark, source))


# DuckDB reference queries.
ACTIVE_POSTING_TYPES_SQL = "SELECT * FROM posting_type WHERE is_active"
ACTIVE_COST_CENTRES_SQL = "SELECT * FROM cost_centre WHERE is_active"
COMPLETE_ENTRIES_SQL = "SELECT * FROM journal_entry WHERE amount IS NOT NULL"

# CTEs shared by other reference queries: `complete` and `enriched`, where `exact` holds the amount as a decimal.
WITH_SILVER_SQL = f"""
WITH complete AS (
    SELECT *, amount::VARCHAR::DECIMAL(38, 4) AS exact FROM ({COMPLETE_ENTRIES_SQL})
), enriched AS (
    SELECT complete.*, posting_type_code, posting_type_description, cost_centre_code, cost_centre_name, department
    FROM complete
    LEFT JOIN ({ACTIVE_POSTING_TYPES_SQL}) USING (posting_type_id)
    LEFT JOIN ({ACTIVE_COST_CENTRES_SQL}) USING (cost_centre_id)
)"""

ENRICHED_ENTRIES_SQL = (
    f"{WITH_SILVER_SQL} SELECT {', '.join(ENRICHED_COLUMNS)} FROM enriched"
)
