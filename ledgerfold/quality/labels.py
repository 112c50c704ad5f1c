"""Diagnose label problems in gold: unresolved references, join fan-out and spelling variants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ledgerfold.functions.money import exact_sum
from ledgerfold.functions.text import normalize_label
from ledgerfold.layers.silver import (
    WITH_SILVER_SQL,
    filter_complete_entries,
    get_dimensions,
    build_weighted_entries,
    with_status,
)
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables
from ledgerfold.sources.schemas import Extract

LABEL_FIELDS = ("department", "posting_type_code", "currency_code")


def find_unresolved_references(ledger: LedgerTables) -> DataFrame:
    """Aggregate the complete entries whose posting type or cost centre has no active row, with the reason."""

    def check_dimension(extract: Extract, dim_df: DataFrame) -> DataFrame:
        return (
            with_status(
                filter_complete_entries(ledger.entries), extract, dim_df, "reason"
            )
            .filter("reason != 'active'")
            .groupBy(
                col(extract.id_column).alias("reference_id"), "currency_code", "reason"
            )
            .agg(
                count("*").alias("entry_count"),
                exact_sum("amount").cast("double").alias("total_amount"),
                F.min("journal_date").alias("first_date"),
                F.max("journal_date").alias("last_date"),
            )
            .select(lit(extract.name).alias("dimension_name"), "*")
        )

    return reduce(
        DataFrame.union,
        (
            check_dimension(dim.extract, dim_df)
            for dim, dim_df in get_dimensions(ledger)
        ),
    )


def measure_join_fanout(ledger: LedgerTables) -> DataFrame:
    """Measure the rows and amounts added by dimension joins, per id pair with multiple active row combinations."""
    return (
        build_weighted_entries(ledger)
        .filter("copies > 1")
        .groupBy("posting_type_id", "cost_centre_id", "currency_code", "copies")
        .agg(
            count("*").alias("entry_count"),
            expr("sum(copies - 1)").alias("extra_rows"),
            exact_sum("amount", "copies - 1").cast("double").alias("extra_amount"),
        )
    )


def find_spelling_variants(ledger: LedgerTables) -> DataFrame:
    """Find labels differing only in case, surrounding spaces or Unicode form, and suggest the most common spelling."""
    variant_window = Window.partitionBy("field_name", "normal_label")
    return (
        build_weighted_entries(ledger, *LABEL_FIELDS)
        .groupBy(*LABEL_FIELDS)
        .agg(F.sum("copies").alias("rows"))
        .unpivot("rows", list(LABEL_FIELDS), "field_name", "label")
        .filter("label IS NOT NULL")
        .groupBy("field_name", "label")
        .agg(F.sum("rows").alias("row_count"))
        .select(
            "field_name",
            "label",
            normalize_label("label").alias("normal_label"),
            "row_count",
        )
        .withColumn(
            "suggested_label",
            expr("min(struct(-row_count, label))").over(variant_window)["label"],
        )
        .withColumn("spellings", count("*").over(variant_window))
        .filter("spellings > 1")
        .drop("spellings")
    )


def unresolved_references(spark: SparkSession, source: str) -> DataFrame:
    """Report the missing, unknown or inactive posting type and cost centre references behind null labels in gold."""
    return find_unresolved_references(read_ledger_tables(spark, source))


def label_fanout_impact(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much duplicate active posting type and cost centre ids inflate the counts and totals in gold."""
    return measure_join_fanout(read_ledger_tables(spark, source))


def label_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find spelling variants that split one department, posting type or currency across multiple gold groups."""
    return find_spelling_variants(read_ledger_tables(spark, source))


# DuckDB reference queries for cross-checking results.
UNRESOLVED_SQL = WITH_SILVER_SQL + " UNION ALL ".join(f"""
    SELECT '{table}' AS dimension_name, {table}_id AS reference_id, currency_code,
           any_value(CASE WHEN {table}_id IS NULL THEN 'missing'
                          WHEN {table}_id IN (SELECT {table}_id FROM {table}) THEN 'inactive'
                          ELSE 'unknown' END) AS reason,
           count(*) AS entry_count, sum(exact)::DOUBLE AS total_amount,
           min(journal_date) AS first_date, max(journal_date) AS last_date
    FROM complete ANTI JOIN (FROM {table} WHERE is_active) USING ({table}_id)
    GROUP BY ALL""" for table in ("posting_type", "cost_centre"))

FANOUT_SQL = f"""{WITH_SILVER_SQL}
SELECT posting_type_id, cost_centre_id, currency_code, labelled // entries AS copies, entries AS entry_count,
       labelled - entries AS extra_rows, added::DOUBLE AS extra_amount
FROM (
    SELECT posting_type_id, cost_centre_id, currency_code, count(*) FILTER (side = -1) AS entries,
           count(*) FILTER (side = 1) AS labelled, sum(if(side = 1, exact, -exact)) AS added
    FROM (SELECT *, -1 AS side FROM complete UNION ALL BY NAME SELECT *, 1 AS side FROM enriched)
    GROUP BY ALL
)
WHERE labelled > entries
"""

SPELLING_VARIANTS_SQL = f"""{WITH_SILVER_SQL}, labels AS (
    SELECT field_name, label, lower(trim(nfc_normalize(label), ' ')) AS normal_label, count(*) AS row_count
    FROM enriched UNPIVOT (label FOR field_name IN ({", ".join(LABEL_FIELDS)}))
    GROUP BY ALL
)
SELECT *, first(label) OVER (PARTITION BY field_name, normal_label ORDER BY row_count DESC, label) AS suggested_label
FROM labels
QUALIFY count(*) OVER (PARTITION BY field_name, normal_label) > 1
"""
