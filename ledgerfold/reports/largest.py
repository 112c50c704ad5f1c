"""Top-N reports: the largest gold totals and the top cost centres by gross amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from ledgerfold.functions.money import exact_sum
from ledgerfold.layers.gold import SUMMARY_KEYS, compute_daily_metrics
from ledgerfold.layers.silver import (
    WITH_SILVER_SQL,
    enriched_entries,
    build_weighted_entries,
)
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.pruning import partition_values
from ledgerfold.operators.ranking import top_n_per_group
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables
from ledgerfold.workspace import materialize

TOP_N_GROUPS = 10
TOP_N_CENTRES = 5


def drill_through(tables: LedgerTables, places: int) -> DataFrame:
    """Return the enriched rows of the top gold groups by absolute total in each currency, including ties.

    Entries are filtered to those groups' dates before enrichment.
    """
    top_groups_df = materialize(
        top_n_per_group(
            compute_daily_metrics(tables),
            ["currency_code"],
            F.abs("exact_total"),
            places,
            "group_rank",
        ).select(
            *SUMMARY_KEYS,
            "group_rank",
            col("exact_total").cast("double").alias("group_total"),
        )
    )
    candidates_df = tables.entries.filter(
        col("journal_date").isin(partition_values(top_groups_df, "journal_date"))
    )
    detail_df = lookup(
        enriched_entries(tables._replace(entries=candidates_df)),
        top_groups_df,
        SUMMARY_KEYS,
        "inner",
    )
    return detail_df.select(
        *top_groups_df.columns,
        "journal_entry_id",
        "cost_centre_code",
        "description",
        "amount",
    )


def get_top_centres(tables: LedgerTables, places: int) -> DataFrame:
    """Return the top cost centre codes by sum of absolute amounts per department, currency and year."""
    group_keys = ["department", "currency_code", "period_year"]
    gross_df = (
        build_weighted_entries(tables, "department", "cost_centre_code")
        .filter("cost_centre_code IS NOT NULL")
        .withColumn("period_year", year("journal_date"))
        .groupBy(*group_keys, "cost_centre_code")
        .agg(exact_sum("abs(amount)", "copies").alias("gross"))
    )
    group_totals_df = gross_df.groupBy(*group_keys).agg(F.sum("gross").alias("whole"))
    return lookup(
        top_n_per_group(gross_df, group_keys, col("gross"), places, "centre_rank"),
        group_totals_df,
        group_keys,
    ).selectExpr(
        *group_keys,
        "cost_centre_code",
        "double(gross) AS gross_amount",
        "centre_rank",
        "try_divide(double(gross), double(whole)) AS gross_share",
    )


def gold_drill_through(
    spark: SparkSession, source: str, places: int = TOP_N_GROUPS
) -> DataFrame:
    """Return the individual entries behind the largest gold totals in each currency."""
    return drill_through(read_ledger_tables(spark, source), places)


def top_cost_centres(
    spark: SparkSession, source: str, places: int = TOP_N_CENTRES
) -> DataFrame:
    """Rank the top cost centres by gross amount for each department, currency and year."""
    return get_top_centres(read_ledger_tables(spark, source), places)


# DuckDB reference queries for cross-checking results.
DRILL_THROUGH_SQL = f"""{WITH_SILVER_SQL}, largest AS (
    SELECT {", ".join(SUMMARY_KEYS)},
           rank() OVER (PARTITION BY currency_code ORDER BY abs(sum(exact)) DESC)::INT AS group_rank,
           sum(exact)::DOUBLE AS group_total
    FROM enriched GROUP BY {", ".join(SUMMARY_KEYS)}
    QUALIFY group_rank <= {TOP_N_GROUPS}
)
SELECT largest.*, journal_entry_id, cost_centre_code, description, amount
FROM largest JOIN enriched ON {" AND ".join(f"largest.{k} IS NOT DISTINCT FROM enriched.{k}" for k in SUMMARY_KEYS)}
"""

TOP_CENTRES_SQL = f"""{WITH_SILVER_SQL}
SELECT * EXCLUDE (gross), gross::DOUBLE AS gross_amount, rank() OVER (peers ORDER BY gross DESC)::INT AS centre_rank,
       gross::DOUBLE / nullif(sum(gross) OVER peers, 0)::DOUBLE AS gross_share
FROM (
    SELECT department, currency_code, year(journal_date)::INT AS period_year, cost_centre_code, sum(abs(exact)) AS gross
    FROM enriched WHERE cost_centre_code IS NOT NULL GROUP BY ALL
)
WINDOW peers AS (PARTITION BY department, currency_code, period_year)
QUALIFY centre_rank <= {TOP_N_CENTRES}
"""
