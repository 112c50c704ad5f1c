"""Gold layer: the daily summary of the enriched entries.

A summary is built in two steps. The intermediate *metrics* keep the total as a decimal, so they can be rolled up or
merged incrementally without rounding error. *Formatting* converts them to the doubles that reporting tools read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerfold.functions.money import exact_sum_sql
from ledgerfold.functions.periods import with_month
from ledgerfold.layers.silver import WITH_SILVER_SQL, build_weighted_entries
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables

SUMMARY_KEYS = (
    "department",
    "posting_type_code",
    "posting_type_description",
    "currency_code",
    "journal_date",
)

OUTPUT_METRIC_EXPRS = (
    "entry_count",
    "CAST(exact_total AS DOUBLE) AS total_amount",
    "CAST(exact_total AS DOUBLE) / entry_count AS avg_amount",
    "min_amount",
    "max_amount",
)


def metrics_sql(weight: str) -> list[str]:
    """Return the SQL aggregate expressions for the metrics, counting each entry ``weight`` times."""
    return [
        f"sum({weight}) AS entry_count",
        f"{exact_sum_sql('amount', weight)} AS exact_total",
        "min(amount) AS min_amount",
        "max(amount) AS max_amount",
    ]


def aggregate_metrics(
    weighted_entries: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Aggregate weighted entries into metrics, grouped by ``keys``."""
    return weighted_entries.groupBy(*keys).agg(*map(expr, metrics_sql("copies")))


def metric_merge_exprs() -> list[Column]:
    """Return the aggregate expressions that merge partial metrics into one row."""
    agg_funcs = {
        "entry_count": F.sum,
        "exact_total": F.sum,
        "min_amount": F.min,
        "max_amount": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def compute_daily_metrics(books: LedgerTables) -> DataFrame:
    """Compute metrics per department, posting type, currency and day. Null labels are grouped like any other value."""
    return aggregate_metrics(build_weighted_entries(books, *SUMMARY_KEYS), SUMMARY_KEYS)


def format_summary(metrics: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Select the keys, the entry count, and the total, average, minimum and maximum amount."""
    return metrics.selectExpr(*keys, *OUTPUT_METRIC_EXPRS)


def format_for_storage(metrics: DataFrame) -> DataFrame:
    """Format daily metrics for storage: the summary columns plus the exact total and the month."""
    return with_month(
        metrics.selectExpr(*SUMMARY_KEYS, *OUTPUT_METRIC_EXPRS, "exact_total")
    )


def journal_summary(books: LedgerTables) -> DataFrame:
    """Build the gold summary from the ledger tables."""
    return format_summary(compute_daily_metrics(books))


def gold_journal_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the entry count and total, average, min and max amount by department, posting type, currency and day."""
    return journal_summary(read_ledger_tables(spark, source))


# DuckDB reference queries.
OUTPUT_METRICS_SQL = """count(*) AS entry_count, sum(exact)::DOUBLE AS total_amount,
       sum(exact)::DOUBLE / count(*) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount"""

JOURNAL_SUMMARY_SQL = f"{WITH_SILVER_SQL} SELECT {', '.join(SUMMARY_KEYS)}, {OUTPUT_METRICS_SQL} FROM enriched GROUP BY ALL"
