"""The monthly management reporting pack: corrected actuals versus budgets, both in the group currency."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when, zeroifnull

from ledgerfold.currency.rates import (
    GROUP_CURRENCY,
    ExchangeRates,
    converted_to_double,
    convert_amount,
    with_converted_value_sql,
)
from ledgerfold.functions.money import exact_sum
from ledgerfold.functions.periods import month_start
from ledgerfold.layers.bronze import LoadError, check_input
from ledgerfold.layers.changes import CHANGED_JOURNAL_SQL, ChangeFeed
from ledgerfold.layers.silver import WITH_SILVER_SQL, build_weighted_entries
from ledgerfold.reports.budgets import ENTRIES_AND_BUDGETS_SQL
from ledgerfold.session import run_concurrently
from ledgerfold.sources.extracts import LedgerTables, read_extract
from ledgerfold.sources.namespaces import Layers
from ledgerfold.sources.published import PublishedTable
from ledgerfold.sources.schemas import (
    BRONZE_EXTRACTS,
    DEPARTMENT_BUDGET,
    EXCHANGE_RATE,
    JOURNAL_ENTRY_CHANGE,
    Extract,
)
from ledgerfold.workspace import written


def pack_table(layers: Layers) -> PublishedTable:
    """Return the published reporting pack table."""
    return PublishedTable(layers.gold, "reporting_pack")


def exception_table(layers: Layers) -> PublishedTable:
    """Return the table of entries and budget lines with no exchange rate. ``copies`` is an entry's join fan-out."""
    return PublishedTable(layers.gold, "reporting_pack_exception")


def publish_pack(
    layers: Layers, ledger: LedgerTables, budget_lines: DataFrame, rates: ExchangeRates
) -> None:
    """Write the exceptions, then publish the pack if the converted and exception row counts add up to the total."""
    spark = budget_lines.sparkSession
    shared_cols = ("department", "currency_code", "amount")
    entries = build_weighted_entries(ledger, "department").selectExpr(
        "'entry' AS kind",
        "journal_entry_id AS id",
        "journal_date AS day",
        *shared_cols,
        "copies",
    )
    budgets = budget_lines.filter("amount IS NOT NULL").selectExpr(
        "'budget' AS kind",
        "budget_line_id AS id",
        "budget_date AS day",
        *shared_cols,
        "1 AS copies",
    )
    lines = entries.union(budgets)
    exception_table(layers).replace(
        rates.as_of(lines, "day").filter("rate IS NULL").select(*lines.columns)
    )

    daily_totals = lines.groupBy("kind", "department", "currency_code", "day").agg(
        F.sum("copies").alias("copies"), exact_sum("amount", "copies").alias("total")
    )
    with written(rates.as_of(daily_totals, "day")) as totals_with_rates:
        dfs = (
            totals_with_rates,
            totals_with_rates.filter("rate IS NOT NULL"),
            exception_table(layers).read(spark),
        )
        total_count, converted_count, exception_count = (
            df.agg(zeroifnull(F.sum("copies"))).first()[0] for df in dfs
        )
        if converted_count + exception_count != total_count:
            raise LoadError(
                f"Of {total_count} rows, {converted_count} were converted and {exception_count} stored as exceptions."
            )
        pack_table(layers).replace(_aggregate_by_month(totals_with_rates))


def group_reporting_pack(
    spark: SparkSession,
    source: str,
    layers: Layers | None = None,
    group_currency: str = GROUP_CURRENCY,
) -> DataFrame:
    """Apply the corrections, convert entries and budgets, then publish and return their monthly comparison."""

    def read_validated(extract: Extract) -> DataFrame:
        df = read_extract(spark, source, extract)
        check_input(extract, df)
        return df

    layers = layers or Layers.trial()
    inputs = (*BRONZE_EXTRACTS, JOURNAL_ENTRY_CHANGE, DEPARTMENT_BUDGET, EXCHANGE_RATE)
    *dims, entries, changes, budget_lines, quotes = run_concurrently(
        spark, *(partial(read_validated, extract) for extract in inputs)
    )
    ledger = LedgerTables(*dims, ChangeFeed(changes).applied(entries))
    publish_pack(layers, ledger, budget_lines, ExchangeRates(quotes, group_currency))
    return pack_table(layers).read(spark)


def _aggregate_by_month(totals_with_rates: DataFrame) -> DataFrame:
    def sum_for_kind(kind: str, value: Column) -> Column:
        return zeroifnull(F.sum(when(col("kind") == kind, value)))

    actual, budget = (
        sum_for_kind(kind, convert_amount(col("total"))) for kind in ("entry", "budget")
    )
    unconverted = when(isnull("rate"), col("copies"))
    return totals_with_rates.groupBy("department", month_start("day")).agg(
        converted_to_double(actual).alias("actual_amount"),
        converted_to_double(budget).alias("budget_amount"),
        converted_to_double(actual - budget).alias("variance_amount"),
        sum_for_kind("entry", unconverted).alias("unconverted_entries"),
        sum_for_kind("budget", unconverted).alias("unconverted_budget_lines"),
    )


# DuckDB reference query for cross-checking results.
_COMPARISON_SQL = f"""{WITH_SILVER_SQL}
SELECT department, date_trunc('month', day)::DATE AS month_start,
       coalesce(sum(value) FILTER (is_entry), 0)::DOUBLE AS actual_amount,
       coalesce(sum(value) FILTER (NOT is_entry), 0)::DOUBLE AS budget_amount,
       coalesce(sum(if(is_entry, value, -value)), 0)::DOUBLE AS variance_amount,
       count(*) FILTER (is_entry AND value IS NULL) AS unconverted_entries,
       count(*) FILTER (NOT is_entry AND value IS NULL) AS unconverted_budget_lines
FROM ({with_converted_value_sql(f"({ENTRIES_AND_BUDGETS_SQL})", "day")}) GROUP BY ALL
"""

PACK_SQL = f"""
WITH changed AS ({CHANGED_JOURNAL_SQL})
FROM (WITH journal_entry AS (FROM changed) FROM ({_COMPARISON_SQL}))
"""
