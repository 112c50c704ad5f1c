"""Convert the gold summary to the group currency, revalue foreign balances and report stale or missing rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    when,
    zeroifnull,
)

from ledgerfold.currency.rates import (
    GROUP_CURRENCY,
    VALID_QUOTES_SQL,
    ExchangeRates,
    converted_to_double,
    convert_amount,
    with_converted_value_sql,
)
from ledgerfold.functions.money import to_decimal, exact_sum
from ledgerfold.functions.periods import YEAR_END
from ledgerfold.layers.gold import SUMMARY_KEYS, compute_daily_metrics
from ledgerfold.layers.silver import WITH_SILVER_SQL, filter_complete_entries
from ledgerfold.sources.extracts import read_ledger_tables, read_extract
from ledgerfold.sources.schemas import EXCHANGE_RATE, JOURNAL_ENTRY

MAX_RATE_AGE_DAYS = 4

_CONVERTED_KEYS = tuple(key for key in SUMMARY_KEYS if key != "currency_code")


def convert_to_group_currency(
    daily_metrics: DataFrame, rates: ExchangeRates
) -> DataFrame:
    """Convert daily metrics to the group currency and aggregate across source currencies.

    All entries in a daily aggregate share one positive rate, so its total, minimum and maximum are converted instead
    of each entry.
    """
    total = converted_to_double(F.sum(convert_amount(col("exact_total"))))
    has_rate = col("rate").isNotNull()
    return (
        rates.as_of(daily_metrics, "journal_date")
        .groupBy(*_CONVERTED_KEYS)
        .agg(
            F.sum("entry_count").alias("entry_count"),
            F.sum(when(has_rate, 0).otherwise(col("entry_count"))).alias(
                "unconverted_count"
            ),
            total.alias("total_amount"),
            (total / F.sum(when(has_rate, col("entry_count")))).alias("avg_amount"),
            converted_to_double(F.min(convert_amount(to_decimal("min_amount")))).alias(
                "min_amount"
            ),
            converted_to_double(F.max(convert_amount(to_decimal("max_amount")))).alias(
                "max_amount"
            ),
        )
    )


def revalue(
    foreign_entries: DataFrame, rates: ExchangeRates, closing_date: date
) -> DataFrame:
    """Value the balance of complete entries per cost centre and currency at the booked and closing rates."""
    balances = (
        rates.as_of(
            foreign_entries.filter(col("journal_date") <= closing_date), "journal_date"
        )
        .groupBy("cost_centre_id", "currency_code")
        .agg(
            count_if(isnull("rate")).alias("unrated_count"),
            exact_sum("amount", "int(rate IS NOT NULL)").alias("balance"),
            zeroifnull(F.sum(convert_amount(to_decimal("amount")))).alias("booked"),
        )
    )
    closing_value = zeroifnull(convert_amount(col("balance")))
    return rates.as_of(balances, lit(closing_date)).select(
        "cost_centre_id",
        "currency_code",
        "unrated_count",
        col("balance").cast("double"),
        converted_to_double(col("booked")).alias("booked_value"),
        converted_to_double(closing_value).alias("closing_value"),
        converted_to_double(closing_value - col("booked")).alias("revaluation_amount"),
    )


def compute_exposure(
    foreign_entries: DataFrame, rates: ExchangeRates, max_age_days: int
) -> DataFrame:
    """Aggregate complete entries with a missing or stale rate by currency and last available rate date."""
    daily_totals = foreign_entries.groupBy("currency_code", "journal_date").agg(
        count("*").alias("entries"), exact_sum("abs(amount)").alias("gross")
    )
    return (
        rates.as_of(daily_totals, "journal_date", "last_rate")
        .filter(
            isnull("last_rate_date")
            | (datediff("journal_date", "last_rate_date") > max_age_days)
        )
        .groupBy("currency_code", "last_rate_date")
        .agg(
            F.sum("entries").alias("entry_count"),
            F.sum("gross").cast("double").alias("gross_amount"),
            F.min("journal_date").alias("first_date"),
            F.max("journal_date").alias("last_date"),
        )
    )


def gold_group_currency(
    spark: SparkSession, source: str, group_currency: str = GROUP_CURRENCY
) -> DataFrame:
    """Convert the gold summary to the group currency at daily rates, and count the entries that have no rate."""
    rates = ExchangeRates(read_extract(spark, source, EXCHANGE_RATE), group_currency)
    return convert_to_group_currency(
        compute_daily_metrics(read_ledger_tables(spark, source)), rates
    )


def currency_revaluation(
    spark: SparkSession,
    source: str,
    group_currency: str = GROUP_CURRENCY,
    closing_date: date = YEAR_END,
) -> DataFrame:
    """Compute each cost centre's FX gain or loss at the closing rate. Entries without a rate are only counted."""
    rates = ExchangeRates(read_extract(spark, source, EXCHANGE_RATE), group_currency)
    entries = filter_complete_entries(read_extract(spark, source, JOURNAL_ENTRY))
    return revalue(
        entries.filter(col("currency_code") != group_currency), rates, closing_date
    )


def stale_rate_exposure(
    spark: SparkSession,
    source: str,
    group_currency: str = GROUP_CURRENCY,
    max_age_days: int = MAX_RATE_AGE_DAYS,
) -> DataFrame:
    """Report the count and gross amount of entries whose exchange rate is stale or missing."""
    rates = ExchangeRates(read_extract(spark, source, EXCHANGE_RATE), group_currency)
    entries = filter_complete_entries(read_extract(spark, source, JOURNAL_ENTRY))
    return compute_exposure(
        entries.filter(~col("currency_code").eqNullSafe(group_currency)),
        rates,
        max_age_days,
    )


# DuckDB reference queries for cross-checking results.
CONVERTED_SUMMARY_SQL = f"""{WITH_SILVER_SQL}
SELECT {", ".join(_CONVERTED_KEYS)}, count(*) AS entry_count, count(*) - count(value) AS unconverted_count,
       sum(value)::DOUBLE AS total_amount, sum(value)::DOUBLE / count(value) AS avg_amount,
       min(value)::DOUBLE AS min_amount, max(value)::DOUBLE AS max_amount
FROM ({with_converted_value_sql("enriched", "journal_date")}) GROUP BY ALL
"""

REVALUATION_SQL = f"""{WITH_SILVER_SQL}, closing AS (
    SELECT quoted AS currency_code, arg_max(rate, rate_date) AS closing_rate
    FROM ({VALID_QUOTES_SQL}) WHERE rate_date <= '{YEAR_END}' GROUP BY ALL
)
SELECT cost_centre_id, currency_code, count(*) - count(value) AS unrated_count,
       sum(if(value IS NULL, 0, exact))::DOUBLE AS balance, sum(coalesce(value, 0))::DOUBLE AS booked_value,
       sum(if(value IS NULL, 0, exact * closing_rate))::DOUBLE AS closing_value,
       sum(coalesce(exact * closing_rate - value, 0))::DOUBLE AS revaluation_amount
FROM ({with_converted_value_sql("complete", "journal_date")}) LEFT JOIN closing USING (currency_code)
WHERE currency_code != '{GROUP_CURRENCY}' AND journal_date <= '{YEAR_END}' GROUP BY ALL
"""

EXPOSURE_SQL = f"""{WITH_SILVER_SQL}
SELECT currency_code, rate_date AS last_rate_date, count(*) AS entry_count, sum(abs(exact))::DOUBLE AS gross_amount,
       min(journal_date) AS first_date, max(journal_date) AS last_date
FROM ({with_converted_value_sql("complete", "journal_date")})
WHERE currency_code IS DISTINCT FROM '{GROUP_CURRENCY}'
  AND (journal_date - rate_date <= {MAX_RATE_AGE_DAYS}) IS NOT TRUE
GROUP BY ALL
"""
