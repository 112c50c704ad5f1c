"""Running balances and monthly trial balances for cost centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerfold.functions.money import to_decimal, exact_sum
from ledgerfold.functions.periods import MONTH_COLUMN, month_start
from ledgerfold.layers.silver import WITH_SILVER_SQL, filter_complete_entries
from ledgerfold.operators.slices import Slices
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY

LEDGER_KEYS = ("cost_centre_id", "currency_code")
POSTING_ORDER = ("journal_date", "journal_entry_id")


def compute_running_balances(entries_df: DataFrame) -> DataFrame:
    """Return complete entries with a running balance per cost centre and currency. Duplicates get the same balance."""
    postings_df = filter_complete_entries(entries_df).select(
        *LEDGER_KEYS, *POSTING_ORDER, "amount"
    )
    balances_df = Slices.plan(postings_df, LEDGER_KEYS, POSTING_ORDER).running_sums(
        postings_df, {"balance": to_decimal("amount")}
    )
    return balances_df.select(
        *postings_df.columns, col("balance").cast("double").alias("running_balance")
    )


def compute_trial_balance(entries_df: DataFrame) -> DataFrame:
    """Compute the opening balance, debits, credits and closing balance per cost centre, currency and month.

    Only months with complete entries are included. Debits are the positive amounts and credits are the absolute values
    of the negative ones. The window runs over monthly totals, so its partitions stay small regardless of entry count.
    """
    monthly_df = (
        filter_complete_entries(entries_df)
        .groupBy(*LEDGER_KEYS, month_start())
        .agg(
            count("*").alias("entry_count"),
            exact_sum("amount").alias("net"),
            exact_sum("amount", "int(amount > 0)").alias("debited"),
        )
    )
    return monthly_df.withColumn(
        "closing",
        F.sum("net").over(Window.partitionBy(*LEDGER_KEYS).orderBy(MONTH_COLUMN)),
    ).selectExpr(
        *LEDGER_KEYS,
        MONTH_COLUMN,
        "entry_count",
        "double(closing - net) AS opening_balance",
        "double(debited) AS debits",
        "double(debited - net) AS credits",
        "double(closing) AS closing_balance",
    )


def cost_centre_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Return each entry with the running balance for its cost centre and currency."""
    return compute_running_balances(read_extract(spark, source, JOURNAL_ENTRY))


def cost_centre_trial_balance(spark: SparkSession, source: str) -> DataFrame:
    """Report each cost centre's monthly opening and closing balances, debits and credits."""
    return compute_trial_balance(read_extract(spark, source, JOURNAL_ENTRY))


# DuckDB reference queries for cross-checking results.
RUNNING_BALANCES_SQL = f"""{WITH_SILVER_SQL}
SELECT cost_centre_id, currency_code, journal_date, journal_entry_id, amount,
       sum(exact) OVER (PARTITION BY cost_centre_id, currency_code ORDER BY journal_date, journal_entry_id)::DOUBLE
           AS running_balance
FROM complete
"""

TRIAL_BALANCE_SQL = f"""{WITH_SILVER_SQL}
SELECT cost_centre_id, currency_code, month_start, count(*) AS entry_count,
       coalesce(sum(sum(exact)) OVER (ledger ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE
           AS opening_balance,
       sum(greatest(exact, 0))::DOUBLE AS debits, sum(greatest(-exact, 0))::DOUBLE AS credits,
       sum(sum(exact)) OVER ledger::DOUBLE AS closing_balance
FROM (SELECT *, date_trunc('month', journal_date)::DATE AS month_start FROM complete)
GROUP BY cost_centre_id, currency_code, month_start
WINDOW ledger AS (PARTITION BY cost_centre_id, currency_code ORDER BY month_start)
"""
