"""As-of exchange rate lookups and exact conversion to the group currency.

Amounts have a scale of 4 and rates a scale of 10, so converted values have a scale of 14. Spark would round such a
product to fit its 38-digit precision limit, so values are stored as unscaled integers. They are exact while the
converted amount stays below 10^24.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lead,
    least,
    lit,
    max_by,
    sequence,
    unix_date,
    when,
)

from ledgerfold.functions.money import UNSCALED_TYPE, to_unscaled
from ledgerfold.workspace import materialize

GROUP_CURRENCY = "VRK"

_RATE_SCALE_FACTOR = 10**10


class ExchangeRates:
    """Rate lookup built from the positive quote with the highest ``rate_id`` per currency and day.

    Quotes are forward-filled up to the next quote, which turns the as-of lookup into equi-joins. The result has one
    row per currency and day, and is materialized so that Spark broadcasts it when it is small enough.
    """

    def __init__(self, quotes: DataFrame, group_currency: str = GROUP_CURRENCY) -> None:
        self._group_currency = group_currency
        unscaled_rate = (
            max_by("rate", "rate_id").cast("decimal(17, 10)") * _RATE_SCALE_FACTOR
        ).cast("long")
        valid_quotes = (
            quotes.filter("rate > 0")
            .groupBy("currency_code", "rate_date")
            .agg(unscaled_rate.alias("rate"))
        )
        last_day = (
            lead("rate_date").over(
                Window.partitionBy("currency_code").orderBy("rate_date")
            )
            - 1
        )
        rate_intervals = valid_quotes.withColumn("last_day", last_day)
        days = sequence(
            unix_date("rate_date"), unix_date(coalesce("last_day", "rate_date"))
        )
        self._daily = materialize(rate_intervals.withColumn("_day", explode(days)))

    def as_of(
        self, df: DataFrame, date_col: Column | str, rate_col: str = "rate"
    ) -> DataFrame:
        """Add the ``currency_code`` rate as of ``date_col`` in ``rate_col``, and its date in ``<rate_col>_date``.

        Uses the latest quote on or before the date, regardless of age. Both columns are null if there is none. The
        group currency has a rate of 1. Rates are unscaled integers (units of 10^-10), as :func:`convert_amount` expects.
        """
        latest_quote_days = self._daily.filter("last_day IS NULL").select(
            "currency_code", col("_day").alias("_newest")
        )
        quotes = self._daily.selectExpr(
            "currency_code",
            "_day",
            f"rate AS {rate_col}",
            f"rate_date AS {rate_col}_date",
        )
        with_join_key = df.join(latest_quote_days, "currency_code", "left").withColumn(
            "_day", least(unix_date(date_col), "_newest")
        )
        rate = when(
            col("currency_code") == self._group_currency, _RATE_SCALE_FACTOR
        ).otherwise(col(rate_col))
        joined = with_join_key.join(quotes, ["currency_code", "_day"], "left")
        return joined.select(*df.columns, rate.alias(rate_col), f"{rate_col}_date")


def convert_amount(decimal_amount: Column, rate_col: str = "rate") -> Column:
    """Convert a decimal amount at the given rate.

    The unscaled results can be summed and compared. Use :func:`converted_to_double` for output.
    """
    return (to_unscaled(decimal_amount) * col(rate_col)).cast(UNSCALED_TYPE)


def converted_to_double(value: Column) -> Column:
    """Cast a :func:`convert_amount` result to the nearest double via a string, since dividing would round twice."""
    return concat(value.cast("string"), lit("E-14")).cast("double")


# Shared fragments of the DuckDB reference queries.
VALID_QUOTES_SQL = """
SELECT currency_code AS quoted, rate_date, arg_max(rate, rate_id)::VARCHAR::DECIMAL(38, 10) AS rate
FROM exchange_rate WHERE rate > 0 GROUP BY ALL
"""


def with_converted_value_sql(relation: str, date_col: str) -> str:
    """Build SQL that adds ``rate_date`` and ``value``, the converted ``exact`` column, to a relation."""
    return f"""
    SELECT *, exact * if(currency_code = '{GROUP_CURRENCY}', 1, rate) AS value
    FROM {relation} ASOF LEFT JOIN ({VALID_QUOTES_SQL}) ON currency_code = quoted AND {date_col} >= rate_date"""
