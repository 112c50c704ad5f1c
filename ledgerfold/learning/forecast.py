"""Forecast next quarter's entry count and gross amount per department and currency.

Most series are too sparse to estimate their own seasonality, so the forecast is top-down:

* total monthly volume is the volume of the same month in prior years, scaled by subsequent growth;
* each series is allocated its recent share of that volume, with a longer lookback for sparser series;
* gross amount is the entry count times the median of the series' monthly mean amounts, which is robust to outliers.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    least,
    lit,
    months_between,
    posexplode,
)

from ledgerfold.functions.money import exact_sum
from ledgerfold.functions.periods import LAST_QUARTER_START, MONTH_COLUMN, month_start
from ledgerfold.layers.silver import build_weighted_entries
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables
from ledgerfold.workspace import materialize

HORIZON_MONTHS = 3
GROWTH_MONTHS = 6

# Approximate number of recent entries used to estimate a series' share. The effective lookback is capped at a year.
SHARE_ENTRIES = 1500

_SERIES = ("department", "currency_code")


def project_volume(volumes: Mapping[int, int], month: int) -> float:
    """Project the journal's entry count for a future ``month`` (0 and up) from past ``volumes`` (-1 and down).

    Each of the last two years gives a seasonal estimate. Taking their median with the recent level prevents a one-off
    bulk load from being treated as seasonality. The recent level is also the fallback if no month is comparable.
    """
    estimates = []
    for lag in (12, 24):
        comparable_months = [
            offset for offset in range(-GROWTH_MONTHS, 0) if offset - lag in volumes
        ]
        if comparable_months and month - lag in volumes:
            growth = median(
                volumes.get(offset, 0) / volumes[offset - lag]
                for offset in comparable_months
            )
            estimates.append(volumes[month - lag] * growth)
    recent_level = median([volumes[offset] for offset in sorted(volumes)[-3:]] or [0])
    return float(
        estimates[0] if len(estimates) == 1 else median([*estimates, recent_level])
    )


def forecast(tables: LedgerTables, cutoff: date, horizon: int) -> DataFrame:
    """Forecast ``horizon`` months from the month of ``cutoff``, for every series with entries before that month."""
    first_month = lit(cutoff.replace(day=1))
    monthly_df = materialize(
        build_weighted_entries(tables, "department")
        .filter(col("journal_date") < first_month)
        .groupBy(*_SERIES, month_start())
        .agg(
            F.sum("copies").alias("entries"),
            exact_sum("abs(amount)", "copies").cast("double").alias("gross"),
        )
        .select(
            *_SERIES,
            months_between(MONTH_COLUMN, first_month).cast("int").alias("month"),
            "entries",
            "gross",
        )
    )
    totals_df = monthly_df.groupBy("month").agg(F.sum("entries").alias("all_entries"))
    volumes = dict(totals_df.collect())
    projected = posexplode(
        lit([project_volume(volumes, month) for month in range(horizon)])
    ).alias("month", "volume")
    return (
        _estimate_shares_and_sizes(
            monthly_df.join(totals_df, "month"), months=-min(volumes, default=-1)
        )
        .select("*", projected)
        .select(
            *_SERIES,
            add_months(first_month, col("month")).alias(MONTH_COLUMN),
            expr("share * volume AS forecast_entries"),
            expr("share * volume * size AS forecast_gross"),
        )
    )


def department_forecast(
    spark: SparkSession,
    source: str,
    cutoff: date = LAST_QUARTER_START,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast each department's monthly number of entries and gross amount for the next quarter."""
    return forecast(read_ledger_tables(spark, source), cutoff, horizon)


def _estimate_shares_and_sizes(monthly_df: DataFrame, months: int) -> DataFrame:
    """Estimate each series' share of total volume and its typical entry amount.

    The share is an exponentially weighted mean over ``months`` of history, with ``memory`` as the decay factor.
    """
    avg_monthly_entries = (
        F.sum(expr("IF(month >= -12, entries, 0)")).over(Window.partitionBy(*_SERIES))
        / 12
    )
    return (
        monthly_df.withColumn(
            "memory",
            least(lit(11 / 12), SHARE_ENTRIES / (SHARE_ENTRIES + avg_monthly_entries)),
        )
        .withColumn(
            "weight",
            expr(
                f"pow(memory, -1 - month) * (1 - memory) / (1 - pow(memory, {months}))"
            ),
        )
        .groupBy(*_SERIES)
        .agg(
            expr("sum(weight * entries / all_entries) AS share"),
            expr("median(gross / entries) AS size"),
        )
    )
