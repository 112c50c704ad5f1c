"""Audit trail of the change feed and the resulting restatements of reported totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from ledgerfold.functions.money import exact_sum
from ledgerfold.functions.periods import YEAR_END, month_start
from ledgerfold.layers.changes import (
    CHANGED_JOURNAL_SQL,
    CURRENT_ROWS_SQL,
    ENTRY_ID,
    ChangeFeed,
    get_latest_changes,
    get_latest_rows,
)
from ledgerfold.operators.slices import Slices
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY, JOURNAL_ENTRY_CHANGE
from ledgerfold.workspace import materialize

TRACKED_FIELDS = (
    "journal_date",
    "posting_type_id",
    "cost_centre_id",
    "amount",
    "currency_code",
    "description",
)


def build_audit_trail(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per change, listing the fields that differ from the previous change, or else the journal row.

    ``change_kind`` is ``added`` if there is no previous state, ``unchanged`` if no tracked field differs, and
    ``corrected`` otherwise.
    """
    state_sql = f"struct({', '.join(TRACKED_FIELDS)}) AS state"
    change_states = changes.selectExpr(
        ENTRY_ID, "true AS is_change", "change_id", "received_at", state_sql
    )
    original_rows = get_latest_rows(
        JOURNAL_ENTRY, ChangeFeed(changes).replaced(entries)
    )
    initial_states = materialize(
        original_rows.selectExpr(
            ENTRY_ID, "false AS is_change", "0L AS change_id", state_sql
        )
    )

    lagged_states = Slices.plan(
        change_states, [ENTRY_ID], ["is_change", "change_id"]
    ).apply(
        change_states.unionByName(initial_states, allowMissingColumns=True),
        lambda states, slices: slices.with_previous(
            states.distinct(), "before", col("state")
        ),
    )
    field_diffs_sql = ", ".join(
        f"IF(state.{name} <=> before.{name}, NULL, '{name}')" for name in TRACKED_FIELDS
    )
    changed_fields_sql = (
        f"IF(before IS NULL, NULL, nullif(concat_ws(',', {field_diffs_sql}), ''))"
    )
    kind_sql = "CASE WHEN before IS NULL THEN 'added' WHEN changed_fields IS NULL THEN 'unchanged' ELSE 'corrected' END"
    return (
        lagged_states.filter("is_change")
        .withColumn("changed_fields", expr(changed_fields_sql))
        .selectExpr(
            "change_id",
            ENTRY_ID,
            "received_at",
            f"{kind_sql} AS change_kind",
            "changed_fields",
            "before.amount AS previous_amount",
            "state.amount",
        )
    )


def compute_restatements(
    entries: DataFrame, changes: DataFrame, closed_through: date
) -> DataFrame:
    """Return totals before and after the changes for each affected month and currency up to ``closed_through``."""
    columns = ("journal_date", "currency_code", "amount")
    reported = entries.selectExpr(*columns, "0 AS effect")
    removed = ChangeFeed(changes).replaced(entries).selectExpr(*columns, "-1 AS effect")
    added = get_latest_changes(
        changes.select(ENTRY_ID, "change_id", *columns)
    ).selectExpr(*columns, "1 AS effect")
    weights = {
        "reported_amount": "int(effect = 0)",
        "restated_amount": "IF(effect < 0, -1, 1)",
        "net_change": "effect",
    }
    return (
        reported.union(removed)
        .union(added)
        .filter(isnotnull("amount") & (col("journal_date") <= closed_through))
        .groupBy(month_start(), "currency_code")
        .agg(
            expr("count_if(effect < 0) AS removed_rows"),
            expr("count_if(effect > 0) AS added_rows"),
            *(
                exact_sum("amount", weight).cast("double").alias(name)
                for name, weight in weights.items()
            ),
        )
        .filter("removed_rows + added_rows > 0")
    )


def entry_change_trail(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each change adds or corrects an entry, and which fields it modifies."""
    return build_audit_trail(
        read_extract(spark, source, JOURNAL_ENTRY),
        read_extract(spark, source, JOURNAL_ENTRY_CHANGE),
    )


def closed_period_restatements(
    spark: SparkSession, source: str, closed_through: date = YEAR_END
) -> DataFrame:
    """Preview how merging the changes would restate the totals of closed months."""
    entries, changes = (
        read_extract(spark, source, extract)
        for extract in (JOURNAL_ENTRY, JOURNAL_ENTRY_CHANGE)
    )
    return compute_restatements(entries, changes, closed_through)


# DuckDB reference queries.
_CHANGED_FIELDS_SQL = ", ".join(
    f"if({f} IS DISTINCT FROM lag({f}) OVER earlier, '{f}', NULL)"
    for f in TRACKED_FIELDS
)

AUDIT_TRAIL_SQL = f"""
SELECT change_id, journal_entry_id, received_at,
       CASE WHEN place = 1 THEN 'added' WHEN differing = '' THEN 'unchanged' ELSE 'corrected' END AS change_kind,
       if(change_kind = 'corrected', differing, NULL) AS changed_fields, previous_amount, amount
FROM (
    SELECT *, row_number() OVER earlier AS place, concat_ws(',', {_CHANGED_FIELDS_SQL}) AS differing,
           lag(amount) OVER earlier AS previous_amount
    FROM (SELECT DISTINCT * FROM journal_entry_change UNION ALL BY NAME ({CURRENT_ROWS_SQL}))
    WINDOW earlier AS (PARTITION BY journal_entry_id ORDER BY change_id NULLS FIRST)
)
WHERE change_id IS NOT NULL
"""

RESTATEMENTS_SQL = f"""
SELECT date_trunc('month', journal_date)::DATE AS month_start, currency_code,
       count(*) FILTER (changed AND NOT is_after) AS removed_rows, count(*) FILTER (changed AND is_after) AS added_rows,
       sum(if(is_after, 0, exact))::DOUBLE AS reported_amount, sum(if(is_after, exact, 0))::DOUBLE AS restated_amount,
       sum(if(is_after, exact, -exact))::DOUBLE AS net_change
FROM (
    SELECT *, amount::VARCHAR::DECIMAL(38, 4) AS exact,
           journal_entry_id IN (SELECT journal_entry_id FROM journal_entry_change) AS changed
    FROM (SELECT *, false AS is_after FROM journal_entry UNION ALL SELECT *, true FROM ({CHANGED_JOURNAL_SQL}))
    WHERE amount IS NOT NULL AND journal_date <= '{YEAR_END}'
)
GROUP BY ALL HAVING bool_or(changed)
"""
