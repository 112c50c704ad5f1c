"""As-of join of entries to cost centre versions, so that department moves and closures do not restate history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, size, sort_array, struct, to_date

from ledgerfold.history.versions import EPOCH, VERSIONS_SQL, read_versions
from ledgerfold.layers.silver import filter_complete_entries
from ledgerfold.operators.search import with_count_below
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY
from ledgerfold.workspace import materialize

_ENTRY_COLUMNS = (
    "journal_entry_id",
    "journal_date",
    "cost_centre_id",
    "amount",
    "currency_code",
)


def build_timelines(versions: DataFrame) -> DataFrame:
    """Return one row per cost centre with its version start dates (``days``) and its ``states``.

    ``states[n]`` is the state after n of those dates, and ``states[0]`` is the earliest version. Versions are first
    aggregated to one row per day, so array size is bounded by the number of days, however many rows a centre has.
    """
    tiebreak_sql = "extract_no, struct(is_active, department) AS state"
    daily_states = versions.groupBy(
        "cost_centre_id", to_date("valid_from").alias("day")
    ).agg(
        expr(f"max(struct({EPOCH} - valid_from, {tiebreak_sql})).state AS opening"),
        expr(f"max(struct(valid_from, {tiebreak_sql})).state AS closing"),
    )
    return (
        daily_states.groupBy("cost_centre_id")
        .agg(
            sort_array(collect_list(struct("day", "opening", "closing"))).alias("each")
        )
        .selectExpr(
            "cost_centre_id",
            "each.day AS days",
            "array_prepend(each.closing, each[0].opening) AS states",
        )
    )


def join_versions_as_of(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each complete entry to its cost centre's latest version as of the journal date.

    Falls back to the earliest version if all versions start later. Each entry joins a single timeline and searches it,
    which avoids a range join comparing it with every version.
    """
    timelines = materialize(build_timelines(versions))
    max_length = timelines.agg(F.max(size("days"))).first()[0] or 0
    joined = (
        filter_complete_entries(entries)
        .select(*_ENTRY_COLUMNS)
        .join(timelines, "cost_centre_id", "left")
    )
    indexed = with_count_below(
        joined, "begun", "days", "journal_date", max_length, or_equal=True
    )
    return indexed.selectExpr(
        *_ENTRY_COLUMNS,
        "states[begun].department AS department",
        "states[begun].is_active AS centre_active",
    )


def entry_department_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each entry with its cost centre's department and status as of the journal date."""
    return join_versions_as_of(
        read_extract(spark, source, JOURNAL_ENTRY), read_versions(spark, source)
    )


# DuckDB reference query.
DEPARTMENT_AS_OF_SQL = f"""
SELECT journal_entry_id, journal_date, cost_centre_id, amount, currency_code, department, is_active AS centre_active
FROM (SELECT *, row_number() OVER () AS row_no FROM journal_entry WHERE amount IS NOT NULL)
LEFT JOIN ({VERSIONS_SQL}) USING (cost_centre_id)
QUALIFY row_number() OVER (
    PARTITION BY row_no
    ORDER BY CASE WHEN valid_from::DATE <= journal_date THEN valid_from END DESC NULLS LAST, valid_from
) = 1
"""
