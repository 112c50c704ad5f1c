"""Snapshot diff between two full cost centre extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, isnull, when

from ledgerfold.layers.silver import COST_CENTRES, filter_complete_entries
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import COST_CENTRE, COST_CENTRE_RELOAD, JOURNAL_ENTRY

_COMPARED_COLUMNS = ("cost_centre_id", *COST_CENTRES.labels, "is_active")


def find_changed_centres(
    old: DataFrame, new: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the ids whose set of (code, name, department, status) rows differs between extracts, with entry counts."""
    combined = old.selectExpr(*_COMPARED_COLUMNS, "false AS is_new").union(
        new.selectExpr(*_COMPARED_COLUMNS, "true AS is_new")
    )
    states = combined.groupBy(*_COMPARED_COLUMNS).agg(
        expr("bool_or(NOT is_new) AS in_old"), expr("bool_or(is_new) AS in_new")
    )
    centres = states.groupBy("cost_centre_id").agg(
        expr("bool_or(in_old != in_new) AS differs"),
        expr("bool_or(is_active) FILTER (WHERE in_old) AS was_active"),
        expr("bool_or(is_active) FILTER (WHERE in_new) AS now_active"),
    )
    entry_counts = (
        filter_complete_entries(entries)
        .groupBy("cost_centre_id")
        .agg(count("*").alias("entry_count"))
    )
    change_kind = (
        when(isnull("was_active"), "added")
        .when(isnull("now_active"), "removed")
        .otherwise("changed")
    )
    return (
        centres.filter("differs")
        .join(entry_counts, "cost_centre_id", "left")
        .select(
            "cost_centre_id",
            change_kind.alias("change_kind"),
            "was_active",
            "now_active",
            "entry_count",
        )
        .fillna({"entry_count": 0})
    )


def cost_centre_reload_diff(spark: SparkSession, source: str) -> DataFrame:
    """List the cost centres that the newer extract adds, removes or changes, with their entry counts."""
    extracts = (COST_CENTRE, COST_CENTRE_RELOAD, JOURNAL_ENTRY)
    return find_changed_centres(
        *(read_extract(spark, source, extract) for extract in extracts)
    )


# DuckDB reference query.
CHANGED_CENTRES_SQL = f"""
WITH earlier AS (SELECT {", ".join(_COMPARED_COLUMNS)} FROM cost_centre),
later AS (SELECT {", ".join(_COMPARED_COLUMNS)} FROM cost_centre_reload),
differing AS (
    SELECT DISTINCT cost_centre_id AS id FROM ((FROM earlier EXCEPT FROM later) UNION (FROM later EXCEPT FROM earlier))
)
SELECT id AS cost_centre_id,
       CASE WHEN id NOT IN (SELECT cost_centre_id FROM earlier) THEN 'added'
            WHEN id NOT IN (SELECT cost_centre_id FROM later) THEN 'removed' ELSE 'changed' END AS change_kind,
       (SELECT bool_or(is_active) FROM earlier WHERE earlier.cost_centre_id = id) AS was_active,
       (SELECT bool_or(is_active) FROM later WHERE later.cost_centre_id = id) AS now_active,
       (SELECT count(amount) FROM journal_entry WHERE journal_entry.cost_centre_id = id) AS entry_count
FROM differing
"""
