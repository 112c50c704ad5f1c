"""Data quality scorecard for each source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, min_by, struct, to_date

from ledgerfold.sources import landing
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY, JOURNAL_LANDING

_SOURCE_DAY_KEYS = ["source_system", "received_date"]


def build_scorecard(landing_df: DataFrame) -> DataFrame:
    """Count new, resent and rejected rows per source system and received date.

    Among duplicate entries, the one with the lowest ``landing_id`` counts as new, regardless of source system. Ties for
    the most common invalid field are broken alphabetically.
    """
    received_date = to_date("received_at").alias("received_date")
    received_counts_df = landing_df.groupBy("source_system", received_date).agg(
        count("*").alias("row_count")
    )
    new_counts_df = (
        landing.get_accepted_rows(landing_df)
        .groupBy(*JOURNAL_ENTRY.columns)
        .agg(
            min_by(struct("source_system", received_date), "landing_id").alias("first")
        )
        .select("first.*")
        .groupBy(*_SOURCE_DAY_KEYS)
        .agg(count("*").alias("new_rows"))
    )
    rejected_counts_df = (
        landing.get_rejected_rows(landing_df)
        .groupBy("source_system", received_date, "bad_field")
        .count()
        .groupBy(*_SOURCE_DAY_KEYS)
        .agg(
            expr("sum(count) AS rejected_rows"),
            expr("min_by(bad_field, (-count, bad_field)) AS commonest_bad_field"),
        )
    )
    return (
        received_counts_df.join(new_counts_df, _SOURCE_DAY_KEYS, "left")
        .join(rejected_counts_df, _SOURCE_DAY_KEYS, "left")
        .fillna({"new_rows": 0, "rejected_rows": 0})
        .withColumn("resent_rows", expr("row_count - new_rows - rejected_rows"))
        .select(
            *_SOURCE_DAY_KEYS,
            "row_count",
            "new_rows",
            "resent_rows",
            "rejected_rows",
            "commonest_bad_field",
        )
    )


def landing_source_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Report malformed and duplicate rows per source system and day, with the most common invalid field."""
    return build_scorecard(read_extract(spark, source, JOURNAL_LANDING))


# DuckDB reference query for cross-checking results.
SCORECARD_SQL = f"""
SELECT source_system, received_date, count(*) AS row_count,
       count(*) FILTER (bad_field IS NULL AND place = 1) AS new_rows,
       count(*) FILTER (bad_field IS NULL AND place > 1) AS resent_rows, count(bad_field) AS rejected_rows,
       first(bad_field ORDER BY alike DESC, bad_field) AS commonest_bad_field
FROM (
    SELECT *, received_at::DATE AS received_date,
           row_number() OVER (PARTITION BY {", ".join(JOURNAL_ENTRY.columns)} ORDER BY landing_id) AS place,
           count(bad_field) OVER (PARTITION BY source_system, received_date, bad_field) AS alike
    FROM ({landing.VALIDATED_SQL})
)
GROUP BY ALL
"""
