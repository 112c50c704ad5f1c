"""Validation and type casting of landing rows against the declared journal schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import StringType

from ledgerfold.functions.parsing import parse_field, is_well_formed
from ledgerfold.sources.schemas import JOURNAL_ENTRY, JOURNAL_LANDING

PARSED_FIELDS = [
    field for field in JOURNAL_ENTRY.schema if field.dataType != StringType()
]


def get_accepted_rows(landing_df: DataFrame) -> DataFrame:
    """Return the valid rows, with the journal entry fields cast to their declared types."""
    parsed_columns = {field.name: parse_field(field) for field in PARSED_FIELDS}
    return (
        landing_df.filter(is_well_formed(PARSED_FIELDS))
        .withColumns(parsed_columns)
        .select(*JOURNAL_LANDING.columns)
    )


def get_rejected_rows(landing_df: DataFrame) -> DataFrame:
    """Return invalid rows as received. ``bad_field`` names the first field that is malformed, or required but blank."""
    bad_field = coalesce(
        *(when(~is_well_formed([field]), field.name) for field in PARSED_FIELDS)
    )
    return landing_df.filter(~is_well_formed(PARSED_FIELDS)).select(
        *JOURNAL_LANDING.columns, bad_field.alias("bad_field")
    )


# DuckDB reference query for cross-checking: every landing row with its typed fields and bad_field.
VALIDATED_SQL = r"""
WITH trimmed AS (
    SELECT landing_id, source_system, received_at, currency_code, description,
           nullif(trim(COLUMNS('^(journal_|posting_|cost_|amount|created_|modified_)'), ' '), '')
    FROM journal_landing
), judged AS (
    SELECT *, CASE
        WHEN NOT coalesce(journal_entry_id SIMILAR TO '-?[0-9]{1,18}', false) THEN 'journal_entry_id'
        WHEN NOT coalesce(journal_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                          AND TRY_CAST(journal_date AS DATE)::VARCHAR = journal_date, false) THEN 'journal_date'
        WHEN posting_type_id NOT SIMILAR TO '-?[0-9]{1,18}' THEN 'posting_type_id'
        WHEN cost_centre_id NOT SIMILAR TO '-?[0-9]{1,18}' THEN 'cost_centre_id'
        WHEN amount NOT SIMILAR TO '-?[0-9]{1,15}(\.[0-9]+)?' THEN 'amount'
        WHEN length(created_date) <> 19
             OR TRY_CAST(created_date AS TIMESTAMP)::VARCHAR IS DISTINCT FROM created_date THEN 'created_date'
        WHEN length(modified_date) <> 19
             OR TRY_CAST(modified_date AS TIMESTAMP)::VARCHAR IS DISTINCT FROM modified_date THEN 'modified_date'
        END AS bad_field
    FROM trimmed
)
SELECT landing_id, source_system, received_at, bad_field,
       TRY_CAST(journal_entry_id AS BIGINT) AS journal_entry_id, TRY_CAST(journal_date AS DATE) AS journal_date,
       TRY_CAST(posting_type_id AS BIGINT) AS posting_type_id, TRY_CAST(cost_centre_id AS BIGINT) AS cost_centre_id,
       TRY_CAST(amount AS DOUBLE) AS amount, currency_code, description,
       TRY_CAST(created_date AS TIMESTAMP) AS created_date, TRY_CAST(modified_date AS TIMESTAMP) AS modified_date
FROM judged WHERE bad_field IS NULL
UNION ALL BY NAME
SELECT landing_id, source_system, received_at, bad_field FROM judged WHERE bad_field IS NOT NULL
"""
