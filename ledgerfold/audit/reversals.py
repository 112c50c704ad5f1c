"""Trace reversals to their original entries using the references in their descriptions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    struct,
)

from ledgerfold.functions.money import to_decimal, exact_sum
from ledgerfold.functions.periods import YEAR_END
from ledgerfold.functions.text import ENTRY_REFERENCE_PATTERN, cited_entry_id
from ledgerfold.layers.changes import CURRENT_ROWS_SQL, ENTRY_ID, get_latest_rows
from ledgerfold.layers.silver import filter_complete_entries
from ledgerfold.operators.forest import find_roots
from ledgerfold.operators.id_sets import build_id_bitmap, members, exclude_ids
from ledgerfold.operators.joins import lookup
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY, POSTING_TYPE
from ledgerfold.workspace import materialize

ACCRUAL_PREFIX = "ACR"


def extract_entry_references(entries: DataFrame) -> DataFrame:
    """Return (entry id, referenced id) pairs. Only a lower id can be reversed, which also rules out cycles."""
    return entries.select(
        "journal_entry_id", cited_entry_id().alias("cited_id")
    ).filter("cited_id < journal_entry_id")


def find_unreversed_accruals(
    entries: DataFrame, posting_types: DataFrame, as_of: date, prefix: str
) -> DataFrame:
    """Return complete accruals, of active or retired types, that no complete entry has referenced by ``as_of``."""
    posted_entries = filter_complete_entries(entries).filter(
        col("journal_date") <= as_of
    )
    accrual_types = posting_types.filter(col("posting_type_code").startswith(prefix))
    accruals = posted_entries.join(accrual_types, "posting_type_id", "left_semi")
    return exclude_ids(
        accruals,
        "journal_entry_id",
        build_id_bitmap(extract_entry_references(posted_entries), "cited_id"),
    ).select(
        "journal_entry_id",
        "journal_date",
        "posting_type_id",
        "cost_centre_id",
        "currency_code",
        "amount",
        datediff(lit(as_of), "journal_date").alias("age_days"),
    )


def build_reversal_chains(entries: DataFrame) -> DataFrame:
    """Return the parent, root, depth and chain size for every entry id that has a parent or is one.

    An entry's parent is the lowest id that its rows reference and that exists in the journal.
    """
    valid_references = members(
        extract_entry_references(entries),
        "cited_id",
        build_id_bitmap(entries, "journal_entry_id"),
    )
    edges = valid_references.groupBy(col("journal_entry_id").alias("node")).agg(
        F.min("cited_id").alias("parent")
    )
    descendants = find_roots(edges)
    chain_sizes = descendants.groupBy("root").agg((count("*") + 1).alias("size"))
    roots = chain_sizes.selectExpr(
        "root AS node", "bigint(NULL) AS parent", "root", "0 AS depth", "size"
    )
    return roots.unionByName(lookup(descendants, chain_sizes, ["root"])).toDF(
        "journal_entry_id",
        "parent_entry_id",
        "root_entry_id",
        "chain_depth",
        "chain_size",
    )


def find_invalid_reversals(entries: DataFrame) -> DataFrame:
    """Return the referenced ids with invalid reversals. Only each entry's latest row is used, and only if complete.

    ``finding`` is the first match among ``unknown_entry``, ``not_earlier`` (referenced by itself or by a lower id),
    ``other_ledger`` (reversed in another cost centre or currency) and ``amount_remains``. Partial reversals are
    summed; ``remaining_amount`` is the original amount plus the reversals in the same ledger.
    """
    referenced_id = cited_entry_id().alias("cited_id")
    linked_ids = (
        entries.select(ENTRY_ID, referenced_id)
        .dropna()
        .select(explode(array(ENTRY_ID, "cited_id")).alias("id"))
    )
    linked_entries = get_latest_rows(
        JOURNAL_ENTRY,
        members(entries, ENTRY_ID, materialize(build_id_bitmap(linked_ids, "id"))),
    )
    ledger = struct("cost_centre_id", "currency_code").alias("ledger")
    current_entries = materialize(
        filter_complete_entries(linked_entries).select(
            ENTRY_ID, ledger, "amount", referenced_id
        )
    )

    originals = current_entries.selectExpr(
        f"{ENTRY_ID} AS cited_id", "ledger AS cited_ledger", "amount AS cited_amount"
    )
    reversal_summary = (
        current_entries.filter("cited_id IS NOT NULL")
        .transform(lookup, originals, ["cited_id"])
        .groupBy(
            "cited_id",
            "cited_ledger.cost_centre_id",
            "cited_ledger.currency_code",
            "cited_amount",
        )
        .agg(
            count("*").alias("reversal_count"),
            expr(f"bool_or({ENTRY_ID} <= cited_id) AS not_earlier"),
            expr("bool_or(ledger != cited_ledger) AS other_ledger"),
            exact_sum("amount", "int(ledger = cited_ledger)").alias("undone"),
        )
        .withColumn("remaining", to_decimal("cited_amount") + col("undone"))
    )
    finding_sql = (
        "CASE WHEN cited_amount IS NULL THEN 'unknown_entry' WHEN not_earlier THEN 'not_earlier'"
        " WHEN other_ledger THEN 'other_ledger' WHEN remaining != 0 THEN 'amount_remains' END AS finding"
    )
    return reversal_summary.selectExpr(
        "cited_id AS cited_entry_id",
        finding_sql,
        "cost_centre_id",
        "currency_code",
        "cited_amount AS amount",
        "reversal_count",
        "double(remaining) AS remaining_amount",
    ).filter("finding IS NOT NULL")


def open_accruals(
    spark: SparkSession,
    source: str,
    as_of: date = YEAR_END,
    prefix: str = ACCRUAL_PREFIX,
) -> DataFrame:
    """List the accruals that no later entry has reversed, with their age."""
    entries, posting_types = (
        read_extract(spark, source, extract)
        for extract in (JOURNAL_ENTRY, POSTING_TYPE)
    )
    return find_unreversed_accruals(entries, posting_types, as_of, prefix)


def reversal_chains(spark: SparkSession, source: str) -> DataFrame:
    """Trace reversals, including reversals of reversals, back to the root entry of each chain."""
    return build_reversal_chains(read_extract(spark, source, JOURNAL_ENTRY))


def reversal_exceptions(spark: SparkSession, source: str) -> DataFrame:
    """Find reversals that reference no earlier entry, are posted to another ledger, or do not offset the amount."""
    return find_invalid_reversals(read_extract(spark, source, JOURNAL_ENTRY))


# DuckDB reference queries for cross-checking results.
_REFERENCED_ID_SQL = f"nullif(regexp_extract(description, '{ENTRY_REFERENCE_PATTERN}', 1), '')::BIGINT AS cited"
_ENTRY_REFERENCES_SQL = f"SELECT *, {_REFERENCED_ID_SQL} FROM journal_entry"

UNREVERSED_ACCRUALS_SQL = f"""
WITH posted AS ({_ENTRY_REFERENCES_SQL} WHERE amount IS NOT NULL AND journal_date <= '{YEAR_END}')
SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, currency_code, amount,
       (DATE '{YEAR_END}' - journal_date)::INT AS age_days
FROM posted accrual
WHERE posting_type_id IN (SELECT posting_type_id FROM posting_type WHERE posting_type_code LIKE '{ACCRUAL_PREFIX}%')
  AND NOT EXISTS (FROM posted WHERE cited = accrual.journal_entry_id AND journal_entry_id > accrual.journal_entry_id)
"""

REVERSAL_CHAINS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT journal_entry_id AS id, min(cited) AS parent FROM ({_ENTRY_REFERENCES_SQL})
    WHERE cited < journal_entry_id AND cited IN (SELECT journal_entry_id FROM journal_entry)
    GROUP BY ALL
), walk(journal_entry_id, parent_entry_id, root_entry_id, chain_depth) AS (
    SELECT DISTINCT parent, NULL::BIGINT, parent, 0 FROM links WHERE parent NOT IN (SELECT id FROM links)
    UNION ALL
    SELECT id, parent, root_entry_id, chain_depth + 1 FROM links JOIN walk ON parent = journal_entry_id
)
SELECT *, count(*) OVER (PARTITION BY root_entry_id) AS chain_size FROM walk
"""

INVALID_REVERSALS_SQL = f"""
WITH posted AS (
    SELECT *, {_REFERENCED_ID_SQL}, (cost_centre_id, currency_code) AS ledger, amount::VARCHAR::DECIMAL(38, 4) AS exact
    FROM ({CURRENT_ROWS_SQL}) WHERE amount IS NOT NULL
), judged AS (
    SELECT r.cited AS cited_entry_id, o.cost_centre_id, o.currency_code, o.amount, count(*) AS reversal_count,
           (o.exact + sum(if(r.ledger IS DISTINCT FROM o.ledger, 0, r.exact)))::DOUBLE AS remaining_amount,
           CASE WHEN o.amount IS NULL THEN 'unknown_entry'
                WHEN min(r.journal_entry_id) <= r.cited THEN 'not_earlier'
                WHEN bool_or(r.ledger IS DISTINCT FROM o.ledger) THEN 'other_ledger'
                WHEN remaining_amount <> 0 THEN 'amount_remains' END AS finding
    FROM posted r LEFT JOIN posted o ON r.cited = o.journal_entry_id
    WHERE r.cited IS NOT NULL
    GROUP BY r.cited, o.cost_centre_id, o.currency_code, o.amount, o.exact
)
SELECT cited_entry_id, finding, * EXCLUDE (cited_entry_id, finding) FROM judged WHERE finding IS NOT NULL
"""
