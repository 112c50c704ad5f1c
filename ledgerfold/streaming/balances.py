"""Cost centre balances maintained incrementally from a stream with out-of-order and duplicate changes.

The cost of a micro-batch scales with its size: it reads only the ID buckets it touches and appends its signed movements
to the movement table. The movements are compacted periodically, so that reading the balances stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, struct

from ledgerfold.functions.money import exact_sum
from ledgerfold.layers.changes import CHANGED_JOURNAL_SQL, ENTRY_ID, get_latest_changes
from ledgerfold.layers.silver import filter_complete_entries
from ledgerfold.operators.id_sets import build_id_bitmap, members
from ledgerfold.operators.pruning import build_id_range_filter, partition_values
from ledgerfold.sources.extracts import read_extract, stream_extract
from ledgerfold.sources.namespaces import Layers
from ledgerfold.sources.published import PublishedTable
from ledgerfold.sources.schemas import JOURNAL_ENTRY, JOURNAL_ENTRY_CHANGE
from ledgerfold.sources.tables import Table
from ledgerfold.streaming.sinks import LAST_BATCH, run_once_per_batch
from ledgerfold.workspace import cached, written

# Blocks of consecutive IDs are assigned round-robin to a fixed number of buckets, capping partitions for sparse IDs.
ID_BLOCK_BITS = 22
ID_FOLDERS = 1024

# Compact the movement table once it has this many batch partitions.
COMPACT_AFTER = 32

BALANCE_VIEW = "centre_balance_live"

_LEDGER_KEYS = ("cost_centre_id", "currency_code")
_POSTING_COLUMNS = (*_LEDGER_KEYS, "amount")

_SUM_MOVEMENTS_SQL = f"""
SELECT {", ".join(_LEDGER_KEYS)}, sum(entry_count) AS entry_count, sum(exact_total) AS exact_total
FROM {{movements}} GROUP BY ALL HAVING sum(entry_count) > 0
"""


def movement_table(layers: Layers) -> PublishedTable:
    """Return the table of signed counts and exact totals per cost centre and currency, which sum to current balances."""
    return PublishedTable(layers.gold, "centre_balance_movement", "batch_id")


def opening_table(layers: Layers) -> PublishedTable:
    """Return the snapshot table of each entry's postings at the time the balances were initialised."""
    return PublishedTable(layers.silver, "centre_balance_opening", "id_folder")


def change_table(layers: Layers) -> Table:
    """Return the table of applied changes and their batch IDs."""
    return Table(layers.silver, "centre_balance_change", "id_folder")


def maintain_balances(
    layers: Layers, entries: DataFrame, changes_df: DataFrame
) -> None:
    """Apply the stream ``changes_df`` to the stored balances, initialising them from ``entries`` on the first run."""
    spark = changes_df.sparkSession
    movements = movement_table(layers)
    opening_snapshot = opening_table(layers)
    change_log = change_table(layers)
    changes_df = changes_df.select(
        ENTRY_ID, "change_id", *_POSTING_COLUMNS, _id_folder()
    )
    change_log.create_like(_with_batch_id(changes_df, 0))
    if not movements.exists(spark):
        opening_snapshot.replace(
            filter_complete_entries(entries).select(
                ENTRY_ID, *_POSTING_COLUMNS, _id_folder()
            )
        )
        movements.replace(
            _with_batch_id(
                _aggregate_postings(
                    opening_snapshot.read(spark).withColumn("copies", lit(1))
                ),
                -1,
            )
        )
    movements.register(spark)
    view = layers.gold.qualify(BALANCE_VIEW)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {_SUM_MOVEMENTS_SQL.format(movements=movements.qualified)}"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        with cached(batch_df):
            buckets = partition_values(batch_df, "id_folder")
            id_range_filter = build_id_range_filter(batch_df, ENTRY_ID)
            # Exclude this batch's own changes, so that a replay sees the same state as the first attempt.
            history_df = change_log.read(session).filter(
                col("id_folder").isin(buckets) & (col("batch_id") < batch_id)
            )
            with written(
                _get_effective_changes(batch_df, history_df.filter(id_range_filter))
            ) as effective_df:
                change_log.append(
                    _with_batch_id(effective_df, batch_id).hint(
                        "rebalance", "id_folder"
                    )
                )
                _append_movements(
                    movements,
                    _aggregate_postings(
                        _compute_movements(
                            effective_df,
                            opening_snapshot.read(session, buckets).filter(
                                id_range_filter
                            ),
                        )
                    ),
                    batch_id,
                )

    run_once_per_batch(changes_df, movements, process_batch)


def stream_centre_balances(
    spark: SparkSession, source: str, layers: Layers | None = None
) -> DataFrame:
    """Update the stored cost centre balances from the stream of new and corrected entries, and return them."""
    layers = layers or Layers.trial()
    changes_df = stream_extract(spark, source, JOURNAL_ENTRY_CHANGE)
    maintain_balances(layers, read_extract(spark, source, JOURNAL_ENTRY), changes_df)
    balances_df = spark.table(layers.gold.qualify(BALANCE_VIEW))
    return balances_df.selectExpr(
        *_LEDGER_KEYS, "entry_count", "double(exact_total) AS balance"
    )


def _id_folder() -> Column:
    return pmod(shiftright(ENTRY_ID, ID_BLOCK_BITS), ID_FOLDERS).alias("id_folder")


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", lit(batch_id).cast("bigint"))


def _append_movements(
    movements: PublishedTable, totals_df: DataFrame, batch_id: int
) -> None:
    spark = totals_df.sparkSession
    metadata = {LAST_BATCH: batch_id}
    new_movements_df = _with_batch_id(totals_df, batch_id)
    if len(movements.parts(spark)) < COMPACT_AFTER:
        movements.replace_parts(new_movements_df, [batch_id], metadata)
    else:
        compacted_df = spark.sql(
            _SUM_MOVEMENTS_SQL,
            movements=new_movements_df.unionByName(movements.read(spark)),
        )
        movements.replace(_with_batch_id(compacted_df, batch_id), marks=metadata)


def _get_effective_changes(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each entry's latest change in ``batch_df``, unless it is no newer than the last applied one (``held``)."""
    last_applied_df = get_latest_changes(
        members(history_df, ENTRY_ID, build_id_bitmap(batch_df, ENTRY_ID))
    )
    joined_df = get_latest_changes(batch_df).join(
        last_applied_df.select(ENTRY_ID, struct("*").alias("held")), ENTRY_ID, "left"
    )
    return joined_df.filter("held IS NULL OR held.change_id < change_id")


def _compute_movements(effective_df: DataFrame, opening_df: DataFrame) -> DataFrame:
    """Return postings with signed ``copies``: +1 for each change, -1 for the change or opening rows it supersedes."""
    first_change_ids = build_id_bitmap(effective_df.filter("held IS NULL"), ENTRY_ID)
    superseded_opening_df = members(opening_df, ENTRY_ID, first_change_ids).select(
        *_POSTING_COLUMNS
    )
    superseded_df = superseded_opening_df.union(
        effective_df.select("held.*").select(*_POSTING_COLUMNS)
    )
    return effective_df.selectExpr(*_POSTING_COLUMNS, "1 AS copies").union(
        superseded_df.selectExpr("*", "-1 AS copies")
    )


def _aggregate_postings(postings: DataFrame) -> DataFrame:
    return (
        postings.filter("amount IS NOT NULL")
        .groupBy(*_LEDGER_KEYS)
        .agg(
            F.sum("copies").alias("entry_count"),
            exact_sum("amount", "copies").alias("exact_total"),
        )
    )


# DuckDB reference query for cross-checking.
CURRENT_BALANCES_SQL = f"""
SELECT cost_centre_id, currency_code, count(*) AS entry_count, sum(amount::VARCHAR::DECIMAL(38, 4))::DOUBLE AS balance
FROM ({CHANGED_JOURNAL_SQL}) WHERE amount IS NOT NULL GROUP BY ALL
"""
