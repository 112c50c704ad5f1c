"""Helpers for reading corpus tables and for deduplicating and filtering documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, struct

from ledgerfold.workspace import get_size_bytes

# Spark's minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 << 20

# Broadcast up to this many ids to avoid shuffling the document text.
MAX_BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the source directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents table.

    Text processing is CPU-intensive, so a table too small to give each core a scan task is repartitioned.
    """
    docs_df = read_table(spark, source, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        get_size_bytes(spark, f"{source}/documents.parquet")
        < parallelism * _MIN_SPLIT_BYTES
    )
    return docs_df.repartition(parallelism, "doc_id") if is_small else docs_df


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are dropped.

    If there are no duplicates, only the ids are shuffled.
    """
    docs_df = docs_df.filter(col("doc_id").isNotNull())
    if docs_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_df
    max_row = max_by(
        struct(*(docs_df[f"`{name}`"] for name in docs_df.columns)),
        coalesce("text", lit("")),
    )
    return docs_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def filter_by_id(
    docs_df: DataFrame, ids_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids_df``, or exclude them with ``left_anti``.

    Eagerly counts ``ids_df`` to decide whether to broadcast it.
    """
    ids_df = ids_df.select("doc_id")
    joined_df = docs_df.join(
        broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df,
        "doc_id",
        how,
    )
    return joined_df.select(*(f"`{name}`" for name in docs_df.columns))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
