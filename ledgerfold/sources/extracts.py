"""Readers for a source folder, which holds each extract as ``<name>.parquet``: a file or a folder of files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerfold.session import run_concurrently
from ledgerfold.sources.schemas import BRONZE_EXTRACTS, Extract
from ledgerfold.workspace import build_glob, folder_exists

BATCH_BYTES_SETTING = "spark.ledgerfold.bytesPerBatch"
DEFAULT_BATCH_BYTES = 2**40


class LedgerTables(NamedTuple):
    """The three raw tables that make up the general ledger."""

    posting_types: DataFrame
    cost_centres: DataFrame
    entries: DataFrame

    def per_table(
        self, transform: Callable[[Extract, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to each table and union the results, with a leading ``table_name`` column."""
        result_dfs = (
            transform(extract, df).select(lit(extract.name).alias("table_name"), "*")
            for extract, df in zip(BRONZE_EXTRACTS, self)
        )
        return reduce(DataFrame.unionByName, result_dfs)


def read_full_extract(spark: SparkSession, source: str, extract: Extract) -> DataFrame:
    """Read an extract with its declared types, keeping any extra columns.

    Raises ``SchemaError`` if a declared column is missing or has the wrong type, as it would otherwise read as nulls.
    """
    path = _extract_path(source, extract)
    actual_schema = spark.read.parquet(path).schema
    extract.check_columns(actual_schema, path)
    fields = [
        extract.schema[field.name] if field.name in extract.columns else field
        for field in actual_schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_extract(spark: SparkSession, source: str, extract: Extract) -> DataFrame:
    """Like :func:`read_full_extract`, but return only the declared columns."""
    df = read_full_extract(spark, source, extract)
    return df if df.columns == extract.columns else df.select(*extract.columns)


def read_ledger_tables(
    spark: SparkSession, source: str, read_fn: Callable[..., DataFrame] = read_extract
) -> LedgerTables:
    """Read the posting types, cost centres and journal entries from a source folder."""
    return LedgerTables(
        *run_concurrently(
            spark,
            *(partial(read_fn, spark, source, extract) for extract in BRONZE_EXTRACTS),
        )
    )


def stream_extract(spark: SparkSession, source: str, extract: Extract) -> DataFrame:
    """Stream an extract's files, splitting any backlog into micro-batches of ``spark.ledgerfold.bytesPerBatch``.

    If data has already arrived, its schema is validated first.
    """
    path = _extract_path(source, extract)
    if folder_exists(spark, path) and spark.read.schema(extract.schema).parquet(
        path
    ).take(1):
        read_full_extract(spark, source, extract)
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(extract.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A plain path must be a folder, whereas a glob also matches a single file.
    return reader.parquet(
        build_glob(str(source).rstrip("/"), [f"{extract.name}.parquet"])
    )


def _extract_path(source: str, extract: Extract) -> str:
    return f"{str(source).rstrip('/')}/{extract.name}.parquet"
