"""Catalog tables that are updated in place, using writes that can be retried after a failure."""

from __future__ import annotations

import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.sources.namespaces import Namespace, string_literal
from ledgerfold.workspace import folder_exists

# Other formats may ignore dynamic partition overwrite mode, which would delete all other partitions.
_PARTITION_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class NamedTable:
    """A table identifier that resolves to a qualified catalog name and a storage path."""

    namespace: Namespace
    name: str

    @property
    def qualified(self) -> str:
        return self.namespace.qualify(self.name)

    def path(self, spark: SparkSession) -> str:
        return f"{self.namespace.folder(spark)}/{self.name}"


@dataclass(frozen=True)
class Table(NamedTable):
    """A table in one folder, optionally partitioned by one column. Writes do not shuffle the input."""

    partition: str | None = None

    def __post_init__(self) -> None:
        if self.partition and self.namespace.table_format not in _PARTITION_FORMATS:
            raise ValueError(
                f"{self.qualified} must be stored as {' or '.join(_PARTITION_FORMATS)} for this job."
            )

    def has_partitions(self, spark: SparkSession) -> bool:
        """Return whether a partitioned table has been written to. Queries the catalog without listing files."""
        return not spark.sql(f"SHOW PARTITIONS {self.qualified}").isEmpty()

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table, picking up recent writes from other sessions, such as a streaming query's."""
        spark.catalog.refreshTable(self.qualified)
        return spark.table(self.qualified)

    def create_like(self, df: DataFrame) -> None:
        """Register the table in the catalog with the schema of ``df``, which may be streaming. No rows are read.

        Also recovers unregistered partitions written by an earlier or interrupted run.
        """
        spark = df.sparkSession
        partition_clause = (
            f"PARTITIONED BY ({self.partition})" if self.partition else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified} ({df.schema.toNullable().toDDL()})"
            f" USING {self.namespace.table_format} {partition_clause} LOCATION {string_literal(self.path(spark))}"
        )
        if self.partition and folder_exists(spark, self.path(spark)):
            spark.catalog.recoverPartitions(self.qualified)

    def append(self, df: DataFrame) -> None:
        """Append ``df``. A failure may leave a partial write."""
        self._insert("INTO", self._in_column_order(df))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. Retry the write if it is interrupted."""
        self._insert("OVERWRITE", self._in_column_order(df))

    def empty_partition(self, spark: SparkSession, value: str) -> None:
        """Truncate one partition by overwriting it with an empty DataFrame."""
        empty_df = spark.createDataFrame(
            [], spark.table(self.qualified).drop(self.partition).schema
        ).limit(0)
        self._insert(
            "OVERWRITE",
            empty_df,
            "static",
            f"PARTITION ({self.partition} = {string_literal(value)})",
        )

    def _insert(
        self,
        insert_mode: str,
        df: DataFrame,
        overwrite_mode: str = "dynamic",
        partition_clause: str = "",
    ) -> None:
        # With Hadoop's default attempt ID, this write would also commit files left behind by a killed job.
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}'"
        )
        target = f"{self.qualified} WITH ({attempt_option}, partitionOverwriteMode = '{overwrite_mode}') {partition_clause}"
        df.sparkSession.sql(
            f"INSERT {insert_mode} {target} SELECT * FROM {{rows}}", rows=df
        )

    def _in_column_order(self, df: DataFrame) -> DataFrame:
        return df.select(*df.sparkSession.table(self.qualified).columns)
