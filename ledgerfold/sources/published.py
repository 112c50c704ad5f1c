"""Versioned tables that are published by writing to a new folder and then switching the table's location.

Rows are written once, and published files are immutable. A commit record stored alongside the files lists the folders
that make up the table, so adding that record applies a change atomically. The catalog entry only points at those
folders, and any later run can rebuild it from the commit log.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from ledgerfold.sources.namespaces import string_literal
from ledgerfold.sources.records import CommitLog
from ledgerfold.sources.schemas import SchemaError
from ledgerfold.sources.tables import NamedTable
from ledgerfold.workspace import build_glob, make_folder, list_folder, new_subfolder

_PARTITION_COLUMN = "stored_part"

# The partition key of an unpartitioned table, and the folder name for an empty table.
_UNPARTITIONED = ""
_EMPTY = "empty"


class TableVersion(NamedTuple):
    """A table snapshot: its schema, partition subfolders, job metadata (``marks``) and previous version number."""

    columns: dict
    parts: dict[str, str]
    marks: dict[str, Any]
    previous: int


@dataclass(frozen=True)
class PublishedTable(NamedTable):
    """A versioned catalog table, optionally partitioned by the SQL expression ``part_by``."""

    part_by: str | None = None

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any run has published a version of this table."""
        return self._records(spark).count() > 0

    def parts(self, spark: SparkSession) -> dict[str, str]:
        """Return each partition's subfolder, which changes whenever the partition is rewritten."""
        return self._current(spark).parts

    def marks(self, spark: SparkSession) -> dict[str, Any]:
        """Return the metadata committed with the current version, or an empty dict if there is none."""
        return (self._records(spark).last() or {}).get("marks", {})

    def read(
        self,
        spark: SparkSession,
        partitions: Iterable[str] | None = None,
        hidden: Sequence[StructField] = (),
    ) -> DataFrame:
        """Read the current version, or only ``partitions``, plus any ``hidden`` columns that exist only in the files."""
        version = self._current(spark)
        folders = [
            version.parts[key]
            for key in (version.parts if partitions is None else partitions)
            if key in version.parts
        ]
        return self._load(
            spark, StructType([*StructType.fromJson(version.columns), *hidden]), folders
        )

    def create_like(self, df: DataFrame) -> None:
        """Publish an empty table with the schema of ``df``, which may be streaming, unless the table already exists."""
        if not self.exists(df.sparkSession):
            self._publish(
                df.sparkSession,
                TableVersion(df.schema.toNullable().jsonValue(), {}, {}, 0),
                after=0,
            )

    def replace(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        marks: Mapping | None = None,
    ) -> None:
        """Overwrite the table's data and schema. ``validate`` can raise to reject the written rows before the commit."""
        partitions = self._write(df, validate)
        version_number = self._records(df.sparkSession).count()
        version = TableVersion(
            df.schema.toNullable().jsonValue(),
            partitions,
            dict(marks or {}),
            version_number,
        )
        self._publish(df.sparkSession, version, after=version_number)

    def replace_parts(
        self, df: DataFrame, partitions: Iterable[object], marks: Mapping | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may be derived from them and may leave some empty.

        ``df`` must have no rows in other partitions. Columns not in the table schema are written as hidden columns.
        """
        commit_log = self._records(df.sparkSession)
        replaced_keys = set(map(str, partitions))
        version_number = commit_log.count()
        if not version_number:
            return self.replace(df, marks=marks)
        current = TableVersion(**commit_log.get(version_number))
        target_types = {
            field.name: field.dataType for field in StructType.fromJson(current.columns)
        }
        columns_to_cast = {
            field.name
            for field in df.schema
            if field.dataType != target_types.get(field.name, field.dataType)
        }
        written = self._write(
            df.withColumns(
                {name: df[name].cast(target_types[name]) for name in columns_to_cast}
            )
        )
        unchanged = {
            key: folder
            for key, folder in current.parts.items()
            if key not in replaced_keys
        }
        self._publish(
            df.sparkSession,
            TableVersion(
                current.columns, unchanged | written, dict(marks or {}), version_number
            ),
            version_number,
        )

    def restore(self, spark: SparkSession) -> None:
        """Roll back the last change by republishing the previous version."""
        commit_log = self._records(spark)
        version_number = commit_log.count()
        previous_number = self._current(spark).previous
        if not previous_number:
            raise SchemaError(f"{self.qualified} has no earlier version.")
        self._publish(
            spark, TableVersion(**commit_log.get(previous_number)), after=version_number
        )

    def register(self, spark: SparkSession) -> bool:
        """Sync the catalog entry with the current version if needed. Return whether a version exists."""
        record = self._records(spark).last()
        if record:
            self._point_catalog_at(spark, TableVersion(**record))
        return bool(record)

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List the folders that neither the current nor the previous version references, without deleting them."""
        root = self.path(spark)
        current = self._current(spark)
        previous = self._records(spark).get(current.previous) or {"parts": {}}
        referenced = {*current.parts.values(), *previous["parts"].values(), _EMPTY}
        partly_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        folders = [
            f"{parent}/{child}"
            for parent in partly_referenced
            for child in list_folder(spark, f"{root}/{parent}")
        ]
        folders += [
            folder
            for folder in list_folder(spark, root)
            if folder not in partly_referenced
        ]
        return sorted(
            f"{root}/{folder}"
            for folder in folders
            if folder not in referenced and folder.split("/")[-1][0] not in "._"
        )

    def _records(self, spark: SparkSession) -> CommitLog:
        return CommitLog(spark, f"{self.path(spark)}/_versions")

    def _current(self, spark: SparkSession) -> TableVersion:
        record = self._records(spark).last()
        if record is None:
            raise SchemaError(f"Table {self.qualified} is missing; load it first.")
        return TableVersion(**record)

    def _load(
        self, spark: SparkSession, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).load(
            build_glob(self.path(spark), folders), self.namespace.table_format
        )

    def _write(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> dict[str, str]:
        spark = df.sparkSession
        root = self.path(df.sparkSession)
        with new_subfolder(spark, root) as subfolder:
            if self.part_by:
                writer = df.withColumn(
                    _PARTITION_COLUMN, expr(self.part_by)
                ).write.partitionBy(_PARTITION_COLUMN)
                writer.save(f"{root}/{subfolder}", self.namespace.table_format)
                folders = [
                    folder
                    for folder in list_folder(spark, f"{root}/{subfolder}")
                    if folder.startswith(_PARTITION_COLUMN)
                ]
                partitions = {
                    folder.partition("=")[2]: f"{subfolder}/{folder}"
                    for folder in folders
                }
            else:
                df.write.save(f"{root}/{subfolder}", self.namespace.table_format)
                partitions = {_UNPARTITIONED: subfolder}
            if validate:
                validate(self._load(spark, df.schema, list(partitions.values())))
        return partitions

    def _publish(self, spark: SparkSession, version: TableVersion, after: int) -> None:
        if not version.parts:
            make_folder(spark, f"{self.path(spark)}/{_EMPTY}")
        self._records(spark).add(version._asdict(), after)
        self._point_catalog_at(spark, version)

    def _point_catalog_at(self, spark: SparkSession, version: TableVersion) -> None:
        """Sync the catalog entry with ``version``, switching its location in one step and adding new columns in place.

        Spark's built-in catalog can only drop a column or change its type by recreating the table.
        """
        fields = StructType.fromJson(version.columns).fields
        location_clause = f"LOCATION {string_literal(build_glob(self.path(spark), sorted(version.parts.values()) or [_EMPTY]))}"

        def hash_schema(column_count: int) -> str:
            return _digest(
                f"{StructType(fields[:column_count]).json()} {self.namespace.table_format}"
            )

        def alter_table(*clauses: str) -> None:
            for clause in clauses:
                spark.sql(f"ALTER TABLE {self.qualified} {clause}")

        properties = {}
        if spark.catalog.tableExists(self.qualified):
            properties = dict(
                spark.sql(f"SHOW TBLPROPERTIES {self.qualified}").collect()
            )
        matched_column_count = {
            hash_schema(n): n for n in range(1, len(fields) + 1)
        }.get(properties.get("columns_digest"))
        properties_clause = f"TBLPROPERTIES (columns_digest = '{hash_schema(len(fields))}', files_digest = '{_digest(location_clause)}')"
        if not matched_column_count:
            table_ddl = (
                f"({StructType(fields).toDDL()}) USING {self.namespace.table_format}"
            )
            spark.sql(f"DROP TABLE IF EXISTS {self.qualified}")
            spark.sql(
                f"CREATE TABLE {self.qualified} {table_ddl} {location_clause} {properties_clause}"
            )
        elif matched_column_count < len(fields):
            # Unset the digest first, so that the next run recreates the entry if this update is interrupted.
            add_columns_clause = (
                f"ADD COLUMNS ({StructType(fields[matched_column_count:]).toDDL()})"
            )
            alter_table(
                "UNSET TBLPROPERTIES (columns_digest)",
                f"SET {location_clause}",
                add_columns_clause,
                f"SET {properties_clause}",
            )
        elif properties.get("files_digest") != _digest(location_clause):
            alter_table(f"SET {location_clause}", f"SET {properties_clause}")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
