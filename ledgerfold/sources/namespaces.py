"""Catalog namespaces for the bronze, silver and gold layers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import SparkSession

from ledgerfold.workspace import new_path

FALLBACK_SCHEMA = "dbo"
DEFAULT_SCHEMAS = {"bronze": FALLBACK_SCHEMA, "silver": "silver", "gold": "gold"}


def quote_identifier(*parts: str | None) -> str:
    """Build a quoted, dot-separated SQL identifier from the non-empty parts."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts if part)


def string_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Namespace:
    """A schema, optionally in a named catalog, and the storage format of its tables.

    A trial namespace stores its files in the application's scratch folder, so they last only as long as the application.
    """

    schema: str
    catalog: str | None = None
    table_format: str = "parquet"
    is_trial: bool = False

    @property
    def qualified(self) -> str:
        return quote_identifier(self.catalog, self.schema)

    def qualify(self, name: str) -> str:
        """Return the fully qualified name of a table or view in this schema."""
        return quote_identifier(self.catalog, self.schema, name)

    def create(self, spark: SparkSession) -> None:
        """Create the schema if it does not exist. Non-trial schemas use the catalog's default location."""
        if not spark.catalog.databaseExists(self.qualified):
            location_clause = (
                f"LOCATION {string_literal(new_path(spark))}" if self.is_trial else ""
            )
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.qualified} {location_clause}")

    def folder(self, spark: SparkSession) -> str:
        """Return the schema's storage location, creating the schema if needed."""
        self.create(spark)
        return unquote(spark.catalog.getDatabase(self.qualified).locationUri).rstrip(
            "/"
        )

    def list_tables(self, spark: SparkSession) -> set[str]:
        """Return the names of the tables and permanent views in the schema."""
        return {
            row.tableName
            for row in spark.sql(f"SHOW TABLES IN {self.qualified}").collect()
            if not row.isTemporary
        }


@dataclass(frozen=True)
class Layers:
    """The bronze, silver and gold namespaces of one deployment."""

    bronze: Namespace
    silver: Namespace
    gold: Namespace

    def __post_init__(self) -> None:
        # Three silver views share their names with bronze tables, and gold is separate so it can be shared on its own.
        if self.silver.qualified.lower() in (
            self.bronze.qualified.lower(),
            self.gold.qualified.lower(),
        ):
            raise ValueError(
                f"Silver needs a schema of its own, but another layer is in {self.silver.qualified}."
            )

    @classmethod
    def from_env(cls, env: Mapping[str, str | None] = os.environ) -> Layers:
        """Read ``LEDGERFOLD_<LAYER>_SCHEMA``, ``_CATALOG`` and ``_FORMAT`` for each layer.

        Names are trimmed and otherwise used as given. A schema that is set but null or blank falls back to ``dbo``.
        """

        def get_setting(layer: str, name: str, default: str = "") -> str:
            return (
                env.get(f"LEDGERFOLD_{layer.upper()}_{name}", default) or ""
            ).strip()

        return cls(
            **{
                layer: Namespace(
                    get_setting(layer, "SCHEMA", default) or FALLBACK_SCHEMA,
                    get_setting(layer, "CATALOG") or None,
                    get_setting(layer, "FORMAT").lower() or "parquet",
                )
                for layer, default in DEFAULT_SCHEMAS.items()
            }
        )

    @classmethod
    def trial(cls, label: str = "trial") -> Layers:
        """Return empty layers with uniquely suffixed schemas, to isolate a run from the configured layers."""
        configured_layers = cls.from_env()
        suffix = f"{label}_{uuid.uuid4().hex[:12]}"
        namespaces = configured_layers.by_name.values()
        return cls(
            *(
                replace(ns, schema=f"{ns.schema}_{suffix}", is_trial=True)
                for ns in namespaces
            )
        )

    @property
    def by_name(self) -> dict[str, Namespace]:
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    def drop_trial(self, spark: SparkSession) -> None:
        """Drop the trial schemas and their contents from the catalog. Other schemas are unaffected."""
        for namespace in self.by_name.values():
            if namespace.is_trial:
                spark.sql(f"DROP SCHEMA IF EXISTS {namespace.qualified} CASCADE")
