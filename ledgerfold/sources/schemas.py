"""The declared schema of each extract. Non-nullable fields are required."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Maps a declared type to the alternative type that a source may use for it.
_COMPATIBLE_TYPES = {LongType(): IntegerType(), TimestampNTZType(): TimestampType()}


class SchemaError(ValueError):
    """Raised when data lacks its declared columns, types or required values."""


@dataclass(frozen=True)
class Extract:
    """A table that a source system delivers as ``<name>.parquet``."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    def check_columns(self, actual_schema: StructType, location: str) -> None:
        """Raise ``SchemaError`` if a declared column is missing or has an incompatible type. Extra columns are allowed."""
        actual_types = {field.name: field.dataType for field in actual_schema}
        errors = []
        for field in self.schema:
            if field.name not in actual_types:
                errors.append(f"column {field.name} is missing")
            elif actual_types[field.name] not in (
                field.dataType,
                _COMPATIBLE_TYPES.get(field.dataType),
            ):
                errors.append(
                    f"column {field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
                )
        if errors:
            raise SchemaError(f"{location}: {'; '.join(errors)}")


_AUDIT_FIELDS = [
    StructField("created_date", TimestampNTZType()),
    StructField("modified_date", TimestampNTZType()),
]
_IS_ACTIVE = StructField("is_active", BooleanType(), nullable=False)
_RECEIVED_AT = StructField("received_at", TimestampNTZType(), nullable=False)


def _define_extract(name: str, *fields: StructField) -> Extract:
    return Extract(name, StructType(list(fields)))


POSTING_TYPE = _define_extract(
    "posting_type",
    StructField("posting_type_id", LongType(), nullable=False),
    StructField("posting_type_code", StringType(), nullable=False),
    StructField("posting_type_description", StringType()),
    _IS_ACTIVE,
    *_AUDIT_FIELDS,
)

COST_CENTRE = _define_extract(
    "cost_centre",
    StructField("cost_centre_id", LongType(), nullable=False),
    StructField("cost_centre_code", StringType(), nullable=False),
    StructField("cost_centre_name", StringType()),
    StructField("department", StringType()),
    _IS_ACTIVE,
    *_AUDIT_FIELDS,
)

JOURNAL_ENTRY = _define_extract(
    "journal_entry",
    StructField("journal_entry_id", LongType(), nullable=False),
    StructField("journal_date", DateType(), nullable=False),
    StructField("posting_type_id", LongType()),
    StructField("cost_centre_id", LongType()),
    StructField("amount", DoubleType()),
    StructField("currency_code", StringType()),
    StructField("description", StringType()),
    *_AUDIT_FIELDS,
)

# A later full snapshot of the cost centres.
COST_CENTRE_RELOAD = _define_extract(
    "cost_centre_reload", *COST_CENTRE.schema, StructField("site_name", StringType())
)

# Change feed of inserted and updated entries, each as a full row. A higher change_id is a later change.
JOURNAL_ENTRY_CHANGE = _define_extract(
    "journal_entry_change",
    StructField("change_id", LongType(), nullable=False),
    *JOURNAL_ENTRY.schema,
    _RECEIVED_AT,
)

# Raw entries from the source systems, with every entry field as a string.
JOURNAL_LANDING = _define_extract(
    "journal_landing",
    StructField("landing_id", LongType(), nullable=False),
    StructField("source_system", StringType(), nullable=False),
    _RECEIVED_AT,
    *(StructField(column, StringType()) for column in JOURNAL_ENTRY.columns),
)

# Units of the group currency per unit of each currency. A higher rate_id is a later quote.
EXCHANGE_RATE = _define_extract(
    "exchange_rate",
    StructField("rate_id", LongType(), nullable=False),
    StructField("currency_code", StringType()),
    StructField("rate_date", DateType(), nullable=False),
    StructField("rate", DoubleType()),
)

# Budget lines, which are additive within a department, currency and month.
DEPARTMENT_BUDGET = _define_extract(
    "department_budget",
    StructField("budget_line_id", LongType(), nullable=False),
    StructField("department", StringType()),
    StructField("currency_code", StringType()),
    StructField("budget_date", DateType(), nullable=False),
    StructField("amount", DoubleType()),
)

BRONZE_EXTRACTS = (POSTING_TYPE, COST_CENTRE, JOURNAL_ENTRY)
