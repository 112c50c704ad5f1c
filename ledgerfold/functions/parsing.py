"""Strict validation and parsing of strings from source systems. Malformed input never fails a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, trim, when
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StructField,
    TimestampNTZType,
)

# Valid Gregorian dates: the month-day pairs common to all years, plus 29 February in leap years.
_MONTH_DAY_PATTERN = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
_DATE_PATTERN = f"(?:(?!0000)[0-9]{{4}}-(?:{_MONTH_DAY_PATTERN})|(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)-02-29)"

# The only accepted format for each type. A cast alone would also accept "1e3", "NaN", "+7" or "2026-2".
_TYPE_PATTERNS = {
    LongType(): "-?[0-9]{1,18}",
    DoubleType(): r"-?[0-9]{1,15}(?:\.[0-9]+)?",
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def parse_field(field: StructField) -> Column:
    """Cast a well-formed string column to the field's type. Blank values become null."""
    trimmed = trim(field.name)
    return when(trimmed != "", trimmed.try_cast(field.dataType))


def is_well_formed(fields: Sequence[StructField]) -> Column:
    """Check that each string column, once trimmed, matches its type's format or is blank and nullable.

    The columns are concatenated and matched with a single regex, which is faster than one match per column. No valid
    value contains the separator.
    """
    patterns = (
        f" *+(?:{_TYPE_PATTERNS[field.dataType]} *+){'?' if field.nullable else ''}"
        for field in fields
    )
    concatenated = concat_ws(
        ";", *(expr(f"ifnull({field.name}, '')") for field in fields)
    )
    return concatenated.rlike(rf"\A{';'.join(patterns)}\z")
