"""String expressions for descriptions and labels."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    translate,
    trim,
    when,
)

# Matches a reversal's reference to the original entry.
ENTRY_REFERENCE_PATTERN = "JE#([0-9]{1,18})"


def cited_entry_id(description_col: str = "description") -> Column:
    """Extract the first entry id referenced in a description, or null if there is none."""
    return when(
        col(description_col).contains("JE#"),
        regexp_extract(description_col, ENTRY_REFERENCE_PATTERN, 1).try_cast("bigint"),
    )


def is_blank(text_col: str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return coalesce(trim(text_col) == "", lit(True))


def ascii_lower(text_col: Column) -> Column:
    """Lowercase A-Z and leave other characters unchanged. Pure ASCII strings use the much faster ``lower``."""
    is_ascii = length(text_col) == octet_length(text_col)
    return when(is_ascii, lower(text_col)).otherwise(
        translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    )


def normalize_label(label_col: str) -> Column:
    """Normalize a label to Unicode NFC, then trim and lowercase it.

    Spark has no Unicode normalization function, so this calls its bundled ICU library. Reflection calls are slow, so
    apply this to distinct labels rather than to every row.
    """
    return expr(
        f"lower(trim(java_method('com.ibm.icu.text.Normalizer', 'compose', {label_col}, false)))"
    )
