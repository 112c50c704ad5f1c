"""Suggested repairs for quarantined rows, to be approved by a reviewer or the source system.

Rules only rewrite unambiguous values. Ambiguous ones such as "03/02/2026" and "1,204" get no suggestion.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, regexp_replace, transform, trim, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StructField,
    TimestampNTZType,
)

from ledgerfold.functions.parsing import is_well_formed
from ledgerfold.sources import landing
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY, JOURNAL_LANDING
from ledgerfold.workspace import materialize


class RepairRule(NamedTuple):
    """A regex that must match the entire value, and the replacement that normalises it.

    If ``only`` is set, only the substrings matching that regex are replaced within a matching value.
    """

    pattern: str
    replacement: str
    only: str | None = None

    @property
    def whole(self) -> str:
        return rf"\A(?:{self.pattern})\z"


_DAY_AFTER_12 = "(1[3-9]|[23][0-9])"

_DATE_RULES = (
    RepairRule(r"([0-9]{4})([0-9]{2})([0-9]{2})([ T].*|)", "$1-$2-$3$4"),
    RepairRule(r"([0-9]{4})[./]([0-9]{1,2})[./]([0-9]{1,2})([ T].*|)", "$1-$2-$3$4"),
    RepairRule(
        rf"{_DAY_AFTER_12}[./-]([0-9]{{1,2}})[./-]([0-9]{{4}})([ T].*|)", "$3-$2-$1$4"
    ),
    RepairRule(
        rf"([0-9]{{1,2}})[./-]{_DAY_AFTER_12}[./-]([0-9]{{4}})([ T].*|)", "$3-$1-$2$4"
    ),
    RepairRule(r"([0-9]{4})-([0-9]-.*)", "$1-0$2"),
    RepairRule(r"([0-9]{4}-[0-9]{2})-([0-9])([ T].*|)", "$1-0$2$3"),
)

# Repair rules by data type. Order matters: each rule is applied to the output of the previous one.
REPAIR_RULES: dict[DataType, tuple[RepairRule, ...]] = {
    LongType(): (RepairRule(r"\+([0-9]+)", "$1"), RepairRule(r"(-?[0-9]+)\.00?", "$1")),
    DateType(): (*_DATE_RULES, RepairRule(r"([0-9-]{10})[ T]00:00:00", "$1")),
    TimestampNTZType(): (
        *_DATE_RULES,
        RepairRule(r"([0-9-]{10})[ T]([0-9]:[0-9:]{5})", "$1 0$2"),
        RepairRule(r"([0-9-]{10})T([0-9:]{8})", "$1 $2"),
    ),
    DoubleType(): (
        RepairRule(r"\+([0-9., ']+)", "$1"),
        RepairRule(r"([0-9., ']+)-", "-$1"),
        RepairRule(r"\(([0-9., ']+)\)", "-$1"),
        # Treat a comma or dot as a thousands separator only if it repeats or is followed by the other one.
        RepairRule(r"-?[0-9]{1,3}([ '][0-9]{3})+([.,][0-9]+)?", "", "[ ']"),
        RepairRule(r"-?[0-9]{1,3}((,[0-9]{3})+\.[0-9]+|(,[0-9]{3}){2,})", "", ","),
        RepairRule(r"-?[0-9]{1,3}((\.[0-9]{3})+,[0-9]+|(\.[0-9]{3}){2,})", "", r"\."),
        RepairRule(r"(-?[0-9]+),([0-9]{1,2}|[0-9]{4,})", "$1.$2"),
        RepairRule(r"(-?(?:0|[0-9]{4,})),([0-9]{3})", "$1.$2"),
        RepairRule(r"(\.[0-9]+)", "0$1"),
        RepairRule(r"-(\.[0-9]+)", "-0$1"),
        RepairRule(r"(-?[0-9]+)\.", "$1"),
    ),
}


def suggest_repairs(quarantined_df: DataFrame) -> DataFrame:
    """Apply the repair rules to each quarantined row and flag it as ``loadable`` if it then passes validation."""
    repaired_df = quarantined_df.withColumns(
        {field.name: _apply_repair_rules(field) for field in landing.PARSED_FIELDS}
    )
    is_loadable = is_well_formed(landing.PARSED_FIELDS).alias("loadable")
    return repaired_df.select(*JOURNAL_LANDING.columns, "bad_field", is_loadable)


def quarantine_repair_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Normalise date and number formats in rejected rows, and report which rows could then be loaded."""
    # Validating and repairing in a single stage would generate a method too large for the JVM to compile.
    return suggest_repairs(
        materialize(
            landing.get_rejected_rows(read_extract(spark, source, JOURNAL_LANDING))
        )
    )


def _apply_repair_rules(field: StructField) -> Column:
    def apply_rule(acc: Column, rule: RepairRule) -> Column:
        def repair_value(value: Column) -> Column:
            replaced = regexp_replace(value, rule.only or rule.whole, rule.replacement)
            return when(value.rlike(rule.whole), replaced).otherwise(value)

        # Bind the value to a lambda variable via a single-element array, to avoid evaluating it three times per rule.
        return transform(acc, repair_value)

    return reduce(apply_rule, REPAIR_RULES[field.dataType], array(trim(field.name)))[0]


def _build_repair_sql(field: StructField) -> str:
    if field.dataType not in REPAIR_RULES:
        return field.name
    steps = (
        f".list_transform(lambda text: if(text.regexp_matches($re${rule.whole}$re$),"
        f" text.regexp_replace($re${rule.only or rule.whole}$re$,"
        f" replace('{rule.replacement}', '$', '\\'), 'g'), text))"
        for rule in REPAIR_RULES[field.dataType]
    )
    return f"(([trim({field.name}, ' ')]){''.join(steps)})[1] AS {field.name}"


# DuckDB reference query for cross-checking results.
REPAIRS_SQL = f"""
WITH rewritten AS (
    SELECT landing_id, source_system, received_at, {", ".join(map(_build_repair_sql, JOURNAL_ENTRY.schema))}, bad_field
    FROM journal_landing JOIN (SELECT landing_id, bad_field FROM ({landing.VALIDATED_SQL})) USING (landing_id)
    WHERE bad_field IS NOT NULL
)
SELECT *, landing_id IN (
    WITH journal_landing AS (FROM rewritten) SELECT landing_id FROM ({landing.VALIDATED_SQL}) WHERE bad_field IS NULL
) AS loadable
FROM rewritten
"""
