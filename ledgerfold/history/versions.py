"""SCD Type 2 history of cost centres, preserving versions that a bronze full refresh would overwrite."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, struct, xxhash64

from ledgerfold.layers.silver import COST_CENTRES
from ledgerfold.operators.slices import Slices
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.namespaces import Layers
from ledgerfold.sources.published import PublishedTable
from ledgerfold.sources.schemas import COST_CENTRE, COST_CENTRE_RELOAD

# Default valid_from for rows with no timestamps.
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_TRACKED_COLUMNS = (*COST_CENTRES.labels, "is_active")

# When versions share a valid_from, keep the one that sorts highest by these columns.
_TIEBREAK_COLUMNS = (
    "extract_no",
    "is_active",
    "department",
    "cost_centre_code",
    "cost_centre_name",
)


def extracts_to_versions(extracts: Mapping[int, DataFrame]) -> DataFrame:
    """Convert each extract row to a version valid from its last change. Higher extract numbers are newer."""
    valid_from_sql = f"coalesce(modified_date, created_date, {EPOCH}) AS valid_from"
    version_dfs = (
        df.selectExpr(
            "cost_centre_id",
            *_TRACKED_COLUMNS,
            valid_from_sql,
            f"{extract_no} AS extract_no",
        )
        for extract_no, df in extracts.items()
    )
    return reduce(DataFrame.union, version_dfs)


def read_versions(spark: SparkSession, source: str) -> DataFrame:
    """Read the versions from both cost centre extracts in a source folder."""
    older, newer = (
        read_extract(spark, source, extract)
        for extract in (COST_CENTRE, COST_CENTRE_RELOAD)
    )
    return extracts_to_versions({1: older, 2: newer})


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Return one row per period in which a centre was unchanged. ``valid_to`` is exclusive, and null if current."""
    intervals = Slices.plan(versions, ["cost_centre_id"], ["valid_from"]).apply(
        versions, _build_state_intervals
    )
    return intervals.select("cost_centre_id", "state.*", "valid_from", "valid_to")


def get_history_table(layers: Layers) -> PublishedTable:
    """Return the silver table of cost centre validity periods."""
    return PublishedTable(layers.silver, "cost_centre_history")


def archive_extracts(spark: SparkSession, layers: Layers, *extracts: DataFrame) -> None:
    """Archive extracts, oldest first, under sequential numbers, and rebuild the history from the archive.

    Extracts are identified by a digest of their rows, so reloading one is idempotent. The archive also keeps unchanged
    versions, because a later extract may reveal a different state between two identical ones.
    """
    archive = PublishedTable(layers.bronze, "cost_centre_version", "extract_no")
    history = get_history_table(layers)
    extract_nos = archive.marks(spark)
    for df in extracts:
        digest = _compute_digest(df)
        if digest not in extract_nos:
            extract_nos[digest] = len(extract_nos) + 1
            archive.replace_parts(
                extracts_to_versions({extract_nos[digest]: df}),
                [extract_nos[digest]],
                extract_nos,
            )
    if history.marks(spark) != extract_nos:
        history.replace(build_validity_periods(archive.read(spark)), marks=extract_nos)


def cost_centre_history(
    spark: SparkSession, source: str, layers: Layers | None = None
) -> DataFrame:
    """Load both cost centre extracts into the SCD Type 2 history table and return its contents."""
    layers = layers or Layers.trial()
    archive_extracts(
        spark,
        layers,
        *(
            read_extract(spark, source, extract)
            for extract in (COST_CENTRE, COST_CENTRE_RELOAD)
        ),
    )
    return get_history_table(layers).read(spark)


def _compute_digest(df: DataFrame) -> str:
    """Compute an order-independent digest of the rows."""
    row_hash = xxhash64(*COST_CENTRE.columns, *map(isnull, COST_CENTRE.columns))
    return df.agg(
        concat_ws("/", count("*"), F.sum(row_hash.cast("decimal(38, 0)")))
    ).first()[0]


def _build_state_intervals(versions: DataFrame, in_time: Slices) -> DataFrame:
    deduplicated = (
        versions.groupBy(*in_time.group, "valid_from")
        .agg(F.max(struct(*_TIEBREAK_COLUMNS)).alias("best"))
        .select(
            *in_time.group,
            "valid_from",
            struct(*(f"best.{column}" for column in _TRACKED_COLUMNS)).alias("state"),
        )
    )
    changes = (
        in_time.with_previous(deduplicated, "before", col("state"))
        .filter("NOT state <=> before")
        .drop("before")
    )
    return in_time.with_next(changes, "valid_to", col("valid_from"))


# DuckDB reference queries.
VERSIONS_SQL = f"""
SELECT *, coalesce(modified_date, created_date, TIMESTAMP '1970-01-01') AS valid_from
FROM (SELECT *, 1 AS extract_no FROM cost_centre UNION ALL BY NAME SELECT *, 2 AS extract_no FROM cost_centre_reload)
QUALIFY row_number() OVER (
    PARTITION BY cost_centre_id, valid_from ORDER BY {", ".join(f"{column} DESC NULLS LAST" for column in _TIEBREAK_COLUMNS)}
) = 1
"""

VALIDITY_PERIODS_SQL = f"""
SELECT cost_centre_id, {", ".join(_TRACKED_COLUMNS)}, valid_from,
       lead(valid_from) OVER (PARTITION BY cost_centre_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT *, ({", ".join(_TRACKED_COLUMNS)}) AS state FROM ({VERSIONS_SQL})
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cost_centre_id ORDER BY valid_from)
)
"""
