"""Null counts, blank counts, cardinality and maximum length for every raw column."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, count, expr

from ledgerfold.operators.id_sets import bit_mask, word_index
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables
from ledgerfold.sources.schemas import BRONZE_EXTRACTS


def profile_columns(tables: LedgerTables) -> DataFrame:
    """Return one row per column, even for empty tables. ``blank_count`` and ``max_length`` apply only to strings.

    Columns of the same type are unioned and counted by value, so each is scanned once and only narrow, pre-aggregated
    rows are shuffled. All statistics are derived from those counts.
    """
    metadata_rows, dfs_by_type = [], defaultdict(list)
    for extract, df in zip(BRONZE_EXTRACTS, tables):
        for name, data_type in df.select(*extract.columns).dtypes:
            dfs_by_type[data_type].append(
                df.selectExpr(f"{len(metadata_rows)} AS column_no", f"{name} AS value")
            )
            metadata_rows.append(
                f"({len(metadata_rows)}, '{extract.name}', '{name}', '{data_type}')"
            )

    stats_df = reduce(
        DataFrame.union,
        (
            _compute_column_stats(reduce(DataFrame.union, dfs), data_type)
            for data_type, dfs in dfs_by_type.items()
        ),
    )
    metadata_df = stats_df.sparkSession.sql(
        f"VALUES {', '.join(metadata_rows)} AS names(column_no, table_name, column_name, type)"
    )
    return metadata_df.join(stats_df, "column_no", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({count_col}, 0) AS {count_col}"
            for count_col in ("row_count", "null_count", "distinct_count")
        ),
        "IF(type = 'string', coalesce(blank_count, 0), NULL) AS blank_count",
        "max_length",
    )


def bronze_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of the three raw tables, with exact distinct counts."""
    return profile_columns(read_ledger_tables(spark, source))


def _compute_column_stats(values_df: DataFrame, data_type: str) -> DataFrame:
    row_count = count("*").alias("rows")
    if data_type == "bigint":
        bitmaps_df = values_df.groupBy("column_no", word_index("value")).agg(
            row_count, bit_or(bit_mask("value")).alias("bits")
        )
        counts_df = bitmaps_df.selectExpr(
            "column_no", "rows", "coalesce(bit_count(bits), 0) AS different"
        )
    else:
        counts_df = (
            values_df.groupBy("column_no", "value")
            .agg(row_count)
            .selectExpr("*", "int(value IS NOT NULL) AS different")
        )
    string_expr = "value" if data_type == "string" else "string(NULL)"
    return counts_df.groupBy("column_no").agg(
        expr("sum(rows) AS row_count"),
        expr("sum(IF(different = 0, rows, 0)) AS null_count"),
        expr("sum(different) AS distinct_count"),
        expr(f"sum(IF(trim({string_expr}) = '', rows, 0)) AS blank_count"),
        expr(f"max(length({string_expr})) AS max_length"),
    )


# DuckDB reference query for cross-checking results.
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{extract.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
               CASE '{field.dataType.typeName()}' WHEN 'string' THEN count(*) FILTER (v::VARCHAR SIMILAR TO ' *') END
                   AS blank_count,
               max(length(v::VARCHAR)) FILTER (typeof(v) = 'VARCHAR')::INT AS max_length
        FROM (SELECT {field.name} AS v FROM {extract.name})"""
    for extract in BRONZE_EXTRACTS
    for field in extract.schema
)
