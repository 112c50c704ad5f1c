"""Cross-check the exact reports against equivalent SQL queries in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from ledgerfold.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        pytest.param(
            queries.near_duplicate_classes,
            queries.NEAR_DUPLICATE_CLASSES_SQL,
            id="near duplicates",
        ),
        pytest.param(
            queries.repeated_spans, queries.REPEATED_SPANS_SQL, id="repeated spans"
        ),
    ],
)
def test_report_matches_duckdb(spark, tmp_path, sample_texts, report, sql):
    make_documents_df(spark, [*sample_texts, *EDGE_CASE_TEXTS * 2]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(tmp_path / "documents.parquet"))
        expected = connection.sql(sql).to_arrow_table()
    actual_df = report(spark, str(tmp_path))
    assert actual_df.columns == expected.column_names and collect_rows(
        actual_df
    ) == collect_rows(expected)
