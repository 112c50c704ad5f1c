"""Test helpers for building small ledgers and comparing results."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerfold.sources import schemas
from ledgerfold.sources.extracts import LedgerTables

Record = dict[str, Any]

EXTRACTS = {
    extract.name: extract
    for extract in (
        *schemas.BRONZE_EXTRACTS,
        schemas.COST_CENTRE_RELOAD,
        schemas.JOURNAL_ENTRY_CHANGE,
        schemas.JOURNAL_LANDING,
        schemas.EXCHANGE_RATE,
        schemas.DEPARTMENT_BUDGET,
    )
}

parse_date = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def posting_type(type_id: int, code: str | None, **fields: Any) -> Record:
    return {
        "posting_type_id": type_id,
        "posting_type_code": code,
        "is_active": True,
        **fields,
    }


def make_centre(centre_id: int, department: str | None, **fields: Any) -> Record:
    labels = {"cost_centre_code": f"C{centre_id}", "department": department}
    return {"cost_centre_id": centre_id, **labels, "is_active": True, **fields}


def make_entry(
    entry_id: int | None, amount: float | None, on: str = "2025-01-15", **fields: Any
) -> Record:
    defaults = {"posting_type_id": 1, "cost_centre_id": 1, "currency_code": "AAA"}
    return {
        "journal_entry_id": entry_id,
        "journal_date": parse_date(on),
        "amount": amount,
        **defaults,
        **fields,
    }


def make_change(change_id: int, entry: Record) -> Record:
    return {
        "change_id": change_id,
        **entry,
        "received_at": parse_timestamp("2026-01-10"),
    }


def make_landing_record(
    landing_id: int, at: str = "2026-02-01 09:00", **fields: Any
) -> Record:
    defaults = {
        "journal_entry_id": str(landing_id),
        "journal_date": "2026-02-01",
        "amount": "1.50",
    }
    return {
        "landing_id": landing_id,
        "source_system": "north",
        "received_at": parse_timestamp(at),
        **defaults,
        **fields,
    }


def as_arrow(name: str, records: Iterable[Record]) -> pa.Table:
    """Convert records to an Arrow table with the named extract's schema. Omitted fields are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(EXTRACTS[name].schema.toNullable())
    )


def make_extract_df(
    spark: SparkSession, name: str, records: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(
        as_arrow(name, records), EXTRACTS[name].schema.toNullable()
    )


def make_journal_df(spark: SparkSession, *entries: Record) -> DataFrame:
    return make_extract_df(spark, "journal_entry", entries)


def make_ledger_tables(
    spark: SparkSession,
    entries: Iterable[Record],
    types: Iterable[Record] = (posting_type(1, "BILL"),),
    centres: Iterable[Record] = (make_centre(1, "Works"),),
) -> LedgerTables:
    return LedgerTables(
        make_extract_df(spark, "posting_type", types),
        make_extract_df(spark, "cost_centre", centres),
        make_journal_df(spark, *entries),
    )


class SourceFolder:
    """A source directory that tests populate with Parquet files."""

    def __init__(self, directory: Path) -> None:
        self.path = str(directory)
        self._file_numbers = itertools.count()
        self.deliver(**dict.fromkeys(EXTRACTS, ()))

    def deliver(self, **records_by_extract: Iterable[Record]) -> SourceFolder:
        """Add one file to each named extract, using an atomic rename so running streams never read a partial file."""
        for name, records in records_by_extract.items():
            extract_dir = Path(self.path, f"{name}.parquet")
            extract_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(as_arrow(name, records), extract_dir / "_arriving")
            (extract_dir / "_arriving").rename(
                extract_dir / f"{next(self._file_numbers):04}.parquet"
            )
        return self


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting ``columns``, sorted ascending with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table[column].to_pylist() for column in columns or table.column_names)
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def run_duckdb_query(source: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB over the extracts in a source directory."""
    with duckdb.connect() as connection:
        for name in EXTRACTS:
            connection.register(name, pq.read_table(Path(source, f"{name}.parquet")))
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, source: str | Path, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result, allowing for floating-point rounding."""
    expected = run_duckdb_query(source, sql)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} are not {expected.column_names}"
    actual_rows = collect_rows(df)
    expected_rows = collect_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_row = tuple(
            (
                pytest.approx(value, rel=1e-12, abs=0)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} is not {expected_row}"


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(table_dir: str) -> set[Path]:
    """Return the data files under a table directory. File names are unique, so rewrites can be detected."""
    return set(Path(table_dir.removeprefix("file:")).rglob("part-*"))


@contextmanager
def stopped_at(owner: Any, name: str, call: int = 1) -> Iterator[None]:
    """Inject a failure into the ``call``-th call of a function or method and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
