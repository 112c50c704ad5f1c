"""Tests that batch jobs writing to tables preserve unaffected data and recover from interruptions."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerfold.history import versions
from ledgerfold.layers import gold
from ledgerfold.plans import backfill, export, incremental
from ledgerfold.quality.reconciliation import layer_reconciliation
from ledgerfold.session import session_settings
from ledgerfold.sources.published import PublishedTable
from ledgerfold.sources.records import CommitLog
from ledgerfold.sources.schemas import SchemaError
from ledgerfold.sources.tables import Table
from tests.support import (
    SourceFolder,
    make_ledger_tables,
    make_centre,
    make_change,
    list_data_files,
    parse_date,
    make_entry,
    make_extract_df,
    parse_timestamp,
    collect_rows,
    stopped_at,
    collect_values,
)

QUARTER_ENTRIES = [
    make_entry(1, 1.0, "2025-01-10"),
    *[make_entry(2, 2.0, "2025-02-10")] * 2,
    make_entry(3, 3.0, "2025-03-10"),
]

# Entry 2 moves to April, leaving February empty. Its changes arrive out of order. Entry 4 is a duplicated insert.
CHANGES = [
    make_change(2, make_entry(2, 20.0, "2025-04-10")),
    make_change(1, make_entry(2, 99.0, "2025-04-11")),
    *[make_change(3, make_entry(4, 4.0, "2025-03-10"))] * 2,
]

# A rewrite writes data to a new directory, records it in the commit log, and then updates the catalog location.
REWRITE_STEPS = ["_write", "_publish", "_point_catalog_at"]

JANUARY = "2025-01-01"


def make_changes_df(spark, *changes):
    return make_extract_df(spark, "journal_entry_change", changes)


def test_merge_fails_without_initial_journal_load(spark, layers):
    with pytest.raises(SchemaError, match="load it first"):
        incremental.merge_changes(layers, make_changes_df(spark))


def test_interrupted_cycle_preserves_metrics_of_completed_deliveries(
    spark, source, layers
):
    arrivals = {
        "2026-01-10": (5, 10.0),
        "2026-01-11": (4, 99.0),
        "2026-01-21": (6, 30.0),
    }
    changes = [
        make_change(sequence_number, make_entry(1, amount))
        | {"received_at": parse_timestamp(received_at)}
        for received_at, (sequence_number, amount) in arrivals.items()
    ]
    source.deliver(journal_entry=[make_entry(1, 1.0)] * 2, journal_entry_change=changes)
    with stopped_at(incremental, "confirm_summary", call=3):
        incremental.journal_delivery_cycle(spark, source.path, layers)
    metrics_df = incremental.journal_delivery_cycle(spark, source.path, layers)
    expected = [(0, 2, 2.0), (1, 1, 10.0), (2, 1, 10.0), (3, 1, 30.0)]
    assert (
        collect_rows(metrics_df, "delivery_number", "bronze_rows", "gold_amount")
        == expected
    )


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_writes_are_independent_of_session_partition_overwrite_mode(
    spark, layers, mode
):
    table = Table(layers.silver, "parts", "part")
    initial_df = spark.sql(
        "VALUES ('kept', 1), ('old', 2), ('emptied', 3) AS rows(text, part)"
    )
    with session_settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        table.create_like(initial_df)
        table.overwrite(initial_df)
        table.overwrite(spark.sql("VALUES (2, 'new') AS rows(part, text)"))
        table.empty_partition(spark, "3")
    assert collect_rows(table.read(spark)) == [("kept", 1), ("new", 2)]


def test_rewrite_supports_paths_spark_would_redact_or_glob(spark, layers, tmp_path):
    spark.sql(
        f"CREATE SCHEMA {layers.silver.qualified} LOCATION '{tmp_path}/hourly secrets [1]'"
    )
    table = PublishedTable(layers.silver, "parts", "part")
    table.replace(spark.sql("VALUES (1, 1), (5, 2) AS rows(number, part)"))
    table.replace_parts(
        table.read(spark, ["1"]).selectExpr("number + 1 AS number", "part"), ["1"]
    )
    assert collect_rows(spark.table(table.qualified)) == [(2, 1), (5, 2)]


def test_commit_log_counts_commits_and_rejects_conflicting_write(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for index in range(10):
        assert (commit_log.count(), commit_log.last()) == (
            index,
            index - 1 if index else None,
        )
        commit_log.add(index)
    with pytest.raises(FileExistsError):
        commit_log.add("late", after=9)


def test_append_ignores_committed_task_output_of_killed_write(spark, layers):
    table = Table(layers.silver, "numbers")
    table.create_like(spark.range(1))
    table.append(spark.range(1))
    spark.range(7, 8).write.parquet(
        f"{table.path(spark)}/_temporary/0/task_202501010000_0001_m_000000"
    )
    table.append(spark.range(1, 2))
    assert collect_values(table.read(spark), "id") == [0, 1]


@pytest.mark.parametrize(
    "step",
    [(Table, "overwrite"), (backfill, "make_folder")],
    ids=["before the rows", "before the record"],
)
def test_backfill_resumes_with_incomplete_months(spark, layers, step):
    ledger = make_ledger_tables(spark, QUARTER_ENTRIES)
    table = backfill.monthly_table(layers)
    with stopped_at(*step, call=2):
        backfill.backfill(layers, ledger, months_at_once=1)
    january_files = list_data_files(f"{table.path(spark)}/month_start={JANUARY}")

    assert backfill.backfill(layers, ledger) == ["2025-02-01", "2025-03-01"]
    assert backfill.backfill(layers, ledger) == []
    assert collect_values(table.read(spark), "journal_entry_id") == [1, 2, 2, 3]
    assert (
        list_data_files(f"{table.path(spark)}/month_start={JANUARY}")
        == january_files
        != set()
    )


def test_three_year_backfill_resumes_from_interrupted_month(spark, layers):
    months = [
        f"{year}-{month:02}-01" for year in (2023, 2024, 2025) for month in range(1, 13)
    ]
    ledger = make_ledger_tables(
        spark,
        [make_entry(entry_id, 1.0, month) for entry_id, month in enumerate(months)],
    )
    with stopped_at(backfill, "_store", call=20):
        backfill.backfill(layers, ledger, months_at_once=1)
    assert backfill.backfill(layers, ledger) == months[19:]
    assert collect_values(
        backfill.monthly_table(layers).read(spark), "journal_entry_id"
    ) == list(range(36))


def test_reprocess_month_overwrites_only_target_partition(spark, layers):
    backfill.backfill(layers, make_ledger_tables(spark, QUARTER_ENTRIES))
    corrected_ledger = make_ledger_tables(
        spark, [make_entry(8, 8.0, "2025-01-31"), make_entry(9, 9.0, "2025-02-28")]
    )
    backfill.reprocess_month(layers, corrected_ledger, parse_date("2025-02-15"))
    backfill.reprocess_month(layers, corrected_ledger, parse_date("2025-03-15"))
    assert collect_values(
        backfill.monthly_table(layers).read(spark), "journal_entry_id"
    ) == [1, 9]


def test_export_writes_standard_csv_and_replaces_only_previous_export(spark, tmp_path):
    department = ' Café, "east"\nwing '
    (tmp_path / "notes.txt").touch()
    export.export_summary(
        gold.journal_summary(make_ledger_tables(spark, QUARTER_ENTRIES)), str(tmp_path)
    )
    summary_df = gold.journal_summary(
        make_ledger_tables(
            spark, QUARTER_ENTRIES[:1], centres=[make_centre(1, department)]
        )
    )
    assert collect_rows(
        export.export_summary(summary_df, str(tmp_path))
    ) == collect_rows(summary_df)

    (csv_path,) = list_data_files(str(tmp_path))
    assert csv_path.parent == Path(
        tmp_path, export.EXPORT_NAME, "month_start=2025-01-01"
    )
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert [row["department"] for row in csv.DictReader(csv_file)] == [department]
    assert (tmp_path / "notes.txt").exists()


def test_history_accumulates_extracts_idempotently(spark, layers):
    january, february, march = (
        parse_timestamp(f"2025-0{month}-01") for month in (1, 2, 3)
    )
    extracts = {
        1: [
            make_centre(1, "Works", created_date=january),
            make_centre(1, "Works", modified_date=march),
        ],
        2: [make_centre(1, "Stores", modified_date=february)],
    }
    for extract_number in (1, 2, 2):
        versions.archive_extracts(
            spark,
            layers,
            make_extract_df(spark, "cost_centre", extracts[extract_number]),
        )
    assert collect_rows(
        versions.get_history_table(layers).read(spark),
        "valid_from",
        "valid_to",
        "department",
    ) == [
        (january, february, "Works"),
        (february, march, "Stores"),
        (march, None, "Works"),
    ]


def test_history_preserves_versions_from_earlier_deliveries(spark, layers, tmp_path):
    extract_a, extract_b, extract_c = (
        [make_centre(1, department, modified_date=parse_timestamp(f"2025-0{month}-01"))]
        for month, department in enumerate("ABC", 1)
    )
    first_source = SourceFolder(tmp_path / "first").deliver(
        cost_centre=extract_a, cost_centre_reload=extract_b
    )
    second_source = SourceFolder(tmp_path / "second").deliver(
        cost_centre=extract_b, cost_centre_reload=extract_c
    )
    versions.cost_centre_history(spark, first_source.path, layers)
    assert collect_values(
        versions.cost_centre_history(spark, second_source.path, layers), "department"
    ) == ["A", "B", "C"]
    files_before = list_data_files(layers.bronze.folder(spark))
    for replayed_source in (first_source, second_source):
        assert collect_values(
            versions.cost_centre_history(spark, replayed_source.path, layers),
            "department",
        ) == ["A", "B", "C"]
    assert list_data_files(layers.bronze.folder(spark)) == files_before
