"""Streaming tests across micro-batches, failures and restarts. Batch SQL over all input files is the reference."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgerfold.jobs import REFERENCE_QUERIES, JOBS
from ledgerfold.operators.pruning import build_id_range_filter
from ledgerfold.session import session_settings
from ledgerfold.sources.extracts import BATCH_BYTES_SETTING
from ledgerfold.sources.published import PublishedTable
from ledgerfold.sources.tables import Table
from ledgerfold.streaming import balances, deliveries, ingest, live_layers
from ledgerfold.streaming.sinks import TRIGGER_SETTING
from tests.awkward import generate_edge_case_records
from tests.support import (
    assert_matches_sql,
    make_change,
    list_data_files,
    make_entry,
    make_landing_record,
    collect_rows,
    stopped_at,
    collect_values,
)

STREAMED_EXTRACTS = {
    "stream_bronze_ingest": "journal_landing",
    "stream_delivery_monitor": "journal_landing",
    "stream_silver_enriched": "journal_entry",
    "stream_gold_summary": "journal_entry",
    "stream_centre_balances": "journal_entry_change",
}


def delete_last_checkpoint_commit(spark, layers):
    """Delete the last checkpoint commit to simulate a failure between writing a micro-batch and committing it."""
    layer_dirs = (
        Path(layer.folder(spark).removeprefix("file:"))
        for layer in (layers.bronze, layers.silver, layers.gold)
    )
    last_commit = max(
        commit
        for layer_dir in layer_dirs
        for commit in layer_dir.glob("_checkpoints/*/commits/[0-9]")
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("name", STREAMED_EXTRACTS)
def test_stream_matches_reference_sql_across_batch_sizes_replays_and_restarts(
    spark, source, layers, name
):
    job = JOBS[name]
    extract_name = STREAMED_EXTRACTS[name]
    extracts = generate_edge_case_records(seed=2)
    # Limit the months to reduce the file count and speed up the test.
    extracts["journal_entry"] = [
        row
        for row in extracts["journal_entry"]
        if row["journal_date"].month in (1, 2, 12)
    ]
    stream_records = extracts.pop(extract_name)
    source.deliver(**extracts, **{extract_name: stream_records[2::3]})
    job(spark, source.path, layers)
    delete_last_checkpoint_commit(spark, layers)

    source.deliver(**{extract_name: stream_records[1::3]}).deliver(
        **{extract_name: stream_records[0::3]}
    )
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert_matches_sql(
            job(spark, source.path, layers), source.path, REFERENCE_QUERIES[job]
        )


def test_ingest_does_not_duplicate_either_output_after_partial_write(
    spark, source, layers
):
    source.deliver(
        journal_landing=[make_landing_record(1), make_landing_record(2, amount="n/a")]
    )
    with stopped_at(Table, "append", call=2):
        ingest.stream_bronze_ingest(spark, source.path, layers)

    source.deliver(
        journal_landing=[
            make_landing_record(
                3, "2027-06-01 09:00", journal_entry_id=" 01", amount="1.5"
            )
        ]
    )
    assert collect_values(
        ingest.stream_bronze_ingest(spark, source.path, layers), "journal_entry_id"
    ) == [1]
    _, quarantine_table = ingest.ingest_tables(layers)
    assert collect_rows(
        quarantine_table.read(spark), "landing_id", "amount", "bad_field"
    ) == [(2, "n/a", "amount")]


def test_ingest_recovers_partition_missing_from_catalog(spark, source, layers):
    source.deliver(journal_landing=[make_landing_record(1)])
    ingest.stream_bronze_ingest(spark, source.path, layers)
    typed_table, _ = ingest.ingest_tables(layers)
    spark.sql(
        f"ALTER TABLE {typed_table.qualified} DROP PARTITION (month_start = '2026-02-01')"
    )
    delete_last_checkpoint_commit(spark, layers)
    assert collect_values(
        ingest.stream_bronze_ingest(spark, source.path, layers), "journal_entry_id"
    ) == [1]


def test_streaming_silver_table_ignores_uncommitted_files(spark, source, layers):
    source.deliver(journal_entry=[make_entry(1, 1.0)])
    live_layers.stream_silver_enriched(spark, source.path, layers)
    table = live_layers.enriched_table(layers)
    for file in list_data_files(table.path(spark)):
        shutil.copy(file, file.with_stem(f"{file.stem}-unfinished"))
    assert collect_values(table.read(spark), "journal_entry_id") == [1]


@pytest.mark.parametrize(
    "step",
    ["_publish", "_point_catalog_at"],
    ids=["before the commit", "after the commit"],
)
def test_streaming_summary_counts_backdated_entry_exactly_once(
    spark, source, layers, step
):
    source.deliver(
        journal_entry=[
            make_entry(1, 0.1, "2023-01-15"),
            make_entry(2, 5.0, "2025-12-31"),
        ]
    )
    live_layers.stream_gold_summary(spark, source.path, layers)
    source.deliver(journal_entry=[make_entry(3, 0.2, "2023-01-15")])
    # The catalog location is also updated once at stream startup, so fail that step on its second call.
    with stopped_at(PublishedTable, step, call=1 if step == "_publish" else 2):
        live_layers.stream_gold_summary(spark, source.path, layers)
    summary_df = live_layers.stream_gold_summary(spark, source.path, layers)
    assert collect_rows(summary_df, "total_amount", "entry_count") == [
        (0.3, 2),
        (5.0, 1),
    ]


@pytest.mark.parametrize(
    "step",
    [(Table, "append"), (PublishedTable, "replace_parts")],
    ids=["log not written", "balances not written"],
)
def test_balances_apply_change_exactly_once_and_ignore_stale_change(
    spark, source, layers, step
):
    source.deliver(
        journal_entry=[
            make_entry(1, 1.0),
            make_entry(1, 1.0),
            make_entry(2, 7.0, cost_centre_id=2),
        ],
        journal_entry_change=[make_change(5, make_entry(1, 3.0, cost_centre_id=2))],
    )
    with stopped_at(*step):
        balances.stream_centre_balances(spark, source.path, layers)
    source.deliver(
        journal_entry_change=[make_change(4, make_entry(1, 100.0, cost_centre_id=3))]
    )
    assert collect_rows(
        balances.stream_centre_balances(spark, source.path, layers)
    ) == [(2, "AAA", 2, 10.0)]


def test_small_change_batch_prunes_id_partitions_and_avoids_rewrites(
    spark, source, layers, monkeypatch
):
    monkeypatch.setattr(balances, "COMPACT_AFTER", 2)
    entry_ids = [block << balances.ID_BLOCK_BITS for block in range(10)]
    source.deliver(journal_entry=[make_entry(entry_id, 1.0) for entry_id in entry_ids])
    balances.stream_centre_balances(spark, source.path, layers)
    movement_table = balances.movement_table(layers)
    partitions_before = movement_table.parts(spark)
    # Corrupt the partitions that should be pruned, so that reading any of them fails the batch.
    for file in list_data_files(balances.opening_table(layers).path(spark)):
        if not file.parent.name.endswith("=3"):
            file.write_bytes(b"unreadable")

    source.deliver(
        journal_entry_change=[
            make_change(1, make_entry(entry_ids[3], 5.0)),
            make_change(2, make_entry(10**18 - 1, 0.5)),
        ]
    )
    assert collect_rows(
        balances.stream_centre_balances(spark, source.path, layers)
    ) == [(1, "AAA", 11, 14.5)]
    assert partitions_before.items() < movement_table.parts(spark).items()

    source.deliver(
        journal_entry_change=[make_change(3, make_entry(entry_ids[3], None))]
    )
    assert collect_rows(
        balances.stream_centre_balances(spark, source.path, layers)
    ) == [(1, "AAA", 10, 9.5)]
    assert len(movement_table.parts(spark)) == 1


def test_outlier_id_does_not_widen_other_filter_ranges(spark):
    ids_df = spark.createDataFrame(
        [(entry_id,) for entry_id in (*range(100), *range(90_000, 90_100), 10**18 - 1)],
        "id long",
    )
    range_filter = build_id_range_filter(ids_df, "id")
    assert ids_df.filter(range_filter).count() == 201
    assert spark.range(100_000).filter(range_filter).count() == 200


def test_stream_with_trigger_interval_runs_until_stopped(spark, source, layers):
    with session_settings(
        spark, {TRIGGER_SETTING: "100 milliseconds"}
    ), ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live_layers.stream_silver_enriched, spark, source.path, layers
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            source.deliver(journal_entry=[make_entry(1, 1.0)])
            while (
                query.isActive
                and live_layers.enriched_table(layers).read(spark).isEmpty()
            ):
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_values(future.result(), "journal_entry_id") == [1]


def test_late_record_merges_two_delivery_sessions(spark, source, layers):
    source.deliver(
        journal_landing=[
            make_landing_record(1, "2026-02-01 09:00"),
            make_landing_record(2, "2026-02-01 10:00"),
        ]
    )
    assert collect_values(
        deliveries.stream_delivery_monitor(spark, source.path, layers), "row_count"
    ) == [1, 1]
    source.deliver(
        journal_landing=[
            make_landing_record(3, "2026-02-01 09:30"),
            make_landing_record(4, "2026-02-01 10:30:00.000001"),
        ]
    )
    assert collect_values(
        deliveries.stream_delivery_monitor(spark, source.path, layers), "row_count"
    ) == [1, 3]
