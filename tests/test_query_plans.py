"""Tests for the physical plan properties that let jobs scale to a very large journal."""

import re

import pytest
from pyspark.sql.functions import expr

from ledgerfold.audit import matching
from ledgerfold.layers import gold, silver
from ledgerfold.layers.deduplicated import deduplicate_books
from ledgerfold.operators.id_sets import build_id_bitmap, members
from ledgerfold.operators.pruning import filter_by_months
from ledgerfold.reports import largest
from ledgerfold.session import session_settings
from ledgerfold.sources.extracts import read_ledger_tables
from tests.support import get_final_plan

# Disable automatic broadcast joins and lower the AQE thresholds so a partition of a few kilobytes counts as skewed.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def ledger(spark, data_dir):
    return read_ledger_tables(spark, str(data_dir / "sf0.01"))


def with_hot_key(entries_df, column):
    return entries_df.repartition(8).withColumn(
        column, expr(f"IF(journal_entry_id % 3 = 0, 7000, {column})")
    )


def deduplicated_summary(books):
    return gold.journal_summary(deduplicate_books(books))


def get_journal_scan(spark, result_df):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (scan,) = (
            line
            for line in get_final_plan(result_df).splitlines()
            if "journal_entry.parquet" in line
        )
    return scan


def test_gold_scans_journal_once_with_predicate_pushdown_and_column_pruning(
    spark, ledger
):
    scan = get_journal_scan(
        spark, gold.journal_summary(ledger).filter("journal_date = '2025-03-31'")
    )
    assert "IsNotNull(amount)" in scan
    assert "EqualTo(journal_date,2025-03-31)" in scan
    scanned_columns = re.findall(r"(\w+):", scan.split("ReadSchema:")[1])
    assert scanned_columns == [
        "journal_date",
        "posting_type_id",
        "cost_centre_id",
        "amount",
        "currency_code",
    ]


def test_month_filter_is_pushed_down_to_scan(spark, ledger):
    scan = get_journal_scan(spark, filter_by_months(ledger.entries, ["2024-02-01"]))
    assert (
        "GreaterThanOrEqual(journal_date,2024-02-01), LessThanOrEqual(journal_date,2024-02-29)"
        in scan
    )


def test_small_dimension_tables_are_broadcast_without_shuffle(ledger):
    plan = get_final_plan(silver.enriched_entries(ledger))
    assert plan.count("BroadcastHashJoin") == 2
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "model", [silver.enriched_entries, gold.journal_summary, deduplicated_summary]
)
def test_large_dimension_tables_use_skew_join_instead_of_broadcast(
    spark, ledger, model
):
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        plan = get_final_plan(
            model(
                ledger._replace(entries=with_hot_key(ledger.entries, "cost_centre_id"))
            )
        )
    assert "Broadcast" not in plan
    assert "SortMergeJoin(skew=true) [cost_centre_id" in plan


def test_large_id_bitmap_uses_skew_join_for_hot_key(spark, ledger):
    entries_df = with_hot_key(ledger.entries, "journal_entry_id")
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_final_plan(
            members(
                entries_df,
                "journal_entry_id",
                build_id_bitmap(entries_df, "journal_entry_id"),
            )
        )


def test_matching_shuffles_small_groups_once(ledger):
    for result_df in (
        matching.find_duplicate_postings(ledger.entries, 3),
        matching.find_offsetting_pairs(ledger.entries),
    ):
        assert get_final_plan(result_df).count("Exchange") == 1


def test_ranking_applies_window_group_limit_before_shuffle(ledger):
    assert re.search(
        "WindowGroupLimit .*Partial", get_final_plan(largest.get_top_centres(ledger, 5))
    )
