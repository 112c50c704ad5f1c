"""Test sketches against exact results on the edge-case ledger and on a ledger large enough to force approximation."""

import string
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ledgerfold.layers.silver import COMPLETE_ENTRIES_SQL, ENRICHED_ENTRIES_SQL
from ledgerfold.reports import estimates
from ledgerfold.sources.extracts import read_ledger_tables
from tests.support import run_duckdb_query, make_entry, make_journal_df, collect_rows


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward, data_dir):
    return awkward.path if request.param == "awkward" else str(data_dir / "sf0.1")


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark, folder):
    amounts_by_group = defaultdict(list)
    for *group_key, amount in collect_rows(
        run_duckdb_query(folder, ENRICHED_ENTRIES_SQL),
        "department",
        "currency_code",
        "amount",
    ):
        amounts_by_group[tuple(group_key)].append(amount)

    rows = estimates.approx_amount_quantiles(spark, folder).collect()
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row.department, row.currency_code]
        assert row.entry_count == len(amounts)
        assert row.p05 <= row.p50 <= row.p95
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = len(amounts) / 1000 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, folder):
    columns = ("journal_date", "posting_type_id", "journal_entry_id", "cost_centre_id")
    ids_by_group = defaultdict(list)
    for journal_date, type_id, *ids in collect_rows(
        run_duckdb_query(folder, COMPLETE_ENTRIES_SQL), *columns
    ):
        ids_by_group["month", journal_date.replace(day=1), type_id].append(ids)
        ids_by_group["year", journal_date.replace(month=1, day=1), type_id].append(ids)

    rows = collect_rows(estimates.approx_distinct_activity(spark, folder))
    assert len(rows) == len(ids_by_group)
    for *group_key, row_count, approx_entries, approx_centres in rows:
        assert row_count == len(ids_by_group[tuple(group_key)])
        for estimate, ids in zip(
            (approx_entries, approx_centres), zip(*ids_by_group[tuple(group_key)])
        ):
            distinct_count = len(set(ids) - {None})
            assert abs(estimate - distinct_count) <= (
                0.05 * distinct_count + 2 if distinct_count else 0
            )


def test_duplicate_rows_do_not_change_distinct_counts(spark, data_dir):
    entries_df = read_ledger_tables(spark, str(data_dir / "sf0.1")).entries
    expected_df, actual_df = (
        estimates.estimate_distinct_counts(df).drop("row_count")
        for df in (entries_df, entries_df.union(entries_df))
    )
    assert collect_rows(expected_df) == collect_rows(actual_df)


def test_reports_all_frequent_descriptions_and_excludes_rare_ones(spark, folder):
    ascii_lower_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    descriptions = (
        run_duckdb_query(folder, COMPLETE_ENTRIES_SQL)["description"]
        .drop_null()
        .to_pylist()
    )
    counts = Counter(
        text.strip(" ").translate(ascii_lower_table)
        for text in descriptions
        if text.strip(" ")
    )
    threshold = counts.total() / estimates.FREQUENT_ONE_IN

    approx_counts = dict(collect_rows(estimates.frequent_descriptions(spark, folder)))
    assert (
        approx_counts.keys()
        >= {description for description, count in counts.items() if count >= threshold}
        != set()
    )
    for description, estimate in approx_counts.items():
        assert counts[description] >= threshold / 2
        assert abs(estimate - counts[description]) <= threshold / 2


def test_descriptions_are_not_truncated_and_only_ascii_is_lowercased(spark):
    long_prefix = "x" * 30_000
    texts = [
        " RENT ",
        "rent",
        "\trent",
        "ÉTÉ",
        "été",
        long_prefix + "a",
        long_prefix + "b",
        " ",
        None,
    ]
    entries_df = make_journal_df(
        spark,
        *(make_entry(1, 1.0, description=text) for text in texts),
        make_entry(2, None, description="rent"),
    )
    expected = {
        "rent": 2,
        "\trent": 1,
        "ÉtÉ": 1,
        "été": 1,
        long_prefix + "a": 1,
        long_prefix + "b": 1,
    }
    assert (
        dict(collect_rows(estimates.find_frequent_descriptions(entries_df, 100)))
        == expected
    )
