"""Tests for the silver and gold layers, using ledgers small enough to verify by hand."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.layers import gold, silver
from ledgerfold.layers.changes import get_current_rows
from ledgerfold.layers.deduplicated import deduplicate_books
from tests.support import (
    make_ledger_tables,
    make_centre,
    make_entry,
    make_journal_df,
    parse_timestamp,
    posting_type,
    collect_rows,
)

MEASURES = ("entry_count", "total_amount", "avg_amount", "min_amount", "max_amount")


def test_silver_keeps_entries_with_null_unknown_or_inactive_centre(spark):
    entries = [
        make_entry(entry_id, 1.0, cost_centre_id=centre_id)
        for entry_id, centre_id in enumerate([1, 2, 99, None])
    ]
    ledger = make_ledger_tables(
        spark,
        entries,
        centres=[make_centre(1, "Works"), make_centre(2, "Closed", is_active=False)],
    )
    assert collect_rows(
        silver.enriched_entries(ledger),
        "journal_entry_id",
        "department",
        "posting_type_code",
    ) == [
        (0, "Works", "BILL"),
        (1, None, "BILL"),
        (2, None, "BILL"),
        (3, None, "BILL"),
    ]


def test_gold_keeps_entries_when_dimension_tables_are_empty(spark):
    summary_df = gold.journal_summary(
        make_ledger_tables(
            spark, [make_entry(1, 4.0), make_entry(2, -1.0)], types=[], centres=[]
        )
    )
    assert collect_rows(summary_df, "department", "posting_type_code", *MEASURES) == [
        (None, None, 2, 3.0, 1.5, -1.0, 4.0)
    ]


def test_null_amounts_are_excluded_from_counts_and_groups(spark):
    ledger = make_ledger_tables(
        spark,
        [make_entry(1, 0.0), make_entry(2, None), make_entry(3, None, on="2025-02-01")],
    )
    assert collect_rows(gold.journal_summary(ledger), *MEASURES) == [
        (1, 0.0, 0.0, 0.0, 0.0)
    ]


def test_gold_groups_by_exact_currency_code(spark):
    currencies = [None, "", "AAA", "AAA ", "aaa"]
    ledger = make_ledger_tables(
        spark, [make_entry(1, 2.0, currency_code=currency) for currency in currencies]
    )
    assert collect_rows(
        gold.journal_summary(ledger), "currency_code", "entry_count"
    ) == [(currency, 1) for currency in currencies]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    postings=st.lists(
        st.tuples(
            st.integers(-(10**9), 10**9), st.integers(0, 4), st.sampled_from("AB")
        ),
        min_size=20,
    ),
    active=st.lists(st.booleans(), min_size=4, max_size=4),
    partitions=st.integers(1, 7),
)
def test_gold_preserves_counts_and_totals_with_unique_dimension_keys(
    spark, postings, active, partitions
):
    entries = [
        make_entry(1, cents / 100, cost_centre_id=centre_id, currency_code=currency)
        for cents, centre_id, currency in postings
    ]
    centres = [
        make_centre(centre_id, f"Unit {centre_id % 2}", is_active=is_active)
        for centre_id, is_active in enumerate(active)
    ]
    ledger = make_ledger_tables(spark, entries, centres=centres)
    differences = Counter()
    for cents, _, currency in postings:
        differences.update({"entries": 1, currency: cents})
    for row in gold.journal_summary(
        ledger._replace(entries=ledger.entries.repartition(partitions))
    ).collect():
        differences.subtract(
            {
                "entries": row.entry_count,
                row.currency_code: round(100 * row.total_amount),
            }
        )
    assert not any(differences.values())


def test_duplicate_active_keys_cause_join_fan_out_until_deduplicated(spark):
    centres = [
        make_centre(1, "Works"),
        make_centre(1, "Works"),
        make_centre(1, "Stores", modified_date=parse_timestamp("2025-01-01")),
    ]
    ledger = make_ledger_tables(
        spark, [make_entry(1, 2.5)], [posting_type(1, "BILL")] * 3, centres
    )
    assert silver.enriched_entries(ledger).count() == 9
    columns = ("department", "entry_count", "total_amount")
    assert collect_rows(gold.journal_summary(ledger), *columns) == [
        ("Stores", 3, 7.5),
        ("Works", 6, 15.0),
    ]
    assert collect_rows(gold.journal_summary(deduplicate_books(ledger)), *columns) == [
        ("Stores", 1, 2.5)
    ]


def test_gold_weights_heavily_duplicated_key_to_avoid_join_fan_out(spark):
    ledger = make_ledger_tables(spark, [make_entry(1, 0.01)])
    centres_df, entries_df = (
        df.selectExpr("*", "explode(sequence(1, 200000))") for df in ledger[1:]
    )
    summary_df = gold.journal_summary(
        ledger._replace(cost_centres=centres_df, entries=entries_df)
    )
    assert collect_rows(summary_df, *MEASURES) == [
        (4 * 10**10, 4e8, pytest.approx(0.01), 0.01, 0.01)
    ]


def test_last_modified_row_is_current_even_with_null_amount(spark):
    earlier = parse_timestamp("2025-02-01")
    later = parse_timestamp("2025-03-01")
    entries_df = make_journal_df(
        spark,
        *(
            make_entry(1, 9.0),
            make_entry(1, 8.0, modified_date=earlier),
            make_entry(1, None, modified_date=later),
        ),
        *(
            make_entry(2, 1.0, modified_date=later),
            make_entry(2, 3.0, modified_date=later),
        ),
        make_entry(3, 5.0),
    )
    current_rows = collect_rows(
        get_current_rows(entries_df), "journal_entry_id", "amount", "row_count"
    )
    assert current_rows == [(1, None, 3), (2, 3.0, 2), (3, 5.0, 1)]
