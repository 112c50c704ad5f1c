"""Reports, quality checks and audit tests, verified against hand-calculated edge cases."""

from ledgerfold.audit import amounts, matching, recurring, reversals
from ledgerfold.history import as_known, as_of, corrections, versions
from ledgerfold.quality import housekeeping, keys, labels
from ledgerfold.reports import lateness, ledger, movements, periods
from tests.support import (
    make_ledger_tables,
    make_centre,
    make_change,
    parse_date,
    make_entry,
    make_extract_df,
    make_journal_df,
    parse_timestamp,
    posting_type,
    collect_rows,
    collect_values,
)


def test_variance_fills_missing_months_and_resets_year_to_date(spark):
    result_df = periods.compute_period_variance(
        make_ledger_tables(
            spark, [make_entry(1, 5.0, "2024-11-30"), make_entry(2, 7.0, "2025-01-01")]
        )
    )
    assert collect_rows(
        result_df,
        "month_start",
        "total_amount",
        "change_on_month",
        "change_on_year",
        "year_to_date",
    ) == [
        (parse_date("2024-11-01"), 5.0, None, None, 5.0),
        (parse_date("2024-12-01"), 0.0, -5.0, None, 5.0),
        (parse_date("2025-01-01"), 7.0, 7.0, None, 7.0),
    ]


def test_largest_movements_include_centre_that_stops_posting(spark):
    entries = [
        make_entry(1, 90.0),
        make_entry(2, 5.0, cost_centre_id=2),
        make_entry(3, 25.0, "2025-02-10", cost_centre_id=2),
    ]
    tables = make_ledger_tables(
        spark, entries, centres=[make_centre(1, "Works"), make_centre(2, "Works")]
    )
    result_df = movements.find_largest_movements(
        tables, parse_date("2025-02-28"), places=1
    )
    assert collect_rows(
        result_df,
        "month_start",
        "cost_centre_code",
        "change_on_month",
        "department_change",
    ) == [
        (parse_date("2025-01-01"), "C1", 90.0, 95.0),
        (parse_date("2025-02-01"), "C1", -90.0, -70.0),
    ]


def test_rollup_distinguishes_null_department_from_subtotal(spark):
    result_df = periods.build_rollup(
        make_ledger_tables(
            spark, [make_entry(1, 1.0), make_entry(2, 2.0, cost_centre_id=None)]
        )
    )
    assert collect_rows(
        result_df.filter("period_year IS NULL"),
        "rollup_level",
        "department",
        "total_amount",
    ) == [
        ("currency", None, 3.0),
        ("department", None, 2.0),
        ("department", "Works", 1.0),
    ]


def test_trial_balance_carries_forward_closing_balance(spark):
    result_df = ledger.compute_trial_balance(
        make_journal_df(
            spark,
            make_entry(1, 10.0),
            make_entry(2, -4.0),
            make_entry(3, -1.0, "2025-04-01"),
        )
    )
    assert collect_rows(
        result_df, "opening_balance", "debits", "credits", "closing_balance"
    ) == [(0, 10, 4, 6), (6, 0, 1, 5)]


def test_entry_is_late_from_start_of_next_month(spark):
    month_end = parse_timestamp("2025-01-31 23:59:59.999999")
    next_month_start = parse_timestamp("2025-02-01")
    edited_entry = make_entry(
        1, 1.0, created_date=month_end, modified_date=next_month_start
    )
    result_df = lateness.summarise_late_entries(
        make_ledger_tables(
            spark,
            [
                edited_entry,
                make_entry(2, 2.0, created_date=next_month_start),
                make_entry(3, 4.0),
            ],
        )
    )
    assert collect_rows(
        result_df, "late_amount", "edited_count", "undated_count", "max_days_late"
    ) == [(2.0, 1, 1, 1)]


def test_id_gaps_cover_full_int64_range(spark):
    entries_df = make_journal_df(
        spark,
        *(
            make_entry(entry_id, None)
            for entry_id in (-(2**63), 62, 63, 63, 64, 66, 2**63 - 1)
        ),
    )
    expected_gaps = [(-(2**63) + 1, 61, None), (65, 65, 1), (67, 2**63 - 2, 2**63 - 68)]
    assert (
        collect_rows(keys.find_id_gaps(entries_df, "journal_entry_id")) == expected_gaps
    )


def test_backlog_excludes_completed_entries(spark):
    pending_entries = (
        make_entry(entry_id, None, date_str)
        for entry_id, date_str in enumerate(["2025-12-01", "2025-11-30", "2025-10-01"])
    )
    result_df = housekeeping.summarise_backlog(
        make_journal_df(
            spark, *pending_entries, make_entry(9, None), make_entry(9, 1.0)
        ),
        parse_date("2025-12-31"),
    )
    assert collect_rows(result_df) == [(1, 3, 1, 1, 1, parse_date("2025-10-01"))]


def test_label_variants_map_to_most_frequent_spelling(spark):
    composed, decomposed = "Café", " CAFÉ"
    entries = [
        make_entry(1, 1.0, cost_centre_id=centre_id) for centre_id in (1, 1, 2, 3)
    ]
    centres = [
        make_centre(1, composed),
        make_centre(2, decomposed),
        make_centre(3, "Cafe"),
    ]
    assert collect_rows(
        labels.find_spelling_variants(
            make_ledger_tables(spark, entries, centres=centres)
        )
    ) == [
        ("department", decomposed, "café", 1, composed),
        ("department", composed, "café", 2, composed),
    ]


def test_as_of_join_uses_end_of_day_department(spark):
    department_changes = {
        "Works": "2025-02-01 08:00",
        "Stores": "2025-02-01 23:59",
        "Yard": "2025-03-01 00:00",
    }
    extract_df = make_extract_df(
        spark,
        "cost_centre",
        [
            make_centre(1, department, modified_date=parse_timestamp(modified_at))
            for department, modified_at in department_changes.items()
        ],
    )
    journal_dates = ["2025-01-31", "2025-02-01", "2025-02-28", "2025-03-01"]
    result_df = as_of.join_versions_as_of(
        make_journal_df(
            spark, *(make_entry(1, 1.0, date_str) for date_str in journal_dates)
        ),
        versions.extracts_to_versions({1: extract_df}),
    )
    assert [
        department
        for _, department in collect_rows(result_df, "journal_date", "department")
    ] == ["Works", "Stores", "Stores", "Yard"]


def test_moving_entry_out_of_closed_month_is_audited_and_restated(spark):
    entries_df = make_journal_df(spark, make_entry(1, 10.0), make_entry(2, 1.0))
    changes_df = make_extract_df(
        spark,
        "journal_entry_change",
        [
            make_change(1, make_entry(1, 12.0)),
            make_change(2, make_entry(1, 12.0, "2026-01-05")),
        ],
    )
    audit_trail_df = corrections.build_audit_trail(entries_df, changes_df)
    assert collect_rows(audit_trail_df, "changed_fields", "previous_amount") == [
        ("amount", 10.0),
        ("journal_date", 12.0),
    ]
    restatements_df = corrections.compute_restatements(
        entries_df, changes_df, parse_date("2025-12-31")
    )
    assert collect_rows(
        restatements_df, "reported_amount", "restated_amount", "net_change"
    ) == [(11.0, 1.0, -10.0)]


def test_point_in_time_view_excludes_later_entries_and_changes(spark):
    cutoff = parse_timestamp("2026-01-10")
    after_cutoff = parse_timestamp("2026-01-10 00:00:01")
    entries_df = make_journal_df(
        spark,
        make_entry(1, 1.0),
        make_entry(2, 2.0, created_date=cutoff),
        make_entry(3, 3.0, created_date=after_cutoff),
    )
    changes = [
        make_change(1, make_entry(1, 10.0)),
        make_change(2, make_entry(1, 11.0)) | {"received_at": after_cutoff},
    ]
    snapshot_df = as_known.get_entries_known_at(
        entries_df, make_extract_df(spark, "journal_entry_change", changes), cutoff
    )
    assert collect_values(snapshot_df, "amount") == [2.0, 10.0]


def test_duplicate_posting_is_compared_with_preceding_id(spark):
    ids_and_dates = [
        (1, "2025-01-01"),
        (1, "2025-01-02"),
        (2, "2025-01-04"),
        (3, "2025-01-08"),
        (4, "2025-01-08"),
    ]
    result_df = matching.find_duplicate_postings(
        make_journal_df(
            spark,
            *(
                make_entry(entry_id, 9.5, date_str)
                for entry_id, date_str in ids_and_dates
            ),
        ),
        3,
    )
    assert collect_rows(
        result_df, "journal_entry_id", "previous_entry_id", "days_apart"
    ) == [(2, 1, 3), (4, 3, 0)]


def test_offsetting_amounts_match_fifo_and_leave_surplus_unmatched(spark):
    positive_entries = (
        make_entry(entry_id, 9.5, f"2025-01-0{9 - entry_id}") for entry_id in (1, 2, 3)
    )
    result_df = matching.find_offsetting_pairs(
        make_journal_df(
            spark,
            *positive_entries,
            make_entry(4, -9.50004, "2025-01-01"),
            make_entry(5, -9.5),
        )
    )
    assert collect_rows(
        result_df, "positive_entry_id", "negative_entry_id", "days_between"
    ) == [(2, 5, 8), (3, 4, -5)]


def test_outlier_strictly_exceeds_multiple_of_lower_median(spark):
    entry_amounts = [0.07] * 5 + [-0.5] * 3 + [1.4, -1.4001, 0.0, 0.0]
    entries_df = make_journal_df(
        spark,
        *(
            make_entry(entry_id, amount)
            for entry_id, amount in enumerate(entry_amounts)
        ),
    )
    assert collect_rows(
        amounts.find_outliers(entries_df, 20, 10), "amount", "median_size"
    ) == [(-1.4001, 0.07)]
    assert amounts.find_outliers(entries_df, 20, 11).isEmpty()


def test_only_later_complete_entry_reverses_accrual(spark):
    reversal_specs = [
        (5, -1.0, "JE#1"),
        (6, None, "JE#2"),
        (0, -1.0, "JE#3"),
        (7, -1.0, "je#4"),
    ]
    entries = [
        make_entry(entry_id, amount, posting_type_id=2, description=description)
        for entry_id, amount, description in reversal_specs
    ]
    tables = make_ledger_tables(
        spark,
        entries + [make_entry(entry_id, 1.0) for entry_id in (1, 2, 3, 4)],
        [posting_type(1, "ACR-RENT")],
    )
    result_df = reversals.find_unreversed_accruals(
        tables.entries, tables.posting_types, parse_date("2025-12-31"), "ACR"
    )
    assert collect_values(result_df, "journal_entry_id") == [2, 3, 4]


def test_partial_reversals_are_summed(spark):
    reversal_specs = [(3, -0.1, 1), (4, -0.2, 1), (5, -4.0, 2), (6, -1.0, 77)]
    reversal_entries = (
        make_entry(entry_id, amount, description=f"undo JE#{referenced_id}")
        for entry_id, amount, referenced_id in reversal_specs
    )
    result_df = reversals.find_invalid_reversals(
        make_journal_df(
            spark, make_entry(1, 0.3), make_entry(2, 5.0), *reversal_entries
        )
    )
    findings = collect_rows(result_df, "cited_entry_id", "finding", "remaining_amount")
    assert findings == [(2, "amount_remains", 1.0), (77, "unknown_entry", None)]


def test_skipped_month_is_flagged_only_after_enough_consecutive_months(spark):
    entries_df = make_journal_df(
        spark,
        *(make_entry(month, 30.0, f"2025-0{month}-28") for month in (1, 2, 3, 5, 6)),
    )
    result_df = recurring.find_skipped_months(entries_df, parse_date("2025-12-31"), 3)
    skipped_months = collect_rows(
        result_df, "missed_month", "usual_amount", "resumed_month"
    )
    assert skipped_months == [
        (parse_date("2025-04-01"), 30.0, parse_date("2025-05-01"))
    ]
