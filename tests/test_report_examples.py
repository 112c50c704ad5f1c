"""Tests for data quality checks and reports, using ledgers small enough to verify by hand."""

import math

import pytest

from ledgerfold.history import as_known
from ledgerfold.jobs import JOBS
from tests.support import (
    make_centre,
    parse_date,
    make_entry,
    make_extract_df,
    make_journal_df,
    make_landing_record,
    parse_timestamp,
    posting_type,
    collect_rows,
    collect_values,
)


@pytest.fixture
def run(spark, source):
    def run_job(job_name, **extracts):
        return JOBS[job_name](spark, source.deliver(**extracts).path)

    return run_job


def test_freshness_ignores_future_timestamps(run):
    entries = [
        make_entry(1, 1.0),
        make_entry(2, None, created_date=parse_timestamp("2025-12-31 23:58:59.5")),
        make_entry(
            3,
            1.0,
            created_date=parse_timestamp("2025-12-31 23:59:59"),
            modified_date=parse_timestamp("2026-01-02"),
        ),
    ]
    assert collect_rows(run("source_freshness", journal_entry=entries)) == [
        ("cost_centre", 0, 0, 0, None, None),
        ("journal_entry", 3, 1, 1, parse_timestamp("2025-12-31 23:58:59.5"), 60),
        ("posting_type", 0, 0, 0, None, None),
    ]


def test_key_audit_distinguishes_duplicates_from_conflicts(run):
    entries = [
        make_entry(1, 1.0),
        make_entry(1, 1.0),
        make_entry(1, None),
        make_entry(2, 1.0),
    ]
    result_df = run(
        "bronze_key_audit",
        journal_entry=entries,
        cost_centre=[make_centre(5, None, is_active=False)] * 2,
    )
    assert collect_rows(result_df) == [
        ("cost_centre", 5, 2, 1, 0),
        ("journal_entry", 1, 3, 2, 2),
    ]


def test_column_profile_counts_blanks_and_treats_signed_zeros_as_equal(run):
    values = [(0.0, " "), (-0.0, "\t"), (None, "🙂🙂"), (1.0, None)]
    result_df = run(
        "bronze_column_profile",
        journal_entry=[
            make_entry(1, amount, description=text) for amount, text in values
        ],
    )
    assert result_df.count() == 22
    assert collect_rows(
        result_df.filter("column_name IN ('amount', 'description')")
    ) == [
        ("journal_entry", "amount", 4, 1, 2, None, None),
        ("journal_entry", "description", 4, 1, 3, 1, 2),
    ]


def test_unresolved_references_include_reason(run):
    entries = [
        make_entry(1, 2.0, cost_centre_id=centre_id) for centre_id in (1, 2, 2, 3, None)
    ] + [make_entry(2, None, cost_centre_id=4)]
    centres = [
        make_centre(1, None),
        make_centre(1, None, is_active=False),
        *[make_centre(2, "Works", is_active=False)] * 2,
    ]
    posting_types = [posting_type(1, "A")]
    result_df = run(
        "unresolved_references",
        journal_entry=entries,
        cost_centre=centres,
        posting_type=posting_types,
    )
    expected = [
        (None, "missing", 1, 2.0),
        (2, "inactive", 2, 4.0),
        (3, "unknown", 1, 2.0),
    ]
    assert (
        collect_rows(result_df, "reference_id", "reason", "entry_count", "total_amount")
        == expected
    )


def test_fanout_multiplies_duplicate_counts_of_both_lookup_tables(run):
    lookup_tables = {
        "posting_type": [posting_type(1, "A")] * 2,
        "cost_centre": [make_centre(1, "Works")] * 3,
    }
    entries = [
        make_entry(1, 1.0),
        make_entry(2, 2.0),
        make_entry(3, 7.0, cost_centre_id=9),
        make_entry(4, None),
    ]
    result_df = run("label_fanout_impact", journal_entry=entries, **lookup_tables)
    assert collect_rows(result_df) == [
        (1, 1, "AAA", 6, 2, 10, 15.0),
        (1, 9, "AAA", 2, 1, 1, 7.0),
    ]


def test_crosstab_distinguishes_empty_month_from_net_zero_month(run):
    entries = [
        make_entry(1, 0.3),
        make_entry(2, -0.1),
        make_entry(3, -0.2),
        make_entry(4, 5.0, "2025-12-31"),
    ]
    assert collect_rows(run("gold_month_crosstab", journal_entry=entries)) == [
        (None, None, "AAA", 2025, 0.0, *[None] * 10, 5.0, 5.0)
    ]


def test_drill_through_keeps_groups_that_tie_for_tenth(run):
    top_entries = [
        make_entry(entry_id, -100.0 * entry_id, f"2025-01-0{entry_id}")
        for entry_id in range(1, 10)
    ]
    tied_entries = [
        make_entry(10, 5.0, "2025-02-01"),
        make_entry(11, -8.0, "2025-02-02"),
        make_entry(12, 3.0, "2025-02-02"),
    ]
    result_df = run(
        "gold_drill_through",
        journal_entry=[*top_entries, *tied_entries, make_entry(13, 4.0, "2025-02-03")],
    )
    expected = [(9, 1, -900.0), (10, 10, 5.0), (11, 10, -5.0), (12, 10, -5.0)]
    assert (
        collect_rows(result_df, "journal_entry_id", "group_rank", "group_total")[8:]
        == expected
    )


def test_top_centre_share_includes_unlisted_centres_in_denominator(run):
    centre_amounts = enumerate((30.0, -25.0, 20.0, 10.0, 6.0, 6.0, 3.0), 1)
    entries = [
        make_entry(centre_id, amount, cost_centre_id=centre_id)
        for centre_id, amount in centre_amounts
    ]
    result_df = run(
        "top_cost_centres",
        journal_entry=entries,
        cost_centre=[make_centre(centre_id, "Works") for centre_id in range(8)],
    )
    expected = [(1, 0.3), (2, 0.25), (3, 0.2), (4, 0.1), (5, 0.06), (5, 0.06)]
    assert collect_rows(result_df, "centre_rank", "gross_share") == expected


def test_reload_diff_ignores_duplicates_and_timestamps(run):
    old_centres = [
        make_centre(1, "Works"),
        make_centre(2, "Works"),
        make_centre(3, "Works"),
    ]
    new_centres = [
        *[make_centre(1, "Works", modified_date=parse_timestamp("2025-06-01"))] * 2,
        make_centre(2, "works"),
        make_centre(4, "Works"),
    ]
    entries = [make_entry(1, amount, cost_centre_id=2) for amount in (1.0, 1.0, None)]
    result_df = run(
        "cost_centre_reload_diff",
        cost_centre=old_centres,
        cost_centre_reload=new_centres,
        journal_entry=entries,
    )
    assert collect_rows(result_df) == [
        (2, "changed", True, True, 2),
        (3, "removed", True, None, 0),
        (4, "added", None, True, 0),
    ]


def test_first_digit_deviations_detect_amounts_just_below_limit(run):
    entries = (
        [make_entry(1, -49.5)] * 150 + [make_entry(2, 1.0)] * 50 + [make_entry(3, 0.4)]
    )
    result_df = run("first_digit_deviations", journal_entry=entries)
    digit_stats = collect_rows(
        result_df, "first_digit", "entry_count", "expected_count", "z_score"
    )
    assert [count for _, count, _, _ in digit_stats] == [50, 0, 0, 150, 0, 0, 0, 0, 0]
    assert digit_stats[3][2:] == (
        pytest.approx(200 * math.log10(1.25)),
        pytest.approx(31.22, abs=0.01),
    )


def test_scorecard_attributes_entry_to_first_source_system(run):
    duplicate_record = make_landing_record(
        2, journal_entry_id="1", amount="1.5", source_system="south"
    )
    result_df = run(
        "landing_source_scorecard",
        journal_landing=[
            make_landing_record(1),
            duplicate_record,
            make_landing_record(3, amount="n/a"),
        ],
    )
    received_date = parse_date("2026-02-01")
    assert collect_rows(result_df) == [
        ("north", received_date, 2, 1, 0, 1, "amount"),
        ("south", received_date, 1, 0, 1, 0, None),
    ]


# Synthetic, deliberately malformed values mapped to their expected repair, or to None if they are ambiguous.
REPAIRS = {
    "journal_date": {
        "2026-2-3": "2026-02-03",
        "2026/02/09": "2026-02-09",
        "20260209": "2026-02-09",
        "2/13/2026": "2026-02-13",
        "13.2.2026": "2026-02-13",
        "03/02/2026": None,
    },
    "amount": {
        "310,40": "310.40",
        "1,234,567.89": "1234567.89",
        "(1.234.567,8)": "-1234567.8",
        "1 234,50-": "-1234.50",
        "1.234,567": "1234.567",
        "1,204": None,
    },
    "created_date": {"2026/2/9T8:05:00": "2026-02-09 08:05:00"},
}


def test_every_unambiguous_format_is_repaired(run):
    cases = [
        (column, raw_value, repaired_value)
        for column, repairs in REPAIRS.items()
        for raw_value, repaired_value in repairs.items()
    ]
    records = [
        make_landing_record(landing_id, **{column: raw_value})
        for landing_id, (column, raw_value, _) in enumerate(cases)
    ]
    suggestions = sorted(
        run("quarantine_repair_suggestions", journal_landing=records).collect()
    )
    for row, (column, raw_value, repaired_value) in zip(
        suggestions, cases, strict=True
    ):
        assert (row[column], row.loadable) == (
            repaired_value or raw_value,
            bool(repaired_value),
        )


def test_point_in_time_query_excludes_later_correction_but_includes_in_place_update(
    spark,
):
    original_timestamps = {"created_date": parse_timestamp("2025-01-15")}
    updated_timestamps = original_timestamps | {
        "modified_date": parse_timestamp("2025-09-01")
    }
    entries_df = make_journal_df(
        spark,
        make_entry(1, 10.0, **original_timestamps),
        make_entry(1, 99.0, **updated_timestamps),
        make_entry(2, 5.0, **updated_timestamps),
    )
    snapshot_df = as_known.get_entries_known_at(
        entries_df,
        make_extract_df(spark, "journal_entry_change", []),
        parse_timestamp("2025-02-01"),
    )
    assert collect_values(snapshot_df, "amount") == [5.0, 10.0]
