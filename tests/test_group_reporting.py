"""Tests for currency conversion, budgets and cost allocation against hand-calculated results."""

from ledgerfold.currency import conversion
from ledgerfold.plans import reporting_pack
from ledgerfold.reports import allocation, budgets
from tests.support import (
    assert_matches_sql,
    make_centre,
    make_change,
    parse_date,
    make_entry,
    collect_rows,
    collect_values,
)

JANUARY = parse_date("2025-01-01")


def make_exchange_rate(rate_id, date_str, rate):
    return {
        "rate_id": rate_id,
        "currency_code": "AAA",
        "rate_date": parse_date(date_str),
        "rate": rate,
    }


def budget(line_id, amount, date_str="2025-01-15", **overrides):
    series_key = {"department": "Works", "currency_code": "AAA"}
    return {
        "budget_line_id": line_id,
        **series_key,
        "budget_date": parse_date(date_str),
        "amount": amount,
        **overrides,
    }


# The effective rate is 2 from 10 January and 3 from 1 December. The other rates are superseded or invalid.
EXCHANGE_RATES = [
    make_exchange_rate(1, "2025-01-10", 9.0),
    make_exchange_rate(2, "2025-01-10", 2.0),
    make_exchange_rate(3, "2025-01-14", 0.0),
    make_exchange_rate(4, "2025-12-01", 3.0),
]


def test_gold_converts_at_latest_valid_rate(spark, source):
    entries = [
        make_entry(1, 0.1),
        make_entry(2, -5.0),
        make_entry(3, 7.0, currency_code="VRK"),
        make_entry(4, 99.0, currency_code="aaa"),
    ]
    source.deliver(
        journal_entry=[*entries, make_entry(5, 1.0, "2025-01-09")],
        exchange_rate=EXCHANGE_RATES,
    )
    assert [
        row[3:]
        for row in collect_rows(conversion.gold_group_currency(spark, source.path))
    ] == [
        (parse_date("2025-01-09"), 1, 1, None, None, None, None),
        (parse_date("2025-01-15"), 4, 1, -2.8, -2.8 / 3, -10.0, 7.0),
    ]


def test_revaluation_preserves_precision_with_extreme_amounts(spark, source):
    entries = [make_entry(1, 9e14), make_entry(2, -9e14), make_entry(3, 0.0001)]
    source.deliver(
        journal_entry=entries,
        exchange_rate=[make_exchange_rate(1, "2025-01-01", 99999.9999999999)],
    )
    assert collect_rows(
        conversion.currency_revaluation(spark, source.path),
        "booked_value",
        "revaluation_amount",
    ) == [(9.99999999999999, 0.0)]


def test_revaluation_excludes_entries_without_rate_or_after_cutoff(spark, source):
    entries = [
        make_entry(1, 10.0),
        make_entry(2, 1.0, "2025-12-31"),
        make_entry(3, 50.0, "2025-01-09"),
        make_entry(4, 70.0, "2026-01-01"),
    ]
    source.deliver(journal_entry=entries, exchange_rate=EXCHANGE_RATES)
    assert collect_rows(conversion.currency_revaluation(spark, source.path)) == [
        (1, "AAA", 1, 11.0, 23.0, 33.0, 10.0)
    ]


def test_rate_is_stale_once_five_days_old(spark, source):
    entries = [make_entry(day, -2.0, f"2025-01-{day:02}") for day in (9, 14, 15, 20)]
    source.deliver(journal_entry=entries, exchange_rate=EXCHANGE_RATES)
    assert collect_rows(conversion.stale_rate_exposure(spark, source.path)) == [
        ("AAA", None, 1, 2.0, parse_date("2025-01-09"), parse_date("2025-01-09")),
        (
            "AAA",
            parse_date("2025-01-10"),
            2,
            4.0,
            parse_date("2025-01-15"),
            parse_date("2025-01-20"),
        ),
    ]


def test_variance_requires_budget_and_ratio_requires_nonzero_budget(spark, source):
    budget_lines = [
        budget(1, -6.0),
        budget(2, -2.0),
        budget(3, 0.0, "2025-02-01"),
        budget(4, None, "2025-03-01"),
    ]
    entries = [make_entry(1, -10.0), make_entry(2, 1.0, "2025-03-05")]
    source.deliver(
        cost_centre=[make_centre(1, "Works")],
        journal_entry=entries,
        department_budget=budget_lines,
    )
    assert [
        row[3:] for row in collect_rows(budgets.budget_variance(spark, source.path))
    ] == [
        (1, -10.0, -8.0, -2.0, -0.25),
        (0, 0.0, 0.0, 0.0, None),
        (1, 1.0, None, None, None),
    ]


def test_reporting_pack_converts_corrected_entries_and_records_exceptions(
    spark, source, layers
):
    source.deliver(
        cost_centre=[make_centre(1, "Works")] * 2,
        journal_entry=[make_entry(1, 1.0), make_entry(2, 1.0, currency_code=None)],
        journal_entry_change=[make_change(1, make_entry(1, 5.0))],
        department_budget=[budget(8, 3.0), budget(9, 4.0, "2025-01-01")],
        exchange_rate=EXCHANGE_RATES,
    )
    pack_df = reporting_pack.group_reporting_pack(spark, source.path, layers)
    assert collect_rows(pack_df) == [("Works", JANUARY, 20.0, 6.0, 14.0, 2, 1)]
    exceptions_df = reporting_pack.exception_table(layers).read(spark)
    assert collect_rows(exceptions_df, "kind", "id", "copies") == [
        ("budget", 9, 1),
        ("entry", 2, 2),
    ]


def test_allocation_preserves_total_after_rounding(spark, source, as_if_large):
    centres = [
        make_centre(0, "Shared Services"),
        *(make_centre(centre_id, "Works") for centre_id in range(1, 8)),
    ]
    uneven_split_entries = [
        make_entry(0, -1.0, cost_centre_id=0),
        *(
            make_entry(centre_id, 3.0, cost_centre_id=centre_id)
            for centre_id in range(1, 8)
        ),
    ]
    no_recipient_entries = [
        make_entry(8, 2.0, "2025-02-01", cost_centre_id=0),
        make_entry(9, 0.0, "2025-02-01"),
    ]
    large_entries = [
        make_entry(10, 9e14, "2025-03-01", cost_centre_id=centre_id)
        for centre_id in (0, 0, 0, 1, 1, 2)
    ]
    source.deliver(
        cost_centre=centres,
        journal_entry=uneven_split_entries + no_recipient_entries + large_entries,
    )
    allocations_df = allocation.shared_cost_allocation(spark, source.path)
    assert [row[-1] for row in collect_rows(allocations_df)] == [
        *[-0.1429] * 4,
        *[-0.1428] * 3,
        2.0,
        18e14,
        9e14,
    ]
    assert collect_values(
        allocations_df.filter("department IS NULL"), "gross_amount"
    ) == [0.0]
    assert_matches_sql(allocations_df, source.path, allocation.ALLOCATION_SQL)
