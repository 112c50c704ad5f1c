"""Tests for type casting and quarantine of landing rows. The malformed values are synthetic."""

from calendar import isleap
from datetime import date, timedelta
from itertools import product

import pytest
from ledgerfold.plans.landing_load import landing_tables, load_landed
from ledgerfold.quality.repairs import suggest_repairs
from ledgerfold.sources import landing
from tests.support import (
    parse_date,
    make_extract_df,
    make_landing_record,
    parse_timestamp,
    collect_rows,
    collect_values,
)

ACCEPTED = {
    "journal_entry_id": {" 007 ": 7, "-0": 0, "9" * 18: 10**18 - 1},
    "journal_date": {
        "2024-02-29 ": parse_date("2024-02-29"),
        "0001-01-01": parse_date("0001-01-01"),
    },
    "cost_centre_id": {None: None, "": None, "  ": None, "-3": -3},
    "amount": {
        "-310.40": -310.4,
        "9" * 15: 1e15 - 1,
        "0." + "3" * 400: 1 / 3,
        " ": None,
    },
    "created_date": {
        " 2026-02-09 23:59:59": parse_timestamp("2026-02-09 23:59:59"),
        "": None,
    },
    "description": {" a;b ": " a;b ", "": ""},
}

REJECTED = {
    "journal_entry_id": [
        None,
        "",
        " ",
        "+7",
        "7.0",
        "7 7",
        "7;",
        "\t7",
        "7\n",
        "٧",
        "9" * 19,
        "-",
    ],
    "journal_date": [
        None,
        " ",
        "2026-02-29",
        "2026-13-01",
        "0000-01-01",
        "2026-2-1",
        "09/02/2026",
        "2026-02-01T",
    ],
    "amount": ["NaN", "n/a", "1e3", "1.", ".5", "1,5", "9" * 16, ";"],
    "modified_date": [
        "2026-02-01",
        "2026-02-01 24:00:00",
        "2026-02-01 10:00:60",
        "2026-02-30 10:00:00",
        "\t",
    ],
}

# Maps each rejected value to its repair, or to None if it is unparseable or ambiguous.
REPAIRED = {
    "cost_centre_id": {"+17": "17", " 12.0": "12", "12.000": None, "n/a": None},
    "journal_date": {
        "20260211": "2026-02-11",
        "17/02/2026": "2026-02-17",
        "03/02/2026": None,
        "20260230": None,
    },
    "amount": {
        "88.10-": "-88.10",
        "(3.40)": "-3.40",
        "1.204,75": "1204.75",
        ".5": "0.5",
        "1,204": None,
        "(-1)": None,
    },
    "created_date": {"2026-02-10T09:15:00": "2026-02-10 09:15:00", "2026-02-10": None},
}


def make_landing_df(spark, field, raw_values):
    return make_extract_df(
        spark,
        "journal_landing",
        [
            make_landing_record(landing_id, **{field: raw_value})
            for landing_id, raw_value in enumerate(raw_values)
        ],
    )


@pytest.mark.parametrize("field", ACCEPTED)
def test_valid_values_are_cast(spark, field):
    typed_df = landing.get_accepted_rows(make_landing_df(spark, field, ACCEPTED[field]))
    assert collect_rows(typed_df, "landing_id", field) == list(
        enumerate(ACCEPTED[field].values())
    )


@pytest.mark.parametrize("field", REJECTED)
def test_malformed_values_are_rejected_unchanged(spark, field):
    landing_df = make_landing_df(spark, field, REJECTED[field])
    expected = [
        (landing_id, raw_value, field)
        for landing_id, raw_value in enumerate(REJECTED[field])
    ]
    assert (
        collect_rows(
            landing.get_rejected_rows(landing_df), "landing_id", field, "bad_field"
        )
        == expected
    )
    assert landing.get_accepted_rows(landing_df).isEmpty()


def test_accepts_exactly_the_valid_calendar_dates(spark):
    candidates = [(year, 2, 29) for year in range(10_000)] + list(
        product([2023], range(20), range(40))
    )
    landing_df = make_landing_df(
        spark,
        "journal_date",
        ["{:04}-{:02}-{:02}".format(*parts) for parts in candidates],
    )
    leap_days = [date(year, 2, 29) for year in range(1, 10_000) if isleap(year)]
    dates_in_2023 = [date(2023, 1, 1) + timedelta(days) for days in range(365)]
    assert collect_values(
        landing.get_accepted_rows(landing_df), "journal_date"
    ) == sorted(leap_days + dates_in_2023)


@pytest.mark.parametrize("field", REPAIRED)
def test_only_unambiguous_values_are_repaired(spark, field):
    repaired_df = suggest_repairs(
        landing.get_rejected_rows(make_landing_df(spark, field, REPAIRED[field]))
    )
    actual = [
        value if loadable else None
        for _, value, loadable in collect_rows(
            repaired_df, "landing_id", field, "loadable"
        )
    ]
    assert actual == list(REPAIRED[field].values())


def test_load_overwrites_both_tables_and_reports_first_invalid_field(spark, layers):
    load_landed(
        layers,
        make_extract_df(
            spark,
            "journal_landing",
            [make_landing_record(1), make_landing_record(2, amount="x")],
        ),
    )
    load_landed(
        layers,
        make_extract_df(
            spark,
            "journal_landing",
            [
                make_landing_record(3),
                make_landing_record(4, amount="x", posting_type_id="y"),
            ],
        ),
    )
    typed_df, quarantine_df = (table.read(spark) for table in landing_tables(layers))
    assert collect_values(typed_df, "journal_entry_id") == [3]
    assert collect_rows(quarantine_df, "landing_id", "amount", "bad_field") == [
        (4, "x", "posting_type_id")
    ]
