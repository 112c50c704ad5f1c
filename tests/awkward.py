"""A small ledger sampled from a few edge-case values, so every job sees ties, duplicates and boundary conditions.

All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.support import Record, parse_date, parse_timestamp

LABELS = [
    *(
        "Works",
        "works",
        " Works ",
        "",
        " ",
        "Café",
        "Café",
        "～",
        "\U0001f4b0",
        "null",
        "#1",
        "\\N",
    ),
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        "it's",
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "\r",
        "\ttab",
        "﻿mark",
    ),
]
CURRENCIES = ["AAA"] * 9 + ["aaa", "AAA ", "", None]
AMOUNTS = [
    *[5.0, -5.0] * 8,
    *(
        None,
        None,
        0.0,
        -0.0,
        0.1,
        0.2,
        -0.3,
        0.00004,
        0.00005,
        -0.00005,
        5.00004,
        1.00005,
        100.0,
        100.0001,
    ),
    *(-250.125, 123456789012.34567, 999999999999999.9, -999999999999999.9),
]
DAYS = [
    *[parse_date(f"2025-{month:02}-01") for month in range(1, 13)],
    *map(
        parse_date,
        (
            "2023-12-31",
            "2024-02-29",
            "2025-01-04",
            "2025-01-05",
            "2025-10-02",
            "2025-12-31",
            "2026-01-01",
        ),
    ),
]
TIMES = [
    *(None, None),
    *map(
        parse_timestamp,
        (
            "0001-01-01",
            "1969-12-31 23:59:59.5",
            "2025-01-31 23:59:59.999999",
            "2025-02-01",
            "2026-01-01",
        ),
    ),
    *map(
        parse_timestamp,
        (
            "2025-02-01 18:00",
            "2025-09-28 02:30",
            "2025-12-31 23:59:58.5",
            "9999-12-31 23:59:59",
        ),
    ),
]
RATES = [None, 0.0, -1.5, 1.0, 0.1, 0.0000000001, 1.2345678901, 9999.9999999999]
TYPE_IDS = [1, 1, 1, 1, 1, 1, 2, 3, 4, -7]
CENTRE_IDS = [1] * 12 + [0, -1, 2**40, *range(2, 9)]
ENTRY_IDS = [
    *range(-70, 200),
    2**17 - 1,
    2**17,
    2**34 + 1,
    10**18 - 1,
    2**62 - 1,
    -(2**62) + 1,
]

ID_TEXTS = ["7"] * 24 + [
    " 7 ",
    "007",
    "-0",
    "9" * 18,
    "9" * 19,
    "+7",
    "7.0",
    "٧",
    "7\n",
    "\t7",
    "",
    " ",
    None,
]
AMOUNT_TEXTS = ["1.5"] * 9 + [
    "1.50",
    "-0",
    "0",
    "9" * 15,
    "9" * 16,
    "1.",
    ".5",
    "1e3",
    "NaN",
    "1,5",
    "",
    "  ",
    None,
]
DAY_TEXTS = ["2026-02-01"] * 16 + [
    *(
        " 2024-02-29",
        "2026-02-29",
        "1500-02-29",
        "1582-10-10",
        "0001-01-01",
        "0000-01-01",
        "9999-12-31",
        "2026-2-1",
    ),
    *("2026-02-01 00:00:00", "", None),
]
TIME_TEXTS = [None] * 24 + [
    *(
        "2025-09-28 02:30:00",
        "2026-02-01 24:00:00",
        "2026-02-01 23:59:60",
        "2026-02-30 10:00:00",
        "2026-02-01",
    ),
    *(
        "2026-02-01T10:00:00",
        "2026-02-01 10:00:00.5",
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00 ",
        " ",
    ),
]


def generate_edge_case_records(seed: int) -> dict[str, list[Record]]:
    """Generate records for every extract, keyed by extract name."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamps() -> Record:
        return {"created_date": choice(TIMES), "modified_date": choice(TIMES)}

    def make_posting_type() -> Record:
        labels = {
            "posting_type_code": choice(["ACR-1", "acr-1", "B"]),
            "posting_type_description": choice([*LABELS, None]),
        }
        type_id = choice([1, 2, 3, -7, 50])
        return {
            "posting_type_id": type_id,
            **labels,
            "is_active": choice([True, True, False]),
            **make_timestamps(),
        }

    def make_cost_centre() -> Record:
        labels = {
            "cost_centre_code": choice(LABELS),
            "cost_centre_name": choice(["Yard", "", None]),
        }
        org_fields = {
            "department": choice([*LABELS, None, None]),
            "site_name": choice(LABELS),
        }
        centre_id = choice([*sorted(set(CENTRE_IDS)), *range(50, 54)])
        return {
            "cost_centre_id": centre_id,
            **labels,
            **org_fields,
            "is_active": choice([True, True, False]),
            **make_timestamps(),
        }

    def make_entry() -> Record:
        ref_id = choice(ENTRY_IDS)
        references = [
            f"undo JE#{ref_id}",
            f"je#{ref_id}",
            f"JE# JE#00{ref_id} JE#1",
            f"\nJE#{ref_id}" + "9" * choice([0, 20]),
        ]
        return {
            "journal_entry_id": choice(ENTRY_IDS),
            "journal_date": choice(DAYS),
            "posting_type_id": choice([*TYPE_IDS, None]),
            "cost_centre_id": choice([*CENTRE_IDS, 99, None]),
            "amount": choice(AMOUNTS),
            "currency_code": choice(CURRENCIES),
            "description": choice([*LABELS, None, None, *references * 8]),
            **make_timestamps(),
        }

    def make_landing_record(landing_id: int) -> Record:
        received_at = parse_timestamp("2026-01-31") + timedelta(
            minutes=30 * rng.randrange(120), microseconds=choice([0, 0, 1])
        )
        metadata = {
            "landing_id": landing_id,
            "source_system": choice(["north", "North", ""]),
            "received_at": received_at,
        }
        ids = {
            name: choice(ID_TEXTS)
            for name in ("journal_entry_id", "posting_type_id", "cost_centre_id")
        }
        timestamps = {
            name: choice(TIME_TEXTS) for name in ("created_date", "modified_date")
        }
        text_fields = {
            "currency_code": choice(CURRENCIES),
            "description": choice(["x", "x", " x", None]),
        }
        return {
            **metadata,
            **ids,
            **timestamps,
            **text_fields,
            "journal_date": choice(DAY_TEXTS),
            "amount": choice(AMOUNT_TEXTS),
        }

    def make_exchange_rate(rate_id: int) -> Record:
        return {
            "rate_id": rate_id,
            "currency_code": choice(CURRENCIES),
            "rate_date": choice(DAYS),
            "rate": choice(RATES),
        }

    def make_budget_line(line_id: int) -> Record:
        series_key = {
            "department": choice([*LABELS, None]),
            "currency_code": choice([*CURRENCIES, "VRK"]),
        }
        return {
            "budget_line_id": line_id,
            **series_key,
            "budget_date": choice(DAYS),
            "amount": choice(AMOUNTS),
        }

    def with_duplicates(records: list[Record]) -> list[Record]:
        return records + rng.choices(records, k=len(records) // 6)

    centres = [make_cost_centre() for _ in range(24)]
    extreme_date_entries = [
        {
            **make_entry(),
            "journal_date": parse_date(date_str),
            "amount": 1.0,
            "currency_code": date_str,
        }
        for date_str in ("0001-01-01", "1582-10-10", "9999-12-31")
    ]
    changes = [
        {"change_id": change_id, **make_entry(), "received_at": choice(TIMES[2:])}
        for change_id in range(-20, 100)
    ]
    return {
        "posting_type": with_duplicates([make_posting_type() for _ in range(8)]),
        "cost_centre": with_duplicates(centres),
        "cost_centre_reload": with_duplicates(
            [
                choice([old, old, {**old, **make_timestamps()}, make_cost_centre()])
                for old in centres
            ]
        ),
        "journal_entry": with_duplicates(
            [make_entry() for _ in range(400)] + extreme_date_entries
        ),
        "journal_entry_change": with_duplicates(changes),
        "journal_landing": [
            make_landing_record(landing_id) for landing_id in range(-10, 300)
        ],
        "exchange_rate": [make_exchange_rate(rate_id) for rate_id in range(-5, 25)],
        "department_budget": [make_budget_line(line_id) for line_id in range(-5, 150)],
    }
