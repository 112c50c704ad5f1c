"""Tests that evaluate the models on held-out entries."""

import math
import random
from collections import Counter
from datetime import datetime, time
from unittest import mock

import pytest

from ledgerfold.functions.periods import LAST_QUARTER_START
from ledgerfold.layers.silver import ACTIVE_POSTING_TYPES_SQL, WITH_SILVER_SQL
from ledgerfold.learning import anomalies, coding, forecast
from tests.support import (
    make_ledger_tables,
    make_centre,
    parse_date,
    run_duckdb_query,
    make_entry,
    parse_timestamp,
    posting_type,
    collect_rows,
    collect_values,
)

TWO_TYPES = [
    posting_type(1, "RENT"),
    posting_type(2, "TRAVEL"),
    posting_type(3, "OLD", is_active=False),
]

MOST_FREQUENT_TYPE_SQL = f"""
SELECT mode(posting_type_id) FROM journal_entry SEMI JOIN ({ACTIVE_POSTING_TYPES_SQL}) USING (posting_type_id)
WHERE journal_date < '{LAST_QUARTER_START}'
"""

MONTHLY_ACTIVITY_SQL = f"""{WITH_SILVER_SQL}
SELECT department, currency_code, date_trunc('month', journal_date)::DATE, count(*), sum(abs(amount))
FROM enriched GROUP BY ALL
"""


def get_type_suggestions(spark, entries):
    ledger = make_ledger_tables(spark, entries, TWO_TYPES)
    return coding.suggest_types(
        ledger.entries, ledger.posting_types, LAST_QUARTER_START
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_suggestions_halve_errors_of_majority_class_baseline(spark, data_dir, scale):
    ((most_frequent_type_id,),) = collect_rows(
        run_duckdb_query(data_dir / scale, MOST_FREQUENT_TYPE_SQL)
    )
    holdout_rows = (
        coding.posting_type_suggestion(spark, str(data_dir / scale))
        .filter("known_type_id IS NOT NULL")
        .collect()
    )
    error_count = sum(
        row.suggested_type_id != row.known_type_id for row in holdout_rows
    )
    assert (
        0
        < 2 * error_count
        <= sum(row.known_type_id != most_frequent_type_id for row in holdout_rows)
    )


def test_suggestion_uses_full_description_and_ignores_case_and_assigned_type(spark):
    training_entries = [
        make_entry(1, 5.0, description="office rent"),
        make_entry(2, 5.0, posting_type_id=2, description="rail fare"),
    ] * 50
    scoring_entries = [
        make_entry(10, 5.0, "2025-11-15", description="rail fare"),
        make_entry(11, 5.0, "2025-11-15", description="RAIL Fare", posting_type_id=2),
        make_entry(12, 5.0, description="rail fare", posting_type_id=3),
        make_entry(
            13,
            5.0,
            description="unheard-of " * 3000 + "rail\nfare",
            posting_type_id=None,
        ),
        make_entry(
            14, None, posting_type_id=99, currency_code=None, cost_centre_id=None
        ),
    ]
    _, _, known_types, suggested_types, confidences = zip(
        *collect_rows(get_type_suggestions(spark, training_entries + scoring_entries))
    )
    assert known_types == (1, 2, None, None, None)
    assert suggested_types[:4] == (2,) * 4
    assert confidences[:4] == (confidences[0],) * 4
    assert suggested_types[4] in (1, 2)
    assert confidences[4] == pytest.approx(0.5)
    assert 0.5 < confidences[0] <= 1


def test_suggestion_is_null_without_training_data(spark):
    assert collect_rows(
        get_type_suggestions(spark, [make_entry(1, 5.0, "2025-11-15")])
    ) == [(1, parse_date("2025-11-15"), 1, None, None)]


def make_ledger_with_many_types(spark):
    posting_types = [posting_type(type_id, f"T{type_id}") for type_id in range(2000)]
    entries = [
        make_entry(
            type_id,
            5.0,
            date_str,
            posting_type_id=type_id,
            description=f"{type_id}a {type_id}b {type_id}c",
        )
        for type_id in range(2000)
        for date_str in ("2025-01-15", "2025-02-15", "2025-11-15")
    ]
    return make_ledger_tables(spark, entries, posting_types)


def test_classifies_many_types_with_single_or_multiple_blocks(spark):
    ledger = make_ledger_with_many_types(spark)
    single_block_rows = collect_rows(
        coding.suggest_types(ledger.entries, ledger.posting_types, LAST_QUARTER_START)
    )
    assert [row[3] for row in single_block_rows] == list(range(2000))
    with mock.patch.object(coding, "BLOCK_WEIGHTS", 5000):
        multi_block_rows = collect_rows(
            coding.suggest_types(
                ledger.entries, ledger.posting_types, LAST_QUARTER_START
            )
        )
    assert multi_block_rows == [
        (*row[:4], pytest.approx(row[4])) for row in single_block_rows
    ]


def test_normal_entries_of_many_types_have_zero_score_and_null_reason(spark):
    assert (
        collect_rows(
            anomalies.compute_anomaly_scores(make_ledger_with_many_types(spark)),
            "anomaly_score",
            "main_reason",
        )
        == [(0, None)] * 6000
    )


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.25), ("sf0.1", 1)])
def test_forecast_error_is_within_tolerance_of_naive_baseline(
    spark, data_dir, scale, allowed
):
    monthly_actuals = {
        row[:3]: row[3:]
        for row in collect_rows(
            run_duckdb_query(data_dir / scale, MONTHLY_ACTIVITY_SQL)
        )
    }
    errors = Counter()
    naive_errors = Counter()
    volumes = Counter()
    for *series_key, month, forecast_entries, forecast_gross in collect_rows(
        forecast.department_forecast(spark, str(data_dir / scale))
    ):
        actual, naive_forecast = (
            monthly_actuals.get((*series_key, month_start), (0, 0))
            for month_start in (month, parse_date("2025-09-01"))
        )
        for error_totals, predicted in (
            (errors, (forecast_entries, forecast_gross)),
            (naive_errors, naive_forecast),
        ):
            error_totals["entries"] += abs(predicted[0] - actual[0])
            error_totals["gross", series_key[1]] += abs(predicted[1] - actual[1])
        volumes[series_key[1]] += actual[0]

    ((main_currency, _),) = volumes.most_common(1)
    assert errors["entries"] < allowed * naive_errors["entries"]
    assert errors["gross", main_currency] < 1.25 * naive_errors["gross", main_currency]


def test_forecast_ignores_entries_on_or_after_cutoff(spark):
    training_entries = [
        make_entry(1, -4.0, f"2025-0{month}-10", currency_code=None)
        for month in (7, 8, 9)
    ] * 2
    holdout_entries = [
        make_entry(2, 900.0, "2025-10-01", currency_code=None),
        make_entry(3, 1.0, "2025-12-31"),
    ]
    result_df = forecast.forecast(
        make_ledger_tables(spark, training_entries + holdout_entries),
        LAST_QUARTER_START,
        3,
    )
    expected = [
        (
            "Works",
            None,
            parse_date(f"2025-{month}-01"),
            pytest.approx(2),
            pytest.approx(8),
        )
        for month in (10, 11, 12)
    ]
    assert collect_rows(result_df) == expected


def test_volume_projection_applies_seasonality_and_yearly_growth():
    volumes = {
        month: (100 if month < -12 else 120) * (2 if month % 12 == 2 else 1)
        for month in range(-24, 0)
    }
    assert [
        forecast.project_volume(volumes, month) for month in range(3)
    ] == pytest.approx([144, 144, 288])


def test_single_bulk_load_is_not_treated_as_seasonality():
    assert (
        forecast.project_volume(dict.fromkeys(range(-33, 0), 100) | {-12: 5000}, 0)
        == 100
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng = random.Random(3)

    def make_normal_entry(entry_id):
        type_id = entry_id % 2 + 1
        journal_date = parse_date(f"2025-03-{rng.randint(1, 28):02}")
        fields = {
            "posting_type_id": type_id,
            "cost_centre_id": type_id,
            "created_date": datetime.combine(journal_date, time(10)),
        }
        description = ("monthly office rent due", "rail fare to site")[type_id - 1]
        return make_entry(
            entry_id,
            rng.uniform(110, 300),
            str(journal_date),
            description=f"{description} doc {entry_id}",
            **fields,
        )

    anomaly_cases = [
        ("amount", {"amount": 25_000.0}),
        (
            "hour",
            {
                "journal_date": parse_date("2025-03-09"),
                "created_date": parse_timestamp("2025-03-09 02:00"),
            },
        ),
        ("delay", {"created_date": parse_timestamp("2025-12-01 10:00")}),
        ("centre", {"cost_centre_id": 2}),
        ("status", {"cost_centre_id": 3}),
        ("wording", {"description": "rail fare to site doc 5"}),
    ]
    anomalous_entries = [
        make_normal_entry(1000 + 2 * index) | overrides
        for index, (_, overrides) in enumerate(anomaly_cases)
    ]
    centres = [
        make_centre(1, "Works"),
        make_centre(2, "Works"),
        make_centre(3, "Works", is_active=False),
    ]
    scores_df = anomalies.compute_anomaly_scores(
        make_ledger_tables(
            spark,
            [*map(make_normal_entry, range(600)), *anomalous_entries],
            TWO_TYPES,
            centres,
        )
    )
    top_ranked = collect_rows(
        scores_df.filter(f"rank_in_month <= {len(anomaly_cases)}"),
        "journal_entry_id",
        "main_reason",
    )
    assert top_ranked == [
        (row["journal_entry_id"], reason)
        for row, (reason, _) in zip(anomalous_entries, anomaly_cases)
    ]


def test_models_return_finite_results_for_edge_case_entries(spark, awkward):
    scores = collect_values(
        anomalies.entry_anomaly_score(spark, awkward.path), "anomaly_score"
    )
    assert [(len(scores),)] == collect_rows(
        run_duckdb_query(awkward.path, "SELECT count(amount) FROM journal_entry")
    )
    forecasts = collect_rows(
        forecast.department_forecast(spark, awkward.path),
        "forecast_entries",
        "forecast_gross",
    )
    assert all(0 <= value < math.inf for value in (*scores, *sum(forecasts, ())))
    assert all(
        0 < value <= 1
        for value in collect_values(
            coding.posting_type_suggestion(spark, awkward.path), "confidence"
        )
    )
