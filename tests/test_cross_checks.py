"""Compare each job's output with its reference SQL query run in DuckDB."""

import pytest

from ledgerfold.jobs import REFERENCE_QUERIES, JOBS
from tests.support import assert_matches_sql

CROSS_CHECKED_JOBS = [name for name, job in JOBS.items() if REFERENCE_QUERIES[job]]

# Jobs that use a different code path for large groups.
SLICED_JOBS = [
    "amount_outliers",
    "cost_centre_history",
    "cost_centre_ledger",
    "entry_change_trail",
    "monetary_unit_sample",
    "offsetting_entry_pairs",
    "suspected_double_postings",
]


def assert_job_matches_sql(spark, name, source):
    job = JOBS[name]
    assert_matches_sql(job(spark, str(source)), source, REFERENCE_QUERIES[job])


@pytest.mark.parametrize("name", CROSS_CHECKED_JOBS)
def test_sample_ledger(spark, data_dir, name):
    assert_job_matches_sql(spark, name, data_dir / "sf0.001")


@pytest.mark.parametrize("name", CROSS_CHECKED_JOBS)
def test_edge_case_ledger(spark, awkward, name):
    assert_job_matches_sql(spark, name, awkward.path)


@pytest.mark.parametrize("name", SLICED_JOBS)
def test_edge_case_ledger_on_large_group_code_path(spark, awkward, as_if_large, name):
    assert_job_matches_sql(spark, name, awkward.path)


@pytest.mark.parametrize("name", JOBS)
def test_empty_ledger(spark, source, name):
    if name in CROSS_CHECKED_JOBS:
        assert_job_matches_sql(spark, name, source.path)
    else:
        assert JOBS[name](spark, source.path).collect() == []
