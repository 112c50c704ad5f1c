"""Test the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerfold import cli
from ledgerfold.jobs import JOBS
from tests.support import make_centre, make_entry, collect_rows


def run_cli(spark, *arguments):
    cli.run_job(spark, cli.build_parser().parse_args(map(str, arguments)))


def test_passes_options_to_job_and_writes_output(spark, source, tmp_path):
    source.deliver(
        cost_centre=[make_centre(1, "Works")],
        journal_entry=[make_entry(1, 1.0, "2025-01-15")],
    )
    options = (
        "--as-of",
        "2025-01-25",
        "--idle-days",
        10,
        "--output",
        tmp_path / "dormant",
    )
    run_cli(spark, "dormant_cost_centres", source.path, *options)
    assert collect_rows(
        pq.read_table(tmp_path / "dormant"), "cost_centre_id", "idle_days"
    ) == [(1, 10)]


@pytest.mark.parametrize(
    "arguments",
    [["no_such_job"], ["open_accruals"], ["open_accruals", "in", "--as-of", "today"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments)


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
