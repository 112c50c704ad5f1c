"""Tests for running corpus reports from the CLI."""

import pyarrow.parquet as pq
import pytest

from ledgerfold import cli
from ledgerfold.llm.queries import REPORTS


@pytest.mark.parametrize(
    ("name", "column"),
    [("chat_examples", "loss_end"), ("document_fingerprints", "anchors")],
)
def test_writes_report_to_output_path(spark, sample, tmp_path, name, column):
    parser = cli.build_parser({report.__name__: report for report in REPORTS})
    cli.run_job(
        spark, parser.parse_args([name, sample, "--output", str(tmp_path / "saved")])
    )
    values = pq.read_table(tmp_path / "saved")[column].to_pylist()
    assert values and all(values)
