"""Test layer namespace configuration and schema validation of source extracts."""

import inspect
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerfold.jobs import JOBS
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.namespaces import Layers, Namespace
from ledgerfold.sources.schemas import COST_CENTRE, SchemaError
from tests.support import as_arrow, make_entry


@pytest.fixture(scope="module")
def lacking(awkward, tmp_path_factory):
    """Return a source directory in which every extract is missing its second column."""
    source_dir = tmp_path_factory.mktemp("lacking")
    for extract_path in Path(awkward.path).iterdir():
        pq.write_table(
            pq.read_table(extract_path).remove_column(1), source_dir / extract_path.name
        )
    return str(source_dir)


def test_default_layer_names():
    assert Layers.from_env({}) == Layers(
        Namespace("dbo"), Namespace("silver"), Namespace("gold")
    )


def test_layer_names_are_trimmed_and_never_prefixed():
    layers = Layers.from_env(
        {"LEDGERFOLD_SILVER_SCHEMA": " Clean ", "LEDGERFOLD_SILVER_CATALOG": "lake"}
    )
    assert layers.silver.qualify("a`b") == "`lake`.`Clean`.`a``b`"


@pytest.mark.parametrize("setting", [None, " "])
def test_null_or_blank_layer_name_uses_fallback_schema(setting):
    assert Layers.from_env({"LEDGERFOLD_GOLD_SCHEMA": setting}).gold.schema == "dbo"


@pytest.mark.parametrize("taken", ["dbo", "GOLD"])
def test_silver_cannot_share_a_schema(taken):
    with pytest.raises(ValueError, match="schema of its own"):
        Layers.from_env({"LEDGERFOLD_SILVER_SCHEMA": taken})


def test_read_extract_rejects_file_with_missing_column(spark, tmp_path):
    pq.write_table(
        as_arrow("cost_centre", []).drop_columns("department"),
        tmp_path / "cost_centre.parquet",
    )
    with pytest.raises(SchemaError, match="column department is missing"):
        read_extract(spark, str(tmp_path), COST_CENTRE)


@pytest.mark.parametrize("name", JOBS)
def test_every_job_rejects_extracts_with_missing_column(spark, lacking, layers, name):
    takes_layers = "layers" in inspect.signature(JOBS[name]).parameters
    with pytest.raises(SchemaError, match="is missing"):
        JOBS[name](spark, lacking, *[layers] * takes_layers)
