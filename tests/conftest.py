"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerfold.operators.slices import SLICE_ROWS_SETTING
from ledgerfold.session import build_session, session_settings
from ledgerfold.sources.namespaces import Layers
from tests.awkward import generate_edge_case_records
from tests.support import SourceFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests reuse the same query plans, so a larger codegen cache avoids recompiling them.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # A large UTC offset and daylight saving time expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("ledgerfold tests", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample ledgers sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> SourceFolder:
    return SourceFolder(tmp_path_factory.mktemp("awkward")).deliver(
        **generate_edge_case_records(seed=1)
    )


@pytest.fixture
def source(tmp_path: Path) -> SourceFolder:
    """Return a source folder with empty extracts."""
    return SourceFolder(tmp_path / "source")


@pytest.fixture
def layers() -> Layers:
    return Layers.trial("test")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs by slicing groups and disabling automatic broadcast joins."""
    with session_settings(
        spark, {SLICE_ROWS_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
