"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from unittest import mock

import pytest

from ledgerfold import workspace
from ledgerfold.session import run_concurrently, session_defaults, session_settings


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for file in files
    )


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir():
    settings = {"spark.sql.warehouse.dir": "hdfs:///warehouse/"}
    mock_spark = mock.Mock(
        **{"conf.get": settings.get, "sparkContext.getCheckpointDir.return_value": None}
    )
    assert workspace.shared_folder(mock_spark) == "hdfs:///warehouse/_scratch"


def test_new_subfolder_is_removed_only_on_failure(spark, tmp_path):
    with workspace.new_subfolder(spark, str(tmp_path)) as successful_dir:
        (tmp_path / successful_dir).mkdir()
    with pytest.raises(KeyError), workspace.new_subfolder(
        spark, str(tmp_path)
    ) as failed_dir:
        (tmp_path / failed_dir).mkdir()
        raise KeyError
    assert list(tmp_path.iterdir()) == [tmp_path / successful_dir]


def test_session_settings_are_restored_after_failure(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.new": "x"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.new", None) is None


def test_session_defaults_do_not_override_explicit_settings(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    }
    with session_defaults(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "1g"]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
