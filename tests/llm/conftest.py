"""Fixtures for the corpus tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(sample: str) -> list[str]:
    """Return the sample corpus texts ordered by ``doc_id``, which is sequential from 0."""
    return (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
