"""A file-based commit log that persists small metadata records across runs without a database."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from ledgerfold.workspace import folder_exists, read_text, write_text


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of JSON files in a folder, numbered consecutively from 1. Each is written atomically."""

    spark: SparkSession
    folder: str

    def count(self) -> int:
        """Return the latest record number. Uses binary search, as a stream adds a record with every micro-batch."""
        upper_bound = 1
        while not self._is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=self._is_missing
            )
            - 1
        )

    def get(self, record_number: int) -> Any:
        """Return the content of a record, or ``None`` for record number 0."""
        return (
            json.loads(read_text(self.spark, self._file(record_number)))
            if record_number
            else None
        )

    def last(self) -> Any:
        """Return the content of the latest record, or ``None`` if the log is empty."""
        return self.get(self.count())

    def add(self, content: Any, after: int | None = None) -> None:
        """Append a record. If ``after`` is given, fail if another record has been committed since that number."""
        write_text(
            self.spark,
            self._file((self.count() if after is None else after) + 1),
            json.dumps(content),
        )

    def _file(self, record_number: int) -> str:
        return f"{self.folder}/{record_number:010}.json"

    def _is_missing(self, record_number: int) -> bool:
        return not folder_exists(self.spark, self._file(record_number))
