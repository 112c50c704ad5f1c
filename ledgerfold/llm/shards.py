"""Partition work into shards that fit in task memory, regardless of corpus size."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerfold.llm.corpus import get_shuffle_partitions

LOW_FOOTPRINT_CONF = {
    # Clean up a step's shuffle files as soon as its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several off-heap copies of each exist during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@dataclass(frozen=True)
class ShardLayout:
    """A layout of ``count`` shards, numbered from 0 and distributed evenly, round-robin, across ``tasks`` tasks."""

    count: int
    tasks: int

    @classmethod
    def holding(
        cls, spark: SparkSession, total_size: int, shard_size: int
    ) -> ShardLayout:
        """Create a layout with enough shards to fit ``total_size`` at ``shard_size`` each and keep every core busy."""
        min_shards = total_size // shard_size + 1
        tasks = max(
            min(min_shards, get_shuffle_partitions(spark)),
            spark.sparkContext.defaultParallelism,
        )
        return cls(math.ceil(min_shards / tasks) * tasks, tasks)

    def apply(
        self, df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each ``shard``. Partitions by id, since hashing so few shards per task would cause skew."""
        return (
            df.repartitionById(self.tasks, "shard")
            .groupBy("shard")
            .applyInArrow(func, schema)
        )
