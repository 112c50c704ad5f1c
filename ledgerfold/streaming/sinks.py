"""Shared helpers for running streaming queries and writing micro-batches exactly once.

None of the streams use a watermark, because an entry may arrive a year late and must still be counted. State is kept
in partitioned tables instead, and each micro-batch reads and writes only the partitions it affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerfold.sources.published import PublishedTable
from ledgerfold.sources.tables import NamedTable

TRIGGER_SETTING = "spark.ledgerfold.triggerInterval"

LAST_BATCH = "last_batch"


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, table: NamedTable
) -> None:
    """Process all available files and stop, or run indefinitely if ``spark.ledgerfold.triggerInterval`` is set.

    The checkpoint is stored next to ``table``, so they share a lifecycle and the next run resumes where this one stopped.
    """
    interval = spark.conf.get(TRIGGER_SETTING, None)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation",
        f"{table.namespace.folder(spark)}/_checkpoints/{table.name}",
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_once_per_batch(
    stream_df: DataFrame,
    table: PublishedTable,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on each micro-batch of ``stream_df`` not yet committed to ``table``.

    ``process_batch`` must commit the batch ID as the ``LAST_BATCH`` marker together with its rows, so that a batch
    replayed after a restart is skipped.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if table.marks(batch_df.sparkSession).get(LAST_BATCH, -1) < batch_id:
            process_batch(batch_df, batch_id)

    table.register(stream_df.sparkSession)
    run_stream(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_if_uncommitted),
        table,
    )
    # Refresh cached metadata, since the batches were committed in the stream's own session.
    stream_df.sparkSession.catalog.refreshTable(table.qualified)
