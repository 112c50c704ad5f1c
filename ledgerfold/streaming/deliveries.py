"""Monitoring of the size and timing of each source system's deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, session_window

from ledgerfold.functions.text import is_blank
from ledgerfold.session import session_settings
from ledgerfold.sources.extracts import stream_extract
from ledgerfold.sources.namespaces import Layers
from ledgerfold.sources.published import PublishedTable
from ledgerfold.sources.schemas import JOURNAL_LANDING
from ledgerfold.streaming.sinks import run_stream

SESSION_GAP_MINUTES = 30

# source_system has low cardinality, so merge rows into sessions within each task and shuffle only the sessions.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def delivery_table(layers: Layers) -> PublishedTable:
    """Return the table of deliveries received so far."""
    return PublishedTable(layers.gold, "source_delivery_live")


def monitor_deliveries(
    layers: Layers, landing_df: DataFrame, quiet_minutes: int
) -> None:
    """Maintain a table of deliveries: session windows per source system, with a gap duration of ``quiet_minutes``.

    Sessions are never finalised, because a late row may still merge two of them. The state is one small row per
    delivery, so it grows with elapsed time rather than with row volume.
    """
    spark = landing_df.sparkSession
    table = delivery_table(layers)
    deliveries_df = (
        landing_df.groupBy(
            "source_system", session_window("received_at", f"{quiet_minutes} minutes")
        )
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            count("*").alias("row_count"),
            count_if(is_blank("amount")).alias("no_amount_rows"),
        )
        .drop("session_window")
    )
    table.create_like(deliveries_df)
    writer = deliveries_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    with session_settings(spark, _MERGE_BEFORE_SHUFFLE):
        run_stream(spark, writer, table)


def stream_delivery_monitor(
    spark: SparkSession,
    source: str,
    layers: Layers | None = None,
    quiet_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Group incoming rows into delivery sessions per source system, and return the stored deliveries."""
    layers = layers or Layers.trial()
    monitor_deliveries(
        layers, stream_extract(spark, source, JOURNAL_LANDING), quiet_minutes
    )
    return delivery_table(layers).read(spark)


# DuckDB reference query for cross-checking.
DELIVERIES_SQL = f"""
WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY source_system ORDER BY received_at)
                            + INTERVAL {SESSION_GAP_MINUTES} MINUTE AS after_quiet
    FROM journal_landing
)
SELECT source_system, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS row_count,
       count(*) FILTER (amount IS NULL OR amount SIMILAR TO ' *') AS no_amount_rows
FROM (SELECT *, count(*) FILTER (after_quiet) OVER (PARTITION BY source_system ORDER BY received_at) AS n FROM marked)
GROUP BY source_system, n
"""
