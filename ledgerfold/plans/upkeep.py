"""Maintenance commands for the stored layers. They do not read source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.layers import bronze
from ledgerfold.sources.namespaces import Layers
from ledgerfold.sources.published import PublishedTable
from ledgerfold.workspace import list_folder


def bronze_restore(
    spark: SparkSession, table: str, layers: Layers | None = None
) -> DataFrame:
    """Roll back the last load or merge of a bronze table, and return the resulting bronze inventory."""
    layers = layers or Layers.from_env()
    PublishedTable(layers.bronze, table).restore(spark)
    return bronze.inventory(spark, layers)


def superseded_folders(spark: SparkSession, layers: Layers | None = None) -> DataFrame:
    """List the folders of old table versions, which may be removed while no job is running."""
    folders = [
        (layer, name, folder)
        for layer, namespace in (layers or Layers.from_env()).by_name.items()
        for name in list_folder(spark, namespace.folder(spark))
        if (table := PublishedTable(namespace, name)).exists(spark)
        for folder in table.superseded_folders(spark)
    ]
    return spark.createDataFrame(
        folders, "layer string, table_name string, folder string"
    )
