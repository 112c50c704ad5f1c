"""Plan document comparisons by grouping documents into size-bounded tiles and listing the tile pairs to compare.

Similar documents share many buckets, so they are first grouped by a partition key (``home``) that identifies the
largest bucket in their neighbourhood. Each partition is split into full tiles, which are compared pairwise. Individual
bucket keys then matter only when they span partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, pmod, struct, when, xxhash64

from ledgerfold.operators.joins import lookup
from ledgerfold.workspace import materialize


def plan_tile_pairs(buckets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return the ``doc_id``, ``root`` and ``tile`` of the documents to compare in each tile pair (``low``, ``high``).

    ``buckets`` has one row per document and ``key``, with the document's size ``band`` and current cluster ``root``.
    Documents that share a key but have different roots are compared in exactly one tile pair.

    Tiles containing other clusters are looked up once per cluster, so a very large cluster that shares buckets with a
    few other documents produces only a few rows per member.
    """
    candidates = materialize(_filter_multi_cluster_buckets(buckets))
    doc_keys = materialize(
        _cross_cluster_keys(
            candidates,
            materialize(
                _assign_tiles(
                    materialize(_assign_partition_keys(candidates)), tile_shingles
                )
            ),
        )
    )
    sole_root = when(F.min("root") == F.max("root"), F.min("root")).alias("sole_root")
    key_tiles = doc_keys.groupBy(
        "key", col("tile").alias("visited"), col("home").alias("visited_home")
    ).agg(sole_root)

    join_keys = ["key", "root", "home"]
    matches = lookup(
        doc_keys.select(*join_keys).distinct(), key_tiles, ["key"], "inner"
    )
    target_tiles = matches.filter(
        "root IS DISTINCT FROM sole_root AND (home IS NULL OR home != visited_home)"
    )
    return (
        lookup(doc_keys, target_tiles.select(*join_keys, "visited"), join_keys, "inner")
        .selectExpr(
            "doc_id",
            "root",
            "tile",
            "least(tile, visited) AS low",
            "greatest(tile, visited) AS high",
        )
        .distinct()
    )


def _filter_multi_cluster_buckets(buckets: DataFrame) -> DataFrame:
    """Keep rows whose bucket contains multiple clusters, adding the bucket's size in shingles as ``load``."""
    bucket_stats = buckets.groupBy("key").agg(
        expr("sum(shiftleft(1L, band)) AS load"),
        expr("min(root) != max(root) AS is_mixed"),
    )
    return lookup(
        buckets.select("key", "doc_id", "root", "band"),
        bucket_stats.filter("is_mixed"),
        ["key"],
        "inner",
    )


def _assign_partition_keys(buckets: DataFrame) -> DataFrame:
    """Derive each document's partition key (``home``) from the largest bucket of any document it shares a bucket with."""
    largest = F.max(struct("load", "key")).over(Window.partitionBy("doc_id"))
    largest_by_key = (
        buckets.withColumn("largest", largest)
        .groupBy("key")
        .agg(F.max("largest").alias("largest"))
    )
    by_document = lookup(buckets, largest_by_key, ["key"], "inner").groupBy(
        "doc_id", "root"
    )
    return by_document.agg(
        xxhash64(F.max("largest")).alias("home"),
        expr("shiftleft(1L, min(band)) AS load"),
    )


def _assign_tiles(docs: DataFrame, tile_shingles: int) -> DataFrame:
    """Split each partition into tiles. Clusters large enough to fill a tile get dedicated tiles."""
    clusters = docs.groupBy("home", "root").agg(F.sum("load").alias("load"))
    clusters = clusters.withColumn(
        "large_class", when(col("load") >= tile_shingles, col("root"))
    )
    tile_counts = clusters.groupBy("home", "large_class").agg(
        ceil(F.sum("load") / tile_shingles).alias("parts")
    )
    joined = lookup(
        lookup(docs, clusters.drop("load"), ["home", "root"]),
        tile_counts,
        ["home", "large_class"],
    )
    tile = xxhash64("home", pmod(xxhash64("doc_id"), "parts"), "large_class")
    return joined.select("doc_id", "root", "home", tile.alias("tile"))


def _cross_cluster_keys(buckets: DataFrame, doc_tiles: DataFrame) -> DataFrame:
    """Return each document's cross-partition keys, plus a row with its partition key as ``key`` and a null ``home``."""
    doc_keys = buckets.select("key", "doc_id").join(doc_tiles, "doc_id")
    shared_keys = (
        doc_keys.groupBy("key")
        .agg(expr("min(home) != max(home) AS crosses"))
        .filter("crosses")
        .select("key")
    )
    partition_keys = doc_tiles.withColumnRenamed("home", "key")
    return lookup(doc_keys, shared_keys, ["key"], "inner").unionByName(
        partition_keys, allowMissingColumns=True
    )
