"""The exact n-gram Jaccard self-join on parity sketches, and the classes of near duplicates that its links form.

1. Documents with equal shingle sets are represented by the first of them.
2. Within a size band, linked sets must share a known number of their sketch blocks. Blocks are counted over the whole
   corpus, and a document that shares too few with all others together is done with.
3. The rest drop as many of their commonest blocks as the pigeonhole principle allows. Each remaining block is a
   bucket, and any two linked documents lie in a common bucket.
4. Each document is verified against the leader of most of its buckets. This joins a group of near copies of any size
   with one comparison per member.
5. Documents whose buckets still hold several classes are cut into tiles of bounded size. Where classes share a
   bucket, their tiles are compared, first by Hamming distance, and return only links that join classes.

No link between classes is lost, and no pairs within a class are listed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    desc,
    least,
    row_number,
    size,
    struct,
)

from ledgerfold.llm.arrays import lengths_to_offsets
from ledgerfold.llm.components import connected_components, relabel
from ledgerfold.llm.corpus import filter_by_id, deduplicate_by_id
from ledgerfold.llm.parity_sketch import SimilarityConfig, Tile
from ledgerfold.llm.postings import Postings, find_duplicate_key_postings
from ledgerfold.llm.shards import LOW_FOOTPRINT_CONF
from ledgerfold.llm.texts import sliced_udf
from ledgerfold.llm.tiling import plan_tile_pairs
from ledgerfold.operators.forest import find_roots
from ledgerfold.operators.joins import lookup
from ledgerfold.session import session_defaults
from ledgerfold.workspace import materialize

TILE_SHINGLES = 1 << 18


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. Null texts and
    texts without words match nothing. Rows are deduplicated by id, keeping the text that sorts last. Rows with a null
    id and all other columns are ignored. ``tile_shingles`` does not affect the result.
    """
    with session_defaults(docs.sparkSession, LOW_FOOTPRINT_CONF):
        return _assign_clusters(
            _build_index(
                deduplicate_by_id(docs.select("doc_id", "text")),
                similarity,
                tile_shingles,
            )
        )


def similarity_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return :func:`cluster_near_duplicates` output plus ``n_links``, each document's exact number of matches.

    Pairs are counted within tiles and never materialized. Counting still verifies every pair of distinct texts in a
    near-duplicate group, so prefer :func:`cluster_near_duplicates` when only the clusters are needed.
    """
    with session_defaults(docs.sparkSession, LOW_FOOTPRINT_CONF):
        index = _build_index(
            deduplicate_by_id(docs.select("doc_id", "text")), similarity, tile_shingles
        )
        return _assign_clusters(index).join(_count_links(index), "doc_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per :func:`cluster_near_duplicates` cluster, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = materialize(
        cluster_near_duplicates(docs, similarity).filter("doc_id != component_id")
    )
    return filter_by_id(docs, duplicates, "left_anti")


class _SimilarityIndex(NamedTuple):
    """Each document's canonical id (``original``), plus the buckets and shingle sets of the canonical candidates."""

    members: DataFrame
    buckets: DataFrame
    sets: DataFrame
    similarity: SimilarityConfig
    tile_shingles: int


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> _SimilarityIndex:
    docs = docs.select(col("doc_id").cast("long"), "text")
    members = materialize(_with_canonical_doc_id(docs, similarity))
    canonical_docs = filter_by_id(
        docs, members.filter("doc_id != original"), "left_anti"
    )
    n_shingles = (
        members.filter("doc_id = original").agg(F.sum("n_shingles")).first()[0] or 0
    )
    buckets = materialize(
        _apply_prefix_filter(
            materialize(_find_shared_blocks(canonical_docs, similarity, n_shingles))
        )
    )
    shingle_sets = materialize(
        _compute_shingle_sets(
            filter_by_id(docs, buckets.filter("is_first")), similarity
        )
    )
    return _SimilarityIndex(members, buckets, shingle_sets, similarity, tile_shingles)


def _assign_clusters(index: _SimilarityIndex) -> DataFrame:
    def find_spanning_links(tile: Tile, table: pa.Table) -> pa.Table:
        links = np.array(
            tile.spanning_links(table["root"].to_numpy()), np.int64
        ).reshape(-1, 2)
        return pa.table({"node": links[:, 0], "other": links[:, 1]})

    leader_roots = find_roots(
        _link_to_leaders(index.buckets, index.sets, index.similarity)
    ).select("node", "root")
    labelled = relabel(
        index.buckets.withColumn("root", col("doc_id")), "root", leader_roots
    )
    merged_roots = connected_components(
        _compare_tiles(index, labelled, find_spanning_links, "node long, other long")
    )
    node_roots = materialize(
        relabel(leader_roots, "root", merged_roots).unionByName(merged_roots)
    )
    min_ids = node_roots.groupBy(col("root").alias("node")).agg(
        F.min(least("node", "root")).alias("root")
    )
    clustered = relabel(
        index.members.withColumnRenamed("original", "component_id"),
        "component_id",
        node_roots,
    )
    return relabel(clustered, "component_id", materialize(min_ids))


def _count_links(index: _SimilarityIndex) -> DataFrame:
    def count(tile: Tile, table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "copies": tile.link_counts(table["copies"].to_numpy()),
            }
        )

    copies = materialize(
        index.members.groupBy(col("original").alias("doc_id")).agg(
            F.count("*").alias("copies")
        )
    )
    weighted = index._replace(sets=index.sets.join(copies, "doc_id"))
    counts = _compare_tiles(
        weighted,
        index.buckets.withColumn("root", col("doc_id")),
        count,
        copies.schema.toDDL(),
    )
    totals = (
        copies.union(counts)
        .groupBy(col("doc_id").alias("original"))
        .agg((F.sum("copies") - 1).alias("n_links"))
    )
    return lookup(index.members, totals, ["original"]).select("doc_id", "n_links")


def _with_canonical_doc_id(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        shingle_sets = list(similarity.shingle_sets(texts))
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        digests = pa.array(
            (xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets),
            pa.binary(),
        )
        return pa.StructArray.from_arrays([sizes, digests], ["n_shingles", "digest"])

    fingerprint = sliced_udf(compute_fingerprints, "n_shingles long, digest binary")(
        "text"
    )
    hashed = materialize(
        docs.select("doc_id", fingerprint.alias("summary")).select(
            "doc_id", "summary.*"
        )
    )
    min_ids = (
        hashed.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    return lookup(hashed, min_ids.filter("n > 1"), ["digest"]).select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("original")
    )


def _find_shared_blocks(
    docs: DataFrame, similarity: SimilarityConfig, n_shingles: int
) -> DataFrame:
    """Return the blocks shared with other documents, for each document and band that has enough for a link."""

    def build_postings(doc_ids: np.ndarray, texts: pa.Array) -> Postings:
        sketches = [
            (doc_id, *sketch)
            for doc_id, shingles in zip(
                doc_ids.tolist(), similarity.shingle_sets(texts)
            )
            for sketch in similarity.block_keys(shingles)
        ]
        *fields, keys = zip(*sketches or [(0, 0, 0, np.empty(0, np.uint64))])
        doc_id, band, min_overlap = (
            np.repeat(field, list(map(len, keys))) for field in fields
        )
        return {
            "key": np.concatenate(keys),
            "doc_id": doc_id,
            "band": band,
            "needed": min_overlap,
        }

    def to_table(postings: Postings) -> pa.Table:
        return pa.table(
            {**postings, "key": postings["key"].view(np.int64)}
        ).drop_columns("common")

    payload_dtypes = {"band": np.int8, "needed": np.int32}
    schema = "key long, doc_id long, band byte, needed int"
    shared_blocks = find_duplicate_key_postings(
        docs, build_postings, payload_dtypes, n_shingles, to_table, schema
    )
    with_counts = shared_blocks.withColumn(
        "n", F.count("*").over(Window.partitionBy("doc_id", "band"))
    )
    return with_counts.filter("n >= needed").drop("n")


def _apply_prefix_filter(shared_blocks: DataFrame) -> DataFrame:
    """Drop each sketch's ``needed - 1`` most frequent blocks. A linked pair always keeps its rarest shared block.

    ``closeness`` increases with a document's fraction of shared blocks. ``is_first`` flags one row per document.
    """
    frequencies = (
        shared_blocks.groupBy("key")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    by_document = lookup(shared_blocks, frequencies, ["key"], "inner").repartition(
        "doc_id"
    )
    order = (desc("frequency"), "key")
    ranked = by_document.withColumn(
        "rank", row_number().over(Window.partitionBy("doc_id", "band").orderBy(*order))
    )
    return ranked.filter("rank >= needed").select(
        "key",
        "doc_id",
        "band",
        F.max(col("rank") / col("needed"))
        .over(Window.partitionBy("doc_id"))
        .alias("closeness"),
        (
            row_number().over(Window.partitionBy("doc_id").orderBy("band", *order)) == 1
        ).alias("is_first"),
    )


def _compute_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = list(similarity.shingle_sets(texts))
        offsets = lengths_to_offsets(list(map(len, shingle_sets))).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(shingle_sets).view(np.int64)
        )

    return docs.select(
        "doc_id", sliced_udf(extract_shingles, "array<long>")("text").alias("shingles")
    )


def _link_to_leaders(
    buckets: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified ``node`` to ``parent`` links. Parents rank higher in a global order, so these form a forest."""
    leaders = buckets.groupBy("key").agg(
        F.max(struct("closeness", "doc_id")).alias("leader")
    )
    votes = lookup(buckets.select("key", "doc_id"), leaders, ["key"], "inner").filter(
        "doc_id != leader.doc_id"
    )
    top_leader_id = F.max(struct("count", "leader"))["leader"]["doc_id"]
    candidate_pairs = (
        votes.groupBy("doc_id", "leader")
        .count()
        .groupBy("doc_id")
        .agg(top_leader_id.alias("parent"))
    )

    with_shingles = candidate_pairs.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("parent", "others"), "parent"
    )
    sizes = (
        size(column).cast("long")
        for column in (array_intersect("shingles", "others"), "shingles", "others")
    )
    return with_shingles.filter(similarity.is_link(*sizes)).select(
        col("doc_id").alias("node"), "parent"
    )


def _compare_tiles(
    index: _SimilarityIndex,
    labelled_buckets: DataFrame,
    func: Callable[[Tile, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to tile pairs. Documents with different roots and a shared bucket co-occur in exactly one."""
    similarity = index.similarity

    def compare_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        sides = table[
            "doc_id" if table["low"][0] == table["high"][0] else "tile"
        ].to_numpy()
        return func(
            Tile(
                similarity,
                [row.values.to_numpy().view(np.uint64) for row in table["shingles"]],
                sides,
            ),
            table,
        )

    tile_pairs = plan_tile_pairs(labelled_buckets, index.tile_shingles)
    return (
        tile_pairs.join(index.sets, "doc_id")
        .groupBy("low", "high")
        .applyInArrow(compare_tile_pair, schema)
    )
