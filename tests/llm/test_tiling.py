"""Test how the similarity join assigns documents to tile pairs."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from ledgerfold.llm.tiling import plan_tile_pairs

BAND = 6


def collect_tile_pairs(spark, keys_by_doc, roots, documents_per_tile):
    """Return two mappings keyed by document ID: the tile pairs it is assigned to, and its own tile."""
    rows = [
        (key, doc_id, BAND, roots[doc_id])
        for doc_id, keys in enumerate(keys_by_doc)
        for key in keys
    ]
    buckets_df = spark.createDataFrame(
        rows, "key long, doc_id long, band byte, root long"
    )
    pairs, tiles = defaultdict(set), {}
    for row in plan_tile_pairs(buckets_df, documents_per_tile << BAND).collect():
        pairs[row.doc_id].add((row.low, row.high))
        assert tiles.setdefault(row.doc_id, row.tile) == row.tile
    return pairs, tiles


@pytest.mark.usefixtures("as_if_large")
def test_documents_in_different_clusters_with_common_key_share_tile_pair(spark):
    rng = random.Random(0)
    keys_by_doc = [set(rng.sample(range(80), 2)) for _ in range(200)]
    roots = [rng.choice([0, 1, doc_id // 4, doc_id]) for doc_id in range(200)]
    pairs, tiles = collect_tile_pairs(spark, keys_by_doc, roots, documents_per_tile=10)
    for left, right in combinations(range(200), 2):
        if roots[left] != roots[right] and keys_by_doc[left] & keys_by_doc[right]:
            assert (
                tuple(sorted((tiles[left], tiles[right]))) in pairs[left] & pairs[right]
            )


def test_large_cluster_members_are_paired_only_with_non_members(spark):
    n_members, n_non_members = 4000, 30
    roots = [0] * n_members + list(range(1, n_non_members + 1))
    pairs, _ = collect_tile_pairs(
        spark, [{1, 2}] * len(roots), roots, documents_per_tile=50
    )
    assert all(len(pairs[doc_id]) == 1 for doc_id in range(n_members))
