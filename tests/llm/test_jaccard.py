"""Tests for the parity-sketch similarity join, checked against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.llm import jaccard, queries
from ledgerfold.llm.arrays import mix64
from ledgerfold.llm.components import connected_components
from ledgerfold.llm.parity_sketch import SimilarityConfig, Tile
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


def apply_random_edits(tokens, num_edits, seed):
    rng, edited = random.Random(seed), list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"x{rng.random()}"
    return " ".join(edited)


def generate_edge_case_texts():
    chain_tokens = words(400, 1)
    boilerplate = generate_text(60, 2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        *(
            apply_random_edits(words(size, size), num_edits, num_edits)
            for size in (9, 30, 68, 131, 600)
            for num_edits in range(size // 20 + 3)
        ),
        *(apply_random_edits(words(120, 3), 1 + seed % 4, seed) for seed in range(150)),
        *(" ".join(chain_tokens[start : start + 74]) for start in range(0, 300, 10)),
        *(generate_text(size, 4) for size in (52, 68, 100, 132, 175, 233)),
        *(
            f"{boilerplate} {generate_text(5 + seed % 12, seed)}"
            for seed in range(100, 160)
        ),
        *[generate_text(40, 5)] * 50,
        generate_text(30_000, 6),
        apply_random_edits(words(30_000, 6), 500, 6),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"), [(5, 75, 2_000), (2, 90, 1 << 18)]
)
def test_similarity_join_matches_brute_force(spark, width, percent, tile_shingles):
    texts = generate_edge_case_texts()
    actual_df = jaccard.similarity_join(
        make_documents_df(spark, texts), SimilarityConfig(width, percent), tile_shingles
    )
    assert sorted(map(tuple, actual_df.collect())) == brute_force.similarity_join(
        texts, width, percent
    )


def test_sample_corpus_clusters_match_brute_force(spark, sample, sample_texts):
    actual_df = queries.near_duplicate_classes(spark, sample)
    assert sorted(map(tuple, actual_df.collect())) == brute_force.similarity_join(
        sample_texts
    )


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.integers(30, 100),
    st.integers(0, 1 << 40),
    st.booleans(),
)
def test_sets_at_similarity_threshold_share_required_block_keys(
    overlap, split_ratio, percent, offset, is_skewed
):
    config = SimilarityConfig(percent=percent)
    diff_size = overlap * 100 // percent - overlap
    shingles = mix64(
        np.arange(offset + 1, offset + 1 + overlap + diff_size)
    ) >> np.uint64(6 * is_skewed)
    left = shingles[: overlap + int(split_ratio * diff_size)]
    right = shingles[int(split_ratio * diff_size) :]
    sketches = [
        {band: (required, keys) for band, required, keys in config.block_keys(side)}
        for side in (left, right)
    ]
    (left_required, left_keys), (right_required, right_keys) = (
        sketch[max(map(min, sketches))] for sketch in sketches
    )
    assert (
        len(np.intersect1d(left_keys, right_keys))
        >= max(left_required, right_required)
        >= 1
    )
    assert Tile(config, [left, right], np.arange(2)).spanning_links(np.arange(2)) == [
        (1, 0)
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_text(50, 1)
    other_text = generate_text(50, 2)
    rows = [
        (7, text),
        (7, text),
        (-3, f"{text} more"),
        (None, other_text),
        (9, other_text),
        (9, None),
        (4, None),
        (5, None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (-3, f"{text} more"),
        (4, None),
        (5, None),
        (9, other_text),
    ]
    assert preserves_conflicting_columns(deduped_df.collect())


def test_empty_corpus_has_no_clusters(spark):
    assert jaccard.cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_handles_shuffled_path_and_self_loop(spark):
    nodes = random.Random(0).sample(range(-20, 20), 40)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (99, 99)], "node long, other long"
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == [
        (node, -20) for node in range(-19, 20)
    ]
