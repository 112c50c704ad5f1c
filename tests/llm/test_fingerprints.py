"""Tests for closed syncmer selection and fingerprint similarity between edited texts."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from ledgerfold.llm import fingerprints
from ledgerfold.llm.fingerprints import (
    compute_fingerprint,
    dice_similarity,
    find_shared_passages,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    make_documents_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    words,
)


def collect_anchors(spark, texts):
    return [
        row.anchors
        for row in sorted(with_fingerprints(make_documents_df(spark, texts)).collect())
    ]


def test_anchors_are_closed_syncmers(spark):
    tokens = [*words(300, 1), *["same"] * 12]
    pairs_df = spark.createDataFrame(pairwise(tokens), "left string, right string")
    smer_hashes = [
        row[0]
        for row in pairs_df.select(
            xxhash64(xxhash64("left"), xxhash64("right"))
        ).collect()
    ]
    expected = [
        i
        for i in range(len(tokens) - 7)
        if min(smer_hashes[i : i + 7]) in (smer_hashes[i], smer_hashes[i + 6])
    ]
    [anchors] = collect_anchors(spark, [" ".join(tokens)])
    assert [anchor.position for anchor in anchors] == expected
    assert (
        max(b - a for a, b in pairwise(expected))
        <= fingerprints.KMER_TOKENS - fingerprints.SMER_TOKENS
    )


def test_anchors_are_context_independent(spark):
    standalone, embedded = collect_anchors(
        spark,
        [
            generate_text(100, 1),
            f"{generate_text(33, 2)} {generate_text(100, 1)} {generate_text(20_000, 3)}",
        ],
    )
    assert {(anchor.hash, anchor.position + 33) for anchor in standalone} <= set(
        map(tuple, embedded)
    )


def test_swapped_passages_are_located_in_both_texts(spark):
    first = generate_text(100, 1)
    second = generate_text(60, 2)
    left, right = (
        compute_fingerprint(lit(text))
        for text in (f"{first} {second}", f"{second} {generate_text(30, 3)} {first}")
    )
    empty = compute_fingerprint(lit(None).cast("string"))
    passages, empty_passages = (
        spark.range(1)
        .select(find_shared_passages(left, right), find_shared_passages(left, empty))
        .first()
    )
    assert [passage.right_start - passage.left_start for passage in passages] == [
        90,
        -100,
    ]
    assert [passage.length for passage in passages] == [
        pytest.approx(94, abs=6),
        pytest.approx(54, abs=6),
    ]
    assert empty_passages == []


def test_dice_similarity_reflects_text_overlap(spark):
    prefix = generate_text(300, 1)
    suffix = generate_text(100, 2)
    cjk_text = "".join(chr(0x4E00 + n * n % 997) for n in range(400))
    pairs = [
        (f"{prefix} {suffix}", f"{prefix}\n{suffix}"),
        (f"{prefix} {suffix}", f"{suffix} {prefix}"),
        (f"{prefix} {suffix}", f"{prefix} {generate_text(100, 3)}"),
        (cjk_text, cjk_text[3:]),
        (prefix, suffix),
        (None, ""),
        (None, "short"),
    ]
    similarity = dice_similarity(
        compute_fingerprint(col("left")), compute_fingerprint(col("right"))
    )
    scores = [
        row[0]
        for row in spark.createDataFrame(pairs, "left string, right string")
        .select(similarity)
        .collect()
    ]
    identical, reordered, edited, shifted, *others = scores
    assert (
        identical == 1
        and 0.95 < reordered < 1
        and 0.65 < edited < 0.8
        and shifted > 0.95
    )
    assert others == [0, 1, 0]


def test_short_texts_are_more_similar_to_edited_copies_than_unrelated_text(spark):
    texts = ["word", *(generate_text(count, count) for count in range(2, 41))]
    # Simulate an edit by overwriting the last quarter of each text with digits.
    rows = [
        (text, text[: -(len(text) // 4)].ljust(len(text), "0"), "quite different")
        for text in texts
    ]
    original, edited, unrelated = (
        compute_fingerprint(col(name)) for name in ("own", "edited", "other")
    )
    df = spark.createDataFrame(rows, "own string, edited string, other string")
    results = df.select(
        dice_similarity(original, edited),
        dice_similarity(original, unrelated),
        find_shared_passages(original, edited),
    ).collect()
    assert all(
        edited_score > 0.1 and unrelated_score == 0
        for edited_score, unrelated_score, _ in results
    )
    assert all(
        passage.left_start >= 0 for *_, passages in results for passage in passages
    )


def test_similarity_stays_high_across_short_text_threshold(spark):
    threshold = fingerprints.SHORT_KMERS * fingerprints.KMER_TOKENS
    short, long = (
        compute_fingerprint(lit(generate_text(count, 1)))
        for count in (threshold - 1, threshold)
    )
    assert spark.range(1).select(dice_similarity(short, long)).first()[0] > 0.8


def test_identical_edge_case_texts_have_identical_fingerprints(spark):
    fingerprinted_df = with_fingerprints(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS * 2))
    )
    rows = sorted(
        fingerprinted_df.withColumn(
            "written", fingerprints.format_fingerprint(col("anchors"))
        ).collect()
    )
    first, second = (
        [row.written for row in half]
        for half in (rows[: len(EDGE_CASE_TEXTS)], rows[len(EDGE_CASE_TEXTS) :])
    )
    assert first == second
    assert first[:3] == [""] * 3 and len(set(first[3:]) - {""}) == len(first[3:])
    assert preserves_conflicting_columns(rows) and not uses_python_udf(fingerprinted_df)


def test_empty_corpus_has_no_fingerprints(spark):
    assert collect_anchors(spark, []) == []
