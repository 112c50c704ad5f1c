"""Test suffix arrays against naive sorting, and substring deduplication against a brute-force sliding window."""

import hashlib
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.llm import queries
from ledgerfold.llm.repeats import remove_duplicate_substrings
from ledgerfold.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=120).map(bytes),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_brute_force(raw, depth):
    data = np.frombuffer(raw, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [raw[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(raw)))
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\0"))
    expected = [len(commonprefix(pair)) for pair in zip(prefixes, [b"", *prefixes])]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(100, 1 << 18), (100, 2_000), (13, 20_000)]
)
def test_substring_deduplication_matches_brute_force(spark, length, shard_bytes):
    passage = generate_text(80, 1)
    header = generate_text(11, 2)
    digits = "".join(f"{number:02}" for number in range(50))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            digits,
            digits[:99],
            f"<{digits}>",
            digits[:50],
            digits[50:],
            "é" * 51,
            "ab" * 200,
        ),
        *(
            f"{generate_text(seed % 30, seed)} {passage[seed % 7 :]} {generate_text(20, -seed)}"
            for seed in range(100, 160)
        ),
        *(f"{header}\n{generate_text(30, seed % 90)}" for seed in range(200, 320)),
        *[generate_text(60, 3)] * 40,
        generate_text(12_000, 4) + passage,
        generate_text(12_000, 4)[5_000:],
    ]
    rows = sorted(
        remove_duplicate_substrings(
            make_documents_df(spark, texts), length, shard_bytes
        ).collect()
    )
    assert [
        (list(map(tuple, row.removed)), row.kept) for row in rows
    ] == brute_force.remove_repeated_spans(texts, length)


def test_substring_deduplication_matches_brute_force_on_sample_corpus(
    spark, sample, sample_texts
):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (text, (spans, deduped)) in enumerate(
            zip(sample_texts, brute_force.remove_repeated_spans(sample_texts))
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_spans(spark, sample).collect())) == expected
    )


def test_deduplicates_rows_and_drops_null_ids(spark):
    text = generate_text(40, 1)
    docs_df = spark.createDataFrame(
        [(None, text), (5, text), (-5, text), (-5, text)], "doc_id long, text string"
    )
    deduped_df = remove_duplicate_substrings(with_conflicting_columns(docs_df)).select(
        "doc_id", "kept"
    )
    assert sorted(map(tuple, deduped_df.collect())) == [(-5, text.encode()), (5, b"")]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
