"""Tests that byte-pair encoding matches tiktoken and round-trips exactly."""

import hashlib
import struct
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.llm import bpe, pair_merges, queries
from ledgerfold.llm.pieces import SPLIT_PATTERN, split
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# ``regex`` and tiktoken disagree on the newest Unicode characters, so texts that may contain them are checked against tiktoken.
ASSIGNED_TEXTS = st.text(st.characters(exclude_categories=("Cn", "Cs")))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.Codec(vocabulary)


@pytest.fixture(scope="module")
def merger(vocabulary):
    return pair_merges.BpeMerger(vocabulary.ranks)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text("''  strevmldS1²é!\n\x85\x1c\u3000🙂", max_size=12)
        | ASSIGNED_TEXTS,
        max_size=8,
    )
)
def test_split_matches_regex(texts):
    expected = [
        [piece.encode() for piece in regex.findall(SPLIT_PATTERN, text or "")]
        for text in texts
    ]
    assert split(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize(
    ("pattern", "before"),
    [
        (SPLIT_PATTERN, "a"),
        (SPLIT_PATTERN, "1"),
        (SPLIT_PATTERN, "!"),
        (r"\p{L}+|\P{L}", "a"),
    ],
)
def test_piece_boundaries_match_tiktoken_for_every_code_point(pattern, before):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {before.encode() + token: 256 + rank for token, rank in ranks.items()}
    reference = tiktoken.Encoding(
        "pairs", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    text = "".join(
        f"{before}{chr(code_point)}\n"
        for code_point in (*range(0xD800), *range(0xE000, sys.maxunicode + 1))
    )
    token_ids = (
        bpe.Codec(bpe.Vocabulary(ranks, pattern)).encode(pa.array([text])).values
    )
    assert token_ids.equals(pa.array(reference.encode_ordinary(text), token_ids.type))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text() | st.text("a1 's!\u0558\U00011de0\U000323b0"), min_size=1, max_size=8
    )
)
def test_encode_matches_tiktoken_for_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_contractions_and_whitespace_do_not_cross_text_boundaries():
    pieces = split(pa.array(["we'l", "l  ", "x'll're 's"])).to_pylist()
    assert pieces == [
        [b"we", b"'", b"l"],
        [b"l", b"  "],
        [b"x", b"'ll", b"'re", b" '", b"s"],
    ]


def test_vocabulary_supports_custom_split_pattern(spark, vocabulary):
    custom_vocabulary = bpe.Vocabulary(vocabulary.ranks, r"(\p{N}){1,3}|\p{L}+|\s")
    text = "it costs 1234567, or so"
    reference = tiktoken.Encoding(
        "own",
        pat_str=custom_vocabulary.pattern,
        mergeable_ranks=custom_vocabulary.ranks,
        special_tokens={},
    )
    assert bpe.encode(
        make_documents_df(spark, [text]), custom_vocabulary
    ).first().token_ids == reference.encode_ordinary(text)


@settings(max_examples=500, deadline=None)
@given(st.text("aetnhsé語", min_size=1, max_size=70))
def test_merges_leftmost_lowest_rank_pair_first(vocabulary, library, piece):
    assert pair_merges.merge_piece(
        piece.encode(), vocabulary.ranks
    ) == library.encode_ordinary(piece)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aetnhsé語", max_size=150), max_size=20))
def test_batched_pieces_merge_independently(merger, library, pieces):
    assert merger.encode(pa.array(pieces, pa.string())).to_pylist() == list(
        map(library.encode_ordinary, pieces)
    )


def test_piece_in_vocabulary_encodes_without_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    assert pair_merges.BpeMerger(ranks).encode(
        pa.array(["abc", "abca"])
    ).to_pylist() == [[256], list(b"abca")]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, library):
    whitespace_text = "a\x1c\x1d b\x85\x85c \u2028\u2028 d\u180e\u200b  \n\n"
    single_piece = generate_text(2_000, 2).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        whitespace_text,
        "it's <|endoftext|> I'LL 1234²",
        generate_text(20_000, 1),
        single_piece,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    rows = sorted(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect())
    assert [row.token_ids for row in rows] == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert preserves_conflicting_columns(rows)


def test_sample_corpus_digests_match_tiktoken(spark, sample, sample_texts, library):
    def compute_digests(text):
        token_ids = library.encode_ordinary(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = sorted(queries.bpe_round_trip(spark, sample).collect())
    assert [row[1:] for row in actual] == list(map(compute_digests, sample_texts))


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    known_id = vocabulary.ranks[b"a"]
    df = spark.createDataFrame(
        [(None,), ([],), ([-1, known_id, None, 10**6],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == [
        b"",
        b"",
        b"a",
    ]


def test_empty_corpus_has_no_tokens(spark, vocabulary):
    assert bpe.encode(make_documents_df(spark, []), vocabulary).collect() == []
    assert [
        row.token_ids
        for row in bpe.encode(
            make_documents_df(spark, [None, ""]), vocabulary
        ).collect()
    ] == [[], []]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
