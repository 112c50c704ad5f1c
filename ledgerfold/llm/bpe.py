"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

Text is pre-tokenized into pieces by a regex. Within each piece, the lowest-ranked adjacent pair is merged repeatedly.
A segment tree over the byte positions tracks the leftmost minimum rank, so a merge costs three O(log n) updates and
even a megabyte-long piece is encoded in seconds. Documents are encoded independently, without a shuffle. Workers keep
no state between slices of texts, so memory usage does not grow with the number of distinct pieces in the corpus.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from ledgerfold.llm.arrays import lengths_to_offsets, from_binary_array, to_binary_array
from ledgerfold.llm.pair_merges import BpeMerger
from ledgerfold.llm.pieces import SPLIT_PATTERN, split
from ledgerfold.llm.texts import bounded_slices, sliced_udf

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pieces are deduplicated within each slice of this size, so each distinct piece is encoded once per slice.
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int] = field(repr=False)
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one Base64 token and its rank per line, by default from the ``TOKENIZER_DIR`` directory."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class Codec:
    """Executor-side BPE encoder and decoder. Its size depends only on the vocabulary, so it can be broadcast."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
        self._pattern = vocabulary.pattern
        self._merger = BpeMerger(vocabulary.ranks)
        self._unknown = max(tokens_by_id) + 1
        self._tokens = pa.array(
            [tokens_by_id.get(rank, b"") for rank in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces_by_text = pa.concat_arrays(
            [split(texts[batch], self._pattern) for batch in bounded_slices(texts)]
        )
        pieces = pieces_by_text.values.dictionary_encode()
        ids_by_piece = self._merger.encode(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(pieces_by_text.offsets), ids_by_piece.values
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = _flatten_lists(token_ids)
        data, token_offsets = from_binary_array(
            self._tokens.take(np.minimum(ids, self._unknown))
        )
        return to_binary_array(data, token_offsets[offsets])

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning its packed token ids and the decoded bytes."""
        token_ids = self.encode(texts)
        packed_ids = to_binary_array(*_flatten_lists(token_ids))
        return pa.StructArray.from_arrays(
            [packed_ids, self.decode(token_ids)], ["ids", "decoded"]
        )


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``token_ids`` with the encoding of ``text``, without truncation.

    Null or empty text produces no tokens. There is no special-token handling, so such strings are encoded as ordinary
    text. All rows are preserved, including duplicates.
    """
    return docs_df.withColumn(
        "token_ids",
        _make_codec_udf(docs_df, vocabulary, Codec.encode, "array<int>")("text"),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from ``token_ids``.

    Null lists, null ids and out-of-vocabulary ids decode to empty bytes.
    """
    return df.withColumn(
        "decoded", _make_codec_udf(df, vocabulary, Codec.decode, "binary")("token_ids")
    )


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``round_trip`` struct, combining :func:`encode` and :func:`decode` in a single UDF.

    Its ``ids`` field holds little-endian unsigned 32-bit integers, the format that training jobs memory-map, and
    ``decoded`` holds the bytes decoded from them.
    """
    round_trip_udf = _make_codec_udf(
        docs_df, vocabulary, Codec.round_trip, "ids binary, decoded binary"
    )
    return docs_df.withColumn("round_trip", round_trip_udf("text"))


def _make_codec_udf(
    df: DataFrame,
    vocabulary: Vocabulary,
    method: Callable[[Codec, pa.Array], pa.Array],
    result_type: str,
) -> Callable[[str], Column]:
    broadcast_codec = df.sparkSession.sparkContext.broadcast(Codec(vocabulary))
    return sliced_udf(
        lambda values: method(broadcast_codec.value, values), result_type, SLICE_BYTES
    )


def _flatten_lists(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids = id_lists.flatten().fill_null(-1).to_numpy().astype("<u4")
    return ids, lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
