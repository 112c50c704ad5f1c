"""Tokenization and feature hashing for entry descriptions. Runs on executors, one Arrow batch at a time."""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Feature hashing caps the model at this many weights per posting type, regardless of vocabulary size.
NUM_FEATURES = 2**15


def extract_feature_indices(
    descriptions: pa.Array, extra_features: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and feature indices for every description token, followed by the pre-hashed ``extra_features``.

    Descriptions are lowercased and never truncated. Trailing digits are stripped from each token because document
    numbers rarely recur.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(descriptions.fill_null("")))
    tokens = (
        pc.ascii_rtrim(token_lists.flatten(), string.digits)
        .cast(pa.large_binary())
        .dictionary_encode()
    )
    buckets = (
        np.fromiter(
            map(zlib.crc32, tokens.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        % NUM_FEATURES
    )
    row_indices = np.concatenate(
        [token_lists.value_parent_indices(), extra_features.value_parent_indices()]
    )
    return row_indices, np.concatenate(
        [buckets[tokens.indices.to_numpy()], extra_features.flatten()]
    )
