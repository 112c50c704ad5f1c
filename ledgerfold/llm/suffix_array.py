"""Suffix array construction for a single in-memory shard, using two-stage sorting (Itoh and Tanaka, 1999)."""

from __future__ import annotations

import numpy as np

from ledgerfold.llm.arrays import lengths_to_offsets, sliding_uint64, find_runs


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are comparison-sorted. They fill the tail of the bucket
    for their first byte. A single scan of the buckets then induces the position of each L-type (larger) suffix from
    that of its successor. The data is treated as zero-padded.
    """
    data = np.append(data, np.uint8(0))
    starts, lengths = find_runs(data)
    is_s_type = np.repeat(
        np.append(data[starts[:-1]] < data[starts[1:]], True), lengths
    )

    s_suffixes = np.flatnonzero(is_s_type)
    prefixes = np.ndarray(
        len(data), f"S{depth}", np.append(data, np.zeros(depth, np.uint8)), strides=(1,)
    )
    s_suffixes = s_suffixes[np.argsort(prefixes[s_suffixes], kind="stable")]

    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    cumulative_l_counts = np.cumsum(np.bincount(data[~is_s_type], minlength=256))
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[np.arange(len(s_suffixes)) + cumulative_l_counts[data[s_suffixes]]] = (
        s_suffixes
    )
    bucket_heads = bucket_offsets[:-1].copy()

    def induce_from(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        l_suffixes = predecessors[~is_s_type[predecessors]]
        l_suffixes = l_suffixes[np.argsort(data[l_suffixes], kind="stable")]
        counts = np.bincount(data[l_suffixes], minlength=256)
        bucket_heads[:] += counts
        suffix_array[
            np.arange(len(l_suffixes))
            + (bucket_heads - np.cumsum(counts))[data[l_suffixes]]
        ] = l_suffixes

    for byte in np.flatnonzero(np.diff(bucket_offsets)).tolist():
        scan_pos = bucket_offsets[byte]
        # A run of identical bytes adds suffixes to the head of the bucket being scanned.
        while scan_pos < bucket_heads[byte]:
            suffixes, scan_pos = (
                suffix_array[scan_pos : bucket_heads[byte]],
                bucket_heads[byte],
            )
            induce_from(suffixes)
        induce_from(suffix_array[scan_pos : bucket_offsets[byte + 1]])
    return suffix_array[suffix_array < len(data) - 1]


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, capped at ``depth`` bytes; 0 for the first."""
    words = sliding_uint64(np.append(data, np.zeros(depth, np.uint8))).copy()
    lcp = np.zeros(len(suffix_array), np.int64)
    lcp[1:] = np.minimum(
        len(data) - np.maximum(suffix_array[1:], suffix_array[:-1]), depth
    )
    active = np.arange(1, len(suffix_array))
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    for offset in range(0, depth, 8):
        diff_bits = words[offset:][current] ^ words[offset:][previous]
        differs = diff_bits != 0
        mismatched = active[differs]
        diff_bits = diff_bits[differs]
        equal_bytes = (
            np.bitwise_count(~diff_bits & (diff_bits - 1)).astype(np.int64) // 8
        )
        lcp[mismatched] = np.minimum(lcp[mismatched], offset + equal_bytes)
        active = active[~differs]
        current = current[~differs]
        previous = previous[~differs]
    return lcp
