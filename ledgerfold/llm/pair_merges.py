"""Merging the bytes of pieces into tokens, for the work inside a task.

Each piece has a segment tree over its byte positions, which holds the leftmost pair of the lowest rank. A merge sets
three leaves: those of the absorbed part, of the merged part and of its live left neighbour. The trees of all short
pieces lie in one array and take their merges in step. A long piece would keep the rest waiting, and is merged alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerfold.llm.arrays import lengths_to_offsets, from_binary_array

LONG_PIECE_BYTES = 256

# A tree node is a rank shifted above a position, so the least node is the leftmost pair of the lowest rank.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_PAIR = 1 << 62

# The id at a byte that starts no token.
_MERGED_SENTINEL = -1

# This many pieces take their merges in step, so that their trees stay in the processor's cache.
_PIECES_PER_FOREST = 8192


class BpeMerger:
    """A vocabulary's ranks, with the rank that any two adjacent tokens merge into."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._token_ids = np.array(list(ranks.values()))
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = {
            ranks[token[:cut]] << _POSITION_BITS | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._pairs = pd.Index(list(pairs), np.int64)
        self._pair_ranks = np.array([*pairs.values(), 0])

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """The token ids of each piece. A piece that is itself a token is not taken apart."""
        data, bounds = from_binary_array(pieces)
        sizes = np.diff(bounds)
        ids = np.full(len(data), _MERGED_SENTINEL, np.int32)
        token = (
            pc.index_in(pieces.cast(pa.large_binary()), self._tokens)
            .fill_null(-1)
            .to_numpy()
        )
        is_token = token >= 0
        is_long = sizes > LONG_PIECE_BYTES
        ids[bounds[:-1][is_token]] = self._token_ids[token[is_token]]

        for piece in np.flatnonzero(is_long & ~is_token):
            merged = merge_piece(
                data[bounds[piece] : bounds[piece + 1]].tobytes(), self._ranks
            )
            ids[bounds[piece] : bounds[piece] + len(merged)] = merged

        is_short = ~is_token & ~is_long & (sizes > 0)
        places = np.flatnonzero(np.repeat(is_short, sizes))
        short_bounds = lengths_to_offsets(sizes[is_short])
        for first in range(0, len(short_bounds) - 1, _PIECES_PER_FOREST):
            cuts = short_bounds[first : first + _PIECES_PER_FOREST + 1]
            chosen = places[cuts[0] : cuts[-1]]
            ids[chosen] = self._merge_in_step(data[chosen], cuts - cuts[0])

        kept = np.flatnonzero(ids != _MERGED_SENTINEL)
        return pa.ListArray.from_arrays(
            np.searchsorted(kept, bounds).astype(np.int32), ids[kept]
        )

    def _merge_in_step(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The id of the token that starts at each byte of pieces that lie end to end. No neighbour is written as -1."""
        ids = self._byte_ids[data]
        places = np.arange(len(data))
        forest = _SegmentForest(bounds)
        after, before = places + 1, places - 1
        after[bounds[1:] - 1] = before[bounds[:-1]] = -1

        def pairs_at(starts: np.ndarray) -> np.ndarray:
            found = self._pairs.get_indexer(
                ids[starts] << _POSITION_BITS | ids[after[starts]]
            )
            merges = (found >= 0) & (after[starts] >= 0)
            return np.where(
                merges, self._pair_ranks[found] << _POSITION_BITS | starts, _NO_PAIR
            )

        forest.update(places, pairs_at(places))
        while len(best := forest.lowest_pairs()):
            starts = best & _POSITION_MASK
            absorbed = after[starts]
            ids[starts], ids[absorbed] = best >> _POSITION_BITS, _MERGED_SENTINEL
            after[starts] = following = after[absorbed]
            before[following[following >= 0]] = starts[following >= 0]
            changed = np.concatenate([starts, before[starts][before[starts] >= 0]])
            forest.update(absorbed, _NO_PAIR)
            forest.update(changed, pairs_at(changed))
        return ids


class _SegmentForest:
    """A segment tree for each piece. One of n bytes has its root at node 1, and its leaves from node n on."""

    def __init__(self, bounds: np.ndarray) -> None:
        starts, sizes = bounds[:-1], np.diff(bounds)
        self._nodes = np.full(2 * bounds[-1], _NO_PAIR)
        self._roots = 2 * starts + 1
        self._tree_of = np.repeat(2 * starts, sizes)
        self._leaf_of = np.arange(bounds[-1]) + np.repeat(sizes - starts, sizes)

    def lowest_pairs(self) -> np.ndarray:
        """The root of each tree that still has a pair to merge."""
        roots = self._nodes[self._roots]
        return roots[roots != _NO_PAIR]

    def update(self, places: np.ndarray, values: np.ndarray | int) -> None:
        """Set the leaves of some bytes, and mend their ancestors as far up as their minimum changes."""
        nodes = self._nodes
        tree = self._tree_of[places]
        node = self._leaf_of[places]
        while len(node):
            at = tree + node
            goes_on = np.flatnonzero((nodes[at] != values) & (node > 1))
            nodes[at] = values
            at = at[goes_on]
            tree = tree[goes_on]
            node = node[goes_on] >> 1
            values = np.minimum(nodes[at], nodes[at ^ 1])


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece. A part is named by its first byte, and its leaf holds its pair with the next part."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    after = list(range(1, size + 1))
    before = list(range(-1, size))

    def pair_at(start: int) -> int:
        middle = after[start]
        rank = ranks.get(piece[start : after[middle]]) if middle < size else None
        return _NO_PAIR if rank is None else rank << _POSITION_BITS | start

    tree = [_NO_PAIR] * size + [pair_at(start) for start in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while size and tree[1] != _NO_PAIR:
        start = tree[1] & _POSITION_MASK
        absorbed = after[start]
        after[start] = after[absorbed]
        before[after[start]] = start
        _update_leaf(tree, size + absorbed, _NO_PAIR)
        _update_leaf(tree, size + start, pair_at(start))
        if start:
            _update_leaf(tree, size + before[start], pair_at(before[start]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : after[start]]])
        start = after[start]
    return ids


def _update_leaf(tree: list[int], node: int, value: int) -> None:
    """Set a leaf, and mend its ancestors as far up as their minimum changes."""
    while node and tree[node] != value:
        tree[node] = value
        if tree[node ^ 1] < value:
            value = tree[node ^ 1]
        node >>= 1
