"""Shingle sets and their parity sketches, for the work inside a task.

Each shingle is XORed into one place of a sketch. Shingles that two sets share cancel out, so the Hamming distance of
two sketches never exceeds the symmetric difference of their sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerfold.llm.arrays import GOLDEN_RATIO_64, find_runs, hash_spans, hash_windows
from ledgerfold.llm.texts import TextBuffer

# Band b holds the sets of up to 2**b shingles that are too large for the band below.
_MIN_SIZE_BAND = 6

# Blocks beyond the least that the pigeonhole principle needs let a set do without its commonest ones.
_BLOCKS_PER_DIFFERENCE = 1.75


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive, and the similarity between 1 and 100 percent."
            )

    def is_link(self, shared, left, right):
        """Whether sets of two sizes that have ``shared`` shingles in common are linked. Takes numbers or columns."""
        return 100 * shared >= self.percent * (left + right - shared)

    def max_difference(self, left, right):
        """The largest symmetric difference that linked sets of two sizes can have."""
        return (left + right) * (100 - self.percent) // (100 + self.percent)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The sorted, distinct 64-bit hashes of each text's shingles. Fewer words than ``width`` form one shingle."""
        lowered = TextBuffer.of(texts).lowered()
        starts, ends = lowered.words()
        words = hash_spans(lowered.data, starts, ends)
        windows = hash_windows(words, self.width)
        for first, end in pairwise(np.searchsorted(starts, lowered.bounds).tolist()):
            if end - first >= self.width:
                shingles = np.sort(windows[first : end - self.width + 1])
                yield shingles[find_runs(shingles)[0]]
            else:
                yield hash_windows(words[first:end], max(end - first, 1))

    def block_keys(self, shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """For each band in which a set can meet a partner: the band, how many keys a partner must share, and the keys.

        Two sets meet in the band of the larger. A block of the sketch is 64 bits, into which a shingle XORs its hash,
        and a key stands for a block's place and content. Linked sets differ in at most ``spoilt`` blocks. Empty blocks
        would match everywhere, so only as many of the first are used as it takes to have more keys than that.
        """
        size = len(shingles)
        if not size:
            return
        largest_partner = size * 100 // self.percent
        for band in range(_size_band(size), _size_band(largest_partner) + 1):
            spoilt = self.max_difference(size, min(largest_partner, 1 << band))
            sketch = np.zeros(
                int(_BLOCKS_PER_DIFFERENCE * self.max_difference(1 << band, 1 << band))
                + 1,
                np.uint64,
            )
            np.bitwise_xor.at(sketch, _bucket_indices(shingles, len(sketch)), shingles)
            blocks = np.flatnonzero(sketch)
            if len(blocks) <= spoilt:
                blocks = np.concatenate(
                    [blocks, np.flatnonzero(sketch == 0)[: spoilt + 1 - len(blocks)]]
                )
            yield band, len(blocks) - spoilt, sketch[blocks] + (
                blocks * 64 + band
            ).view(np.uint64) * GOLDEN_RATIO_64


class Tile:
    """The shingle sets that one task compares, each with a sketch in which every shingle flips one bit.

    Only sets of different ``sides`` are compared.
    """

    def __init__(
        self,
        similarity: SimilarityConfig,
        sets: Sequence[np.ndarray],
        sides: np.ndarray,
    ) -> None:
        self._similarity = similarity
        self._sets = sets
        self._sides = sides
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._sketches = np.zeros((len(sets), self._sizes.max() // 8 + 1), np.uint64)
        for sketch, shingles in zip(self._sketches, sets):
            np.bitwise_xor.at(
                sketch,
                _bucket_indices(shingles, len(sketch)),
                np.uint64(1) << (shingles & 63),
            )

    def spanning_links(self, labels: np.ndarray) -> list[tuple[int, int]]:
        """Enough pairs of ``labels`` to connect all linked sets. Sets that are already connected are not compared."""
        labels, links = labels.copy(), []
        for index in range(len(labels)):
            for other in self._close_to(
                index, np.flatnonzero(labels[:index] != labels[index])
            ):
                if labels[other] != labels[index] and self._is_link(index, other):
                    links.append((labels[index], labels[other]))
                    labels[labels == labels[index]] = labels[other]
        return links

    def link_counts(self, weights: np.ndarray) -> np.ndarray:
        """For each set, the summed ``weights`` of those that it is linked with."""
        distinct, numbers = np.unique(np.concatenate(self._sets), return_inverse=True)
        numbered = np.split(numbers, np.cumsum(self._sizes)[:-1])
        counts = np.zeros_like(weights)
        is_own = np.zeros(len(distinct), bool)
        for index, own in enumerate(numbered):
            if not (close := self._close_to(index, np.arange(index))):
                continue
            is_own[own] = True
            hits = is_own[np.concatenate([numbered[other] for other in close])]
            sizes = self._sizes[close]
            is_own[own] = False
            shared = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
            linked = np.array(close)[self._similarity.is_link(shared, len(own), sizes)]
            counts[index] += weights[linked].sum()
            counts[linked] += weights[index]
        return counts

    def _close_to(self, index: int, others: np.ndarray) -> list[int]:
        """Those of the ``others`` that their Hamming distance from a set does not rule out."""
        others = others[self._sides[others] != self._sides[index]]
        distances = np.bitwise_count(
            self._sketches[others] ^ self._sketches[index]
        ).sum(axis=1)
        return others[
            distances
            <= self._similarity.max_difference(self._sizes[index], self._sizes[others])
        ].tolist()

    def _is_link(self, index: int, other: int) -> bool:
        left, right = self._sets[index], self._sets[other]
        return self._similarity.is_link(
            len(np.intersect1d(left, right, assume_unique=True)), len(left), len(right)
        )


def _size_band(size: int) -> int:
    return max((size - 1).bit_length(), _MIN_SIZE_BAND)


def _bucket_indices(shingles: np.ndarray, count: int) -> np.ndarray:
    return ((shingles >> 32) * count >> 32).view(np.int64)
