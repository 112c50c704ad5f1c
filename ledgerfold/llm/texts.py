"""Task-local text processing on size-bounded slices, each represented as a contiguous UTF-8 byte array."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgerfold.llm.arrays import from_binary_array, find_runs

# Intermediate arrays are many times larger than the input text. Small slices keep them in the CPU cache.
SLICE_BYTES = 1 << 18

LINE_FEED = ord("\n")


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated texts, each terminated by a line feed. Text ``i`` starts at ``bounds[i]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow array, treating nulls as empty strings."""
        data, offsets = from_binary_array(texts)
        return cls(
            np.insert(data, offsets[1:], LINE_FEED), offsets + np.arange(len(offsets))
        )

    def within(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive ASCII range."""
        return (self.data >= ord(first)) & (self.data <= ord(last))

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes matching any of the given ASCII characters."""
        mask = np.zeros(len(self.data), bool)
        for character in characters:
            mask |= self.data == ord(character)
        return mask

    def lowered(self) -> TextBuffer:
        """Return a new buffer with ASCII letters lowercased."""
        return TextBuffer(
            self.data | (self.within("A", "Z").view(np.uint8) << 5), self.bounds
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return ~(self.among(" ") | self.within("\t", "\r"))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of every word."""
        edges = np.flatnonzero(np.diff(self.in_word(), prepend=False))
        return edges[::2].copy(), edges[1::2].copy()


def bounded_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``slice_size`` bytes (for texts) or elements (for lists), without splitting any value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy()
    for start, count in zip(*find_runs(np.cumsum(sizes, dtype=np.int64) // slice_size)):
        yield slice(start, start + count)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a text or list column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in bounded_slices(values, slice_size):
                yield func(values[chunk])

    return arrow_udf(apply, return_type)
