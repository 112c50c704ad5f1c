"""Counts and features of every line that has a word, for a slice of texts inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerfold.llm.arrays import mix64, find_runs, hash_spans, hash_windows
from ledgerfold.llm.texts import LINE_FEED, TextBuffer

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5

FEATURES = (
    "bias",
    "length",
    "is_short",
    "word_length",
    "symbols",
    "exclamations",
    "capitals",
    "digits",
    "repeats",
    "is_duplicate",
    "ends_sentence",
)


@dataclass(frozen=True)
class LineFeatures:
    """Each line's ``number`` in its text, its ``counts`` and its ``features``. Text i starts at ``bounds[i]``."""

    number: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> LineFeatures:
        """Lines end at line feeds, and words at ASCII white space. Lines and windows are compared by 64-bit hashes."""
        texts = TextBuffer.of(values)
        ends = np.flatnonzero(texts.data == LINE_FEED)
        word_starts, word_ends = texts.words()
        line_of_word = np.searchsorted(ends, word_starts)
        first_words, words = find_runs(line_of_word)
        lines = line_of_word[first_words]
        starts = np.append(0, ends + 1)[lines]
        text = np.searchsorted(texts.bounds, starts, "right") - 1

        def count(is_counted: np.ndarray) -> np.ndarray:
            return np.diff(
                np.searchsorted(
                    np.flatnonzero(is_counted), np.append(starts, len(is_counted))
                )
            )

        is_duplicate = np.ones(len(lines), bool)
        is_duplicate[
            np.unique(
                hash_spans(texts.data, starts, ends[lines]) + mix64(text),
                return_index=True,
            )[1]
        ] = False
        is_repeat = _in_repeated_windows(
            hash_spans(texts.data, word_starts, word_ends), np.repeat(text, words)
        )
        chars = np.add.reduceat(word_ends - word_starts, first_words) - count(
            texts.data >> 6 == 0b10
        )
        counts = {
            "n_words": words,
            "word_chars": chars,
            "n_symbols": count(texts.among(SYMBOLS)),
            "n_dup_lines": is_duplicate,
            "n_repeat_words": np.add.reduceat(is_repeat, first_words, dtype=np.int64),
        }
        features = {
            "bias": np.ones(len(lines)),
            "length": np.minimum(np.log(words) / 4, 1),
            "is_short": words < 4,
            "word_length": np.minimum(chars / words / 16, 1),
            "symbols": np.minimum(counts["n_symbols"] / words * 2, 1),
            "exclamations": np.minimum(count(texts.among("!")) / words, 1),
            "capitals": count(texts.within("A", "Z")) / np.maximum(chars, 1),
            "digits": count(texts.within("0", "9")) / np.maximum(chars, 1),
            "repeats": counts["n_repeat_words"] / words,
            "is_duplicate": is_duplicate,
            "ends_sentence": np.isin(
                texts.data[word_ends[first_words + words - 1] - 1], list(b'.?"')
            ),
        }
        number = lines - np.searchsorted(ends, texts.bounds)[text]
        matrix = np.column_stack([features[name] for name in FEATURES])
        return cls(number, counts, matrix, np.searchsorted(starts, texts.bounds))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value of each line over each text."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self.bounds])


def _in_repeated_windows(words: np.ndarray, text_of_word: np.ndarray) -> np.ndarray:
    """Which words lie in a window that their text holds twice or more."""
    windows = hash_windows(words, REPEAT_WORDS)
    starts = np.flatnonzero(
        text_of_word[: len(windows)] == text_of_word[REPEAT_WORDS - 1 :]
    )
    keys = windows[starts] + mix64(text_of_word[starts])
    order = np.argsort(keys)
    _, counts = find_runs(keys[order])
    repeated = starts[order[np.repeat(counts > 1, counts)]]
    covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WORDS):
        covered[repeated + offset] = True
    return covered
