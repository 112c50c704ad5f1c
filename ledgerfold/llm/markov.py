"""Smoothed, character-level, variable-order Markov models for URLs."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from ledgerfold.llm.texts import TextBuffer

# Each character is predicted from up to three preceding ones. With 39 symbols, a model has at most 2.3 million n-grams.
ORDER = 4

# Letters are case-insensitive and all digits share a symbol. Two extra symbols mark URL boundaries and all other bytes.
_CHARACTER_CLASSES = (
    *(letter + letter.upper() for letter in string.ascii_lowercase),
    string.digits,
    *"./-_?=&#:%",
)
_EDGE, _OTHER = 0, 1
ALPHABET_SIZE = len(_CHARACTER_CLASSES) + 2

_CHAR_TO_SYMBOL = {
    character: symbol
    for symbol, members in enumerate(_CHARACTER_CLASSES, 2)
    for character in members
}
_BYTE_TO_SYMBOL = np.array(
    [_CHAR_TO_SYMBOL.get(chr(byte), _OTHER) for byte in range(256)]
)


def extract_ngrams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the n-gram ending at each byte and end-of-URL marker, and each URL's offsets into those ids."""
    texts = TextBuffer.of(urls)
    symbols = _BYTE_TO_SYMBOL[texts.data]
    symbols[texts.bounds[1:] - 1] = _EDGE
    offsets = np.arange(len(symbols)) - np.repeat(
        texts.bounds[:-1], np.diff(texts.bounds)
    )
    ngram_ids = sum(
        np.where(offsets >= lag, np.roll(symbols, lag), _EDGE) * ALPHABET_SIZE**lag
        for lag in range(ORDER)
    )
    return ngram_ids, texts.bounds


def compute_log_probabilities(
    ngram_ids: np.ndarray, counts: np.ndarray, min_context: int
) -> np.ndarray:
    """Return the conditional log probability of every possible n-gram, given the observed counts of ``ngram_ids``.

    Each order is interpolated with the next lower one using Witten-Bell smoothing. A context seen fewer than
    ``min_context`` times backs off to its shorter context, so the effective order varies by context.
    """
    ngram_counts = np.bincount(ngram_ids, counts, ALPHABET_SIZE**ORDER).reshape(
        (ALPHABET_SIZE,) * ORDER
    )
    probs = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
    for order in range(1, ORDER + 1):
        transition_counts = ngram_counts.sum(axis=tuple(range(ORDER - order)))
        total = transition_counts.sum(-1, keepdims=True)
        n_distinct = np.count_nonzero(transition_counts, -1, keepdims=True)
        interpolated = (transition_counts + n_distinct * probs) / np.maximum(
            total + n_distinct, 1
        )
        probs = np.where(total >= max(min_context, 1), interpolated, probs)
    return np.log(probs).ravel()
