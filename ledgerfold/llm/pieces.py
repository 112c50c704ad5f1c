"""Pre-tokenization for byte-pair encoding (BPE): split texts, within a task, into pieces merged independently."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from ledgerfold.llm.arrays import lengths_to_offsets, to_binary_array

# The pattern the default vocabulary was trained with: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, in hexadecimal. They are treated as unassigned, as in tiktoken, so that
# token ids do not depend on the Unicode version supported by the installed ``regex`` package.
_NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NONCHARACTER = 0xFFFF

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _NUMBER, _SPACE = range(4)


def split(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return each text's ``pattern`` matches as bytes. Nulls are treated as empty; invalid UTF-8 becomes U+FFFD."""
    decoded = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    if pattern == SPLIT_PATTERN:
        return _split_by_char_class(decoded)
    return pa.array(
        [_find_matches(pattern, text) for text in decoded], pa.list_(pa.binary())
    )


def _find_matches(pattern: str, text: str) -> list[str]:
    return [
        text[match.start() : match.end()]
        for match in regex.finditer(
            pattern, text.translate(_code_point_substitutions())
        )
    ]


def _split_by_char_class(texts: list[str]) -> pa.ListArray:
    """Split by the default pattern. Its matches cover the whole text, so slicing needs no per-match objects."""
    joined = "".join(texts)
    text_offsets = lengths_to_offsets(list(map(len, texts)))
    piece_offsets = np.flatnonzero(
        _piece_start_mask(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
        )
    )
    data = np.frombuffer(joined.encode(), np.uint8)
    byte_offsets = np.flatnonzero(np.append(data >> 6 != 0b10, True))
    return pa.ListArray.from_arrays(
        np.searchsorted(piece_offsets, text_offsets).astype(np.int32),
        to_binary_array(data, byte_offsets[piece_offsets]),
    )


def _piece_start_mask(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a piece in concatenated texts. The end offset counts as a start."""
    char_classes = _char_class_table().take(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run followed by more text. A plain space joins the next piece.
    last_spaces = np.flatnonzero(
        (char_classes == _SPACE) & is_piece_start[1:] & ~is_text_start[1:]
    )
    is_piece_start[last_spaces], is_piece_start[last_spaces + 1] = True, code_points[
        last_spaces
    ] != ord(" ")

    # A piece that starts with an apostrophe and a contraction suffix ends right after that suffix.
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_piece_start


@cache
def _char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    char_classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    characters = (
        np.arange(len(char_classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for run in regex.finditer(pattern, characters):
            char_classes[run.start() : run.end()] = char_class
    char_classes[list(_code_point_substitutions())] = char_classes[_NONCHARACTER]
    return char_classes


@cache
def _code_point_substitutions() -> dict[int, int]:
    """Map each code point added after Unicode 16 to the noncharacter that replaces it during matching."""
    ranges = (
        [int(digits, 16) for digits in hex_range.split("-")]
        for hex_range in _NEWER_UNICODE_CODE_POINTS.split()
    )
    return {
        code_point: _NONCHARACTER
        for bounds in ranges
        for code_point in range(bounds[0], bounds[-1] + 1)
    }
