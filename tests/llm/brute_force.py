"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, groupby, product

_WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(_WORD, ascii_lower(text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def similarity_join(
    texts: list, width: int = 5, threshold_pct: int = 75
) -> list[tuple[int, int, int, int]]:
    shingle_sets, cluster_ids, degrees = (
        [shingles(text, width) for text in texts],
        list(range(len(texts))),
        Counter(),
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            degrees.update((i, j))
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (i, len(shingle_sets[i]), cluster_ids[i], degrees[i]) for i in range(len(texts))
    ]


def remove_repeated_spans(
    texts: list, min_length: int = 100
) -> list[tuple[list[tuple[int, int]], bytes]]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if data[i : i + min_length] in seen:
                duplicate_mask[i : i + min_length] = b"\1" * min_length
            seen.add(data[i : i + min_length])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(_WORD, text)
    lines = [line for line in text.split("\n") if re.search(_WORD, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    is_low_quality = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        is_low_quality,
    )


def find_license_names(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    candidates = product(range(len(words)), phrases.items())
    return len(words), [
        (i, label)
        for i, (label, phrase) in candidates
        if words[i : i + len(phrase)] == phrase
    ]


def formatted_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def group_conversations(turns: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    sorted_turns = sorted(
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in turns
        if conv_id is not None
    )
    return {
        conv_id: [row[3:] for row in rows]
        for conv_id, rows in groupby(sorted_turns, lambda row: row[0])
    }
