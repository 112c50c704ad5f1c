"""Rule-based PII recognizers: regex patterns and validators that need no training."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    forall,
    isnotnull,
    least,
    length,
    lit,
    regexp_count,
    reverse,
    size,
    split,
    transform,
    when,
)

from ledgerfold.llm.expressions import find_matches


@dataclass(frozen=True)
class PiiRecognizer:
    """A regex pattern for one kind of PII and the validator that each match must pass."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return find_matches(value, "[0-9]").cast("array<int>")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    checksum = aggregate(
        transform(reverse(_extract_digits(value)), luhn_term),
        lit(0),
        lambda acc, term: acc + term,
    )
    return size(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return size(_extract_digits(value)).between(10, 15)


def _looks_random(value: Column) -> Column:
    """Check that a value has near-random character diversity for its length and alphabet, and is not name-like."""
    is_hex = value.rlike("[0-9A-Fa-f]{32}") & value.rlike("[A-Fa-f]")
    alphabet_size = when(is_hex, 16).otherwise(32)
    expected_distinct = alphabet_size * (
        1 - F.pow(1 - 1 / alphabet_size, length(value))
    )
    is_diverse = size(array_distinct(find_matches(value, "."))) >= least(
        0.6 * expected_distinct, lit(14)
    )
    n_unusual_transitions = regexp_count(
        value, lit("[0-9][A-Za-z]|[a-z][A-Z](?![a-z]{2})")
    )
    return has_digit_or_at(value) & is_diverse & (is_hex | (n_unusual_transitions >= 3))


def has_digit_or_at(value: Column) -> Column:
    """Check whether a text contains a digit or an at sign, which every recognizer in this module requires."""
    return value.rlike("[0-9@]")


# Possessive quantifiers and lookbehinds match the same text as the plain patterns, in linear time without recursion.
BASE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiRecognizer("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    PiiRecognizer("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiRecognizer("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)

_CREDENTIAL_PREFIX_PATTERN = r"""(?i:token|secret|password|api[_-]?key)["']?[\x20\t]{0,8}[=:][\x20\t]{0,8}["']?"""

# A long value, optionally quoted, assigned to a credential key such as ``token`` or ``password``.
NAMED_SECRET = PiiRecognizer(
    "secret",
    rf"(?<![\w/+-])(?=[\w/+-]{{16}})(?<={_CREDENTIAL_PREFIX_PATTERN})[\w/+-]++(?:\.[\w/+-]++)*+=*+",
    has_digit_or_at,
)

# A long, quoted, random-looking string. Values after a credential key go to NAMED_SECRET to avoid duplicate spans.
RANDOM_SECRET = PiiRecognizer(
    "secret",
    rf"""(?<=["'])(?<!{_CREDENTIAL_PREFIX_PATTERN})[A-Za-z0-9]{{32,}}+(?=["'])""",
    _looks_random,
)

SEED_RECOGNIZERS = (*BASE_RECOGNIZERS, NAMED_SECRET, RANDOM_SECRET)

# A possible identifier, to be confirmed by context: at least six characters, including a digit or an at sign.
CANDIDATE_IDENTIFIER = PiiRecognizer(
    "identifier",
    r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][._/-])(?:[A-Za-z]++[._/-]?)*+[0-9@](?:[._@/-]?[A-Za-z0-9])*+",
    lambda value: length(value) >= 6,
)
