"""Document fingerprints made of closed syncmers, with built-in functions only.

A k-mer is a run of ``k`` tokens. It is a closed syncmer if the least of its inner runs of ``s`` tokens, by hash, is
its first or its last. That depends on the k-mer alone, so a passage yields the same anchors whatever surrounds it,
and any ``k - s`` consecutive k-mers hold one. Tokens are words; in scripts without spaces they are characters.

A short text has too few tokens for an anchor to outlast an edit, so the syncmers of its characters are anchors too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ledgerfold.llm.expressions import bind, index_range, find_matches, null_to_empty

KMER_TOKENS = 8
SMER_TOKENS = 2
HASH_BITS = 40

# A text is short if it has fewer tokens than this many k-mers laid end to end.
SHORT_KMERS = 4
KMER_CHARACTERS = 5
SMER_CHARACTERS = 2

# Up to 24 characters of a word, or one character of Thai, Lao, Chinese or Japanese.
TOKEN_PATTERN = r"[\x21-\x{0DFF}\x{0F00}-\x{2E7F}\x{A000}-\x{10FFFF}]{1,24}|\S"


def with_fingerprints(
    docs: DataFrame, k: int = KMER_TOKENS, s: int = SMER_TOKENS
) -> DataFrame:
    """Add the :func:`fingerprint` of each ``text`` as ``anchors``, or replace a column of that name.

    Every row is kept, repeated ones too, and nothing is shuffled.
    """
    return docs.withColumn("anchors", compute_fingerprint(col("text"), k, s))


def compute_fingerprint(
    text: Column, k: int = KMER_TOKENS, s: int = SMER_TOKENS
) -> Column:
    """The anchors of a whole text in order, each with the ``hash`` of its k-mer and its ``position`` in tokens.

    An edge that ties for the least counts. A text too short to hold a syncmer has one anchor for all its tokens, and
    a null or blank text has none. The anchors of a short text's characters come first. Their positions are negative,
    counted in characters from the end.
    """
    if not 0 < s < k:
        raise ValueError(
            "The inner length must be positive and less than the k-mer length."
        )

    def anchors(tokens: Column) -> Column:
        def of_tokens(hashes: Column) -> Column:
            def or_whole(found: Column) -> Column:
                return when(
                    size(found) == 0, array(_make_anchor(xxhash64(hashes), lit(0)))
                ).otherwise(found)

            return bind(_select_syncmers(hashes, k, s), or_whole)

        none = array()
        of_characters = when(
            size(tokens) < SHORT_KMERS * k, _compute_character_anchors(tokens)
        ).otherwise(none)
        return when(
            size(tokens) > 0,
            concat(of_characters, bind(_hash_units(tokens), of_tokens)),
        ).otherwise(none)

    return bind(find_matches(null_to_empty(text), TOKEN_PATTERN), anchors)


def dice_similarity(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1. Two empty ones are equal.

    This is the Dice coefficient over the anchors and over the steps from one anchor to the next. A step matches only
    if both anchors do and lie equally far apart, so a passage counts fully wherever it has moved as a whole. The
    anchors of characters count only if both texts have them.
    """

    def comparable(sides: Column) -> Column:
        is_short = [get(sides[side], 0)["position"] < 0 for side in (0, 1)]
        return when(
            is_short[0] != is_short[1], transform(sides, _filter_token_anchors)
        ).otherwise(sides)

    def dice(sides: Column) -> Column:
        shared = size(array_intersect(sides[0], sides[1]))
        return coalesce(
            try_divide(2 * shared, size(sides[0]) + size(sides[1])), lit(1.0)
        )

    return bind(
        transform(bind(array(left, right), comparable), _similarity_features), dice
    )


def find_shared_passages(left: Column, right: Column, k: int = KMER_TOKENS) -> Column:
    """Where two fingerprinted texts agree: each passage's ``left_start``, ``right_start`` and ``length`` in tokens.

    Equal anchors are chained while they touch and keep one offset between the texts. An anchor that a text repeats is
    matched once. A passage may reach up to ``k - s`` tokens beyond its outermost anchors.
    """

    def tagged(anchors: Column, side: int) -> Column:
        anchors = _filter_token_anchors(anchors)
        return transform(
            anchors,
            lambda each: _named_struct(
                hash=each["hash"], side=lit(side), at=each["position"]
            ),
        )

    def paired(both: Column) -> Column:
        def is_pair(index: Column) -> Column:
            return (both[index]["hash"] == both[index + 1]["hash"]) & (
                both[index]["side"] < both[index + 1]["side"]
            )

        def hit(index: Column) -> Column:
            return _named_struct(
                offset=both[index + 1]["at"] - both[index]["at"], at=both[index]["at"]
            )

        return sort_array(
            transform(F.filter(index_range(size(both) - 1), is_pair), hit)
        )

    def chained(hits: Column) -> Column:
        def is_apart(hit: Column, other: Column) -> Column:
            return (
                isnull(other)
                | (hit["offset"] != other["offset"])
                | (F.abs(hit["at"] - other["at"]) > k)
            )

        def passage(first: Column, last: Column) -> Column:
            start = first["at"]
            return _named_struct(
                left_start=start,
                right_start=start + first["offset"],
                length=last["at"] + k - start,
            )

        firsts = F.filter(hits, lambda hit, index: is_apart(hit, get(hits, index - 1)))
        lasts = F.filter(hits, lambda hit, index: is_apart(hit, get(hits, index + 1)))
        return sort_array(zip_with(firsts, lasts, passage))

    return bind(
        bind(sort_array(concat(tagged(left, 0), tagged(right, 1))), paired), chained
    )


def format_fingerprint(anchors: Column) -> Column:
    """A fingerprint written out as ``hash:position`` pairs, the hash in hexadecimal, separated by spaces."""
    return array_join(
        transform(
            anchors, lambda each: concat_ws(":", F.hex(each["hash"]), each["position"])
        ),
        " ",
    )


def _hash_units(units: Column) -> Column:
    return transform(units, lambda unit: xxhash64(unit))


def _select_syncmers(
    hashes: Column, k: int, s: int, first_position: Column | int = 0
) -> Column:
    def run_hash(start: Column, length: int) -> Column:
        return xxhash64(
            hashes[start], *(hashes[start + offset] for offset in range(1, length))
        )

    def syncmers(inner: Column) -> Column:
        def is_closed(start: Column) -> Column:
            edge = least(inner[start], inner[start + (k - s)])
            closed = lit(True)
            for offset in range(1, k - s):
                closed &= edge <= inner[start + offset]
            return closed

        starts = F.filter(index_range(size(hashes) - (k - 1)), is_closed)
        return transform(
            starts,
            lambda start: _make_anchor(run_hash(start, k), start + first_position),
        )

    return bind(
        transform(
            index_range(size(hashes) - (s - 1)), lambda start: run_hash(start, s)
        ),
        syncmers,
    )


def _compute_character_anchors(tokens: Column) -> Column:
    """Spaces at both ends give the outermost characters as many k-mers as any other, and a single word some at all."""
    margin = lit(" " * (KMER_CHARACTERS - 1))
    characters = find_matches(concat(margin, array_join(tokens, " "), margin), "(?s).")
    return bind(
        _hash_units(characters),
        lambda each: _select_syncmers(
            each, KMER_CHARACTERS, SMER_CHARACTERS, -size(each)
        ),
    )


def _filter_token_anchors(anchors: Column) -> Column:
    return F.filter(anchors, lambda each: each["position"] >= 0)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _make_anchor(kmer_hash: Column, position: Column) -> Column:
    return _named_struct(
        hash=shiftrightunsigned(kmer_hash, 64 - HASH_BITS), position=position
    )


def _similarity_features(anchors: Column) -> Column:
    def step(index: Column) -> Column:
        here = anchors[index]
        following = anchors[index + 1]
        return xxhash64(
            here["hash"], following["hash"], following["position"] - here["position"]
        )

    return array_union(anchors["hash"], transform(index_range(size(anchors) - 1), step))
