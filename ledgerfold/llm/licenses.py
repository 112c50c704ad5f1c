"""Finding licence notices through a positional index of their rarest words, with built-in functions only.

One pass counts in how many documents each licence word occurs. Every template is then indexed under the word of its
key phrases that has the highest inverse document frequency (IDF). A match must hold that word, so looking up only
those words loses none. Each hit fixes where the template would start; its postings are intersected with the words
at the same relative positions, and its key phrases are verified. The index is as small as the templates and is part
of the plan, so no text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from ledgerfold.llm.expressions import (
    ascii_lower,
    bind,
    index_range,
    find_matches,
    null_to_empty,
)
from ledgerfold.llm.license_templates import TEMPLATES, LicenseTemplate

# Digits, letters and everything beyond ASCII. Java matches a list of single characters far faster than their ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_INDEX_TYPE = """array<struct<
    probe: string, probe_offset: int, template: int, label: string,
    postings: array<struct<word: string, offset: int, weight: double>>,
    key_phrases: array<struct<words: array<string>, offset: int, slack: int>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
    slack: int = 2,
) -> DataFrame:
    """Add the struct ``licenses``, or replace a column of that name. It holds ``n_words`` and the ``notices`` found.

    A notice has the number of its ``template``, its ``label``, its ``start`` in words from 0, and a ``score``: the
    share of the template's IDF weight that stands within ``slack`` words of its place. Every place is reported.
    A null text is empty. Every row is kept, and repeated rows count in the IDF as often as they occur.
    """
    words = find_matches(ascii_lower(null_to_empty("text")), WORD_PATTERN)
    idf = _compute_idf(
        docs,
        words,
        sorted({word for each in templates for word in _tokenize(each.wording)}),
    )
    entries = [
        _build_index_entry(number, template, idf, slack)
        for number, template in enumerate(templates)
    ]
    index = from_json(lit(json.dumps(entries)), _INDEX_TYPE)
    probes = sorted({entry["probe"] for entry in entries})

    def scan(words: Column) -> Column:
        def notices_at(position: Column) -> Column:
            hits = F.filter(index, lambda entry: entry["probe"] == words[position])
            verified = F.filter(
                hits,
                lambda entry: _has_key_phrases(
                    words, position - entry["probe_offset"], entry
                ),
            )
            return transform(
                verified,
                lambda entry: _score_notice(
                    words, position - entry["probe_offset"], entry, slack
                ),
            )

        probed = F.filter(
            index_range(size(words)), lambda position: words[position].isin(probes)
        )
        notices = F.filter(
            flatten(transform(probed, notices_at)),
            lambda notice: notice["score"] >= min_score,
        )
        return struct(
            size(words).cast("long").alias("n_words"), notices.alias("notices")
        )

    return docs.withColumn("licenses", bind(words, scan))


def _tokenize(wording: str) -> list[str]:
    return re.findall(WORD_PATTERN, wording.encode().lower().decode())


def _compute_idf(
    docs: DataFrame, words: Column, vocabulary: list[str]
) -> dict[str, float]:
    """The smoothed IDF of each licence word over all documents. One row for each such word reaches the driver."""
    present = array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))
    counts = dict(
        docs.select(explode(present).alias("word")).groupBy("word").count().collect()
    )
    total = docs.count()
    return {
        word: 1 + math.log((1 + total) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _build_index_entry(
    number: int, template: LicenseTemplate, idf: Mapping[str, float], slack: int
) -> dict:
    words: list[str] = []
    phrases: list[range] = []
    for place, part in enumerate(map(_tokenize, re.split(r"[\[\]]", template.wording))):
        if place % 2 and part:
            phrases.append(range(len(words), len(words) + len(part)))
        words += part
    if not phrases:
        raise ValueError(
            f"The template {template.wording!r} has no key phrase in square brackets."
        )

    probe = max(
        (offset for phrase in phrases for offset in phrase),
        key=lambda offset: idf[words[offset]],
    )
    weight = sum(idf[word] for word in words)
    return {
        "probe": words[probe],
        "probe_offset": probe,
        "template": number,
        "label": template.label,
        "postings": [
            {"word": word, "offset": at, "weight": idf[word] / weight}
            for at, word in enumerate(words)
        ],
        # The phrase that holds the probe is pinned by it. Otherwise a stray probe nearby would report it twice.
        "key_phrases": [
            {
                "words": words[phrase.start : phrase.stop],
                "offset": phrase.start,
                "slack": slack * (probe not in phrase),
            }
            for phrase in phrases
        ],
    }


def _exists_near(
    place: Column, slack: Column, holds: Callable[[Column], Column]
) -> Column:
    return coalesce(exists(sequence(place - slack, place + slack), holds), lit(False))


def _has_key_phrases(words: Column, start: Column, entry: Column) -> Column:
    def is_present(phrase: Column) -> Column:
        def stands_at(place: Column) -> Column:
            wanted = phrase["words"]
            return forall(
                index_range(size(wanted)),
                lambda offset: get(words, place + offset) == wanted[offset],
            )

        return _exists_near(start + phrase["offset"], phrase["slack"], stands_at)

    return forall(entry["key_phrases"], is_present)


def _score_notice(words: Column, start: Column, entry: Column, slack: int) -> Column:
    def is_aligned(posting: Column) -> Column:
        return _exists_near(
            start + posting["offset"],
            lit(slack),
            lambda place: get(words, place) == posting["word"],
        )

    score = aggregate(
        F.filter(entry["postings"], is_aligned),
        lit(0.0),
        lambda sum_, each: sum_ + each["weight"],
    )
    return struct(
        entry["template"].alias("template"),
        entry["label"].alias("label"),
        greatest(start, lit(0)).cast("long").alias("start"),
        F.round(score, 6).alias("score"),
    )
