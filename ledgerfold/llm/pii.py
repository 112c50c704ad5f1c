"""Finding and masking personal data by bootstrapped contextual extraction, with built-in functions only.

Values in a known, validated format are the seeds. The words around every seed, and around every other token that could
be an identifier, form lexical patterns, and patterns and values form a graph over the whole corpus. A pattern is
trusted if most of its distinct values are known to be of one kind. Trusted patterns vouch for their other values,
which in the next pass vouch for further patterns. A discovered value is then marked wherever it occurs.

The texts are searched once. The graph holds only hashes, and a value counts once however often it is copied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    exists,
    explode,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    product,
    regexp_substr,
    right,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from ledgerfold.llm.corpus import unique_column_name
from ledgerfold.llm.expressions import bind, find_matches, null_to_empty
from ledgerfold.llm.pii_rules import (
    CANDIDATE_IDENTIFIER,
    SEED_RECOGNIZERS,
    PiiRecognizer,
    has_digit_or_at,
)
from ledgerfold.workspace import materialize

_ALL_RECOGNIZERS = (*SEED_RECOGNIZERS, CANDIDATE_IDENTIFIER)
_CONTEXT_CHARS = 48

# A word of a context, and the signs and spaces between words.
_WORD, _GAP = r"\p{L}++", r"[^\p{L}\n]*+"


@dataclass(frozen=True)
class BootstrapConfig:
    """How far bootstrapping goes.

    A pattern's confidence is that of its values of one kind, summed, over its number of values plus ``prior``, which
    keeps a few lucky hits from being trusted. A discovered value is worth at most ``decay`` of a seed.
    """

    passes: int = 3
    min_confidence: float = 0.7
    prior: float = 2.0
    decay: float = 0.9


def find_pii(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``pii``, the spans of each ``text`` as ``kind``, ``start`` and ``end``, or replace a column of that name.

    Offsets are code points from 0, with exclusive ends. Spans are ordered by start, then email, ip, card, phone and
    secret; these may overlap each other. Discovered ones are of the kind ``identifier`` and overlap nothing. A null or
    empty text has no spans. Every row keeps the spans of its own text, even if its ``doc_id`` is null or repeated.
    """
    joined, spans = _with_spans(docs, bootstrap)
    public = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return joined.withColumn("pii", coalesce(public, array())).drop(spans)


def mask_pii(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span of :func:`find_pii` in ``text`` by its kind, as in ``[EMAIL]``; all else stays as it is.

    Spans that overlap become one mark, of the first one's kind. Only the texts that could hold a span, those with a
    digit or an at sign, are shuffled to meet their spans.
    """

    def up_to_mark(span: Column) -> Column:
        between = substr("text", span["covered"] + 1, span["start"] - span["covered"])
        mark = concat(lit("["), upper(span["kind"]), lit("]"))
        return when(span["start"] >= span["covered"], concat(between, mark))

    could_hold_spans = has_digit_or_at(null_to_empty("text"))
    joined, spans = _with_spans(docs.filter(could_hold_spans), bootstrap)
    rest = substr("text", array_max(col(spans)["end"]) + 1)
    masked = when(isnotnull(spans), concat_ws("", transform(spans, up_to_mark), rest))
    return (
        joined.withColumn("text", coalesce(masked, "text"))
        .drop(spans)
        .union(docs.filter(~could_hold_spans))
    )


def _with_spans(docs: DataFrame, bootstrap: BootstrapConfig) -> tuple[DataFrame, str]:
    """The rows with a new column of spans, null if there are none, and its name.

    A span also says how far the text is ``covered`` by the spans before it.
    """
    row = struct("doc_id", xxhash64("text").alias("text_hash"))
    mentions = materialize(_extract_mentions(docs.select(row.alias("row"), "text")))
    discovered = mentions.filter("NOT is_seed").join(
        _bootstrap_values(mentions, bootstrap), "value", "left_semi"
    )
    earlier = (
        Window.partitionBy("row")
        .orderBy("start", "format")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = mentions.filter("is_seed").unionByName(discovered)
    covered = marked.withColumn("covered", coalesce(F.max("end").over(earlier), lit(0)))
    span = struct("start", "format", "end", "kind", "covered")
    listed = covered.groupBy("row").agg(sort_array(collect_list(span)))

    key = unique_column_name(docs, "row")
    spans = unique_column_name(docs, "spans")
    return (
        docs.withColumn(key, row)
        .join(materialize(listed.toDF(key, spans)), key, "left")
        .drop(key),
        spans,
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Every seed, and every candidate clear of all seeds, with its place and the hashes of its value and patterns."""
    found = concat(
        *(
            _find_matches_with_context(number, each)
            for number, each in enumerate(_ALL_RECOGNIZERS)
        )
    )
    matched = (
        docs.filter(has_digit_or_at(col("text")))
        .select("row", inline(found))
        .repartition("row")
        .distinct()
    )
    end = (
        F.sum(col("gap") + col("length"))
        .over(Window.partitionBy("row", "format").orderBy("index"))
        .cast("int")
    )
    valid = (
        matched.withColumn("end", end)
        .filter("is_valid")
        .withColumn("start", col("end") - col("length"))
    )

    is_seed = col("kind") != CANDIDATE_IDENTIFIER.kind
    last_seed_end = F.max(when(is_seed, col("end"))).over(
        Window.partitionBy("row").orderBy("start")
    )
    next_seed = F.min(when(is_seed, col("start"))).over(
        Window.partitionBy("row").orderBy(desc("start"))
    )
    overlaps = coalesce(
        (last_seed_end > col("start")) | (next_seed < col("end")), lit(False)
    )
    clear = valid.withColumns({"is_seed": is_seed, "overlaps": overlaps}).filter(
        "is_seed OR NOT overlaps"
    )
    return clear.select(
        "row", "start", "end", "format", "kind", "is_seed", "value", "patterns"
    )


def _find_matches_with_context(number: int, wanted: PiiRecognizer) -> Column:
    """Each match of a format, valid or not, with its length and the ``gap`` since the match before."""

    def described(values: Column) -> Column:
        def between(gaps: Column) -> Column:
            def mention(value: Column, index: Column) -> Column:
                return struct(
                    lit(number).alias("format"),
                    lit(wanted.kind).alias("kind"),
                    index.alias("index"),
                    length(gaps[index]).alias("gap"),
                    length(value).alias("length"),
                    wanted.is_valid(value).alias("is_valid"),
                    xxhash64(value).alias("value"),
                    _extract_context_patterns(gaps[index], gaps[index + 1]).alias(
                        "patterns"
                    ),
                )

            return transform(values, mention)

        worth_placing = exists(values, lambda value: wanted.is_valid(value))
        return when(
            worth_placing, bind(split("text", wanted.pattern), between)
        ).otherwise(array())

    return bind(find_matches(col("text"), wanted.pattern), described)


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """The word before, the two words before, and the words on both sides, each with its signs and within the line."""
    before, after = right(before, lit(_CONTEXT_CHARS)), left(after, lit(_CONTEXT_CHARS))
    one, two = (
        regexp_substr(before, lit(rf"(?:{_WORD}{_GAP}){{{count}}}\z"))
        for count in (1, 2)
    )
    around = concat(one, lit("\n"), regexp_substr(after, lit(rf"\A{_GAP}{_WORD}")))
    return transform(
        array_compact(array(one, two, around)), lambda pattern: xxhash64(lower(pattern))
    )


def _bootstrap_values(mentions: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """The seeds and the values discovered from them, each with one ``kind`` and its ``confidence``."""
    graph = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    seeds = known = materialize(
        _select_most_likely_kind(
            mentions.filter("is_seed").withColumn("confidence", lit(1.0))
        )
    )
    n_trusted = 0
    for _ in range(bootstrap.passes):
        trusted = materialize(_select_confident_patterns(graph, known, bootstrap))
        n_before, n_trusted = n_trusted, trusted.count()
        if n_trusted == n_before:
            break
        confidence = bootstrap.decay * (1 - product(1 - col("confidence")))
        vouched = (
            graph.join(trusted, "pattern")
            .groupBy("value", "kind")
            .agg(confidence.alias("confidence"))
        )
        known = materialize(_select_most_likely_kind(seeds.unionByName(vouched)))
    return known


def _select_confident_patterns(
    graph: DataFrame, known: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    by_kind = graph.join(known, "value", "left").groupBy("pattern", "kind")
    support = by_kind.agg(
        F.sum("confidence").alias("support"), F.count("*").alias("n_values")
    )
    n_values = F.sum("n_values").over(Window.partitionBy("pattern"))
    confidence = F.round(col("support") / (n_values + bootstrap.prior), 9)
    scored = support.select("pattern", "kind", confidence.alias("confidence"))
    return scored.filter(col("confidence") >= bootstrap.min_confidence)


def _select_most_likely_kind(claims: DataFrame) -> DataFrame:
    return (
        claims.groupBy("value")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select("value", "best.*")
    )
