"""Reports that run each operator with its production settings on the full tables in a source directory."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from ledgerfold.llm import (
    bpe,
    chat,
    fingerprints,
    jaccard,
    licenses,
    mixing,
    pii,
    quality,
    repeats,
    urls,
)
from ledgerfold.llm.corpus import read_documents, read_table
from ledgerfold.llm.license_templates import NAME_TEMPLATES
from ledgerfold.llm.pii_rules import BASE_RECOGNIZERS

# Crawl policy: allow and block rules for sites and their language sections.
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Each document's number of shingles, the least id of its class of near duplicates, and its number of links."""
    return jaccard.similarity_join(read_documents(spark, source))


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses detected in each document. The base columns cover mentions of MIT, Apache and GPL by name."""
    scanned = licenses.scan_licenses(read_documents(spark, source)).select(
        "doc_id", "licenses.*"
    )
    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(NAME_TEMPLATES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _array_length(base_notices).alias("n_base"),
        array_min(base_notices["start"]).alias("first_word"),
        array_max(base_notices["start"]).alias("last_word"),
        _join_distinct_labels(base_notices["label"]).alias("base_labels"),
        _join_distinct_labels(col("notices.label")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def bpe_round_trip(spark: SparkSession, source: str, rank_file: str = "") -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    tokenized = bpe.encode_and_decode(
        read_documents(spark, source), bpe.Vocabulary.load(rank_file)
    )
    return tokenized.select("doc_id", "round_trip.*").select(
        "doc_id",
        expr("length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def temperature_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return a row for each time a document is sampled into the mixture, with its word count and read order."""
    sampled = mixing.mix_sources(read_documents(spark, source))
    n_tokens = coalesce(mixing.word_count(), lit(0)).cast("long")
    return sampled.select(
        "doc_id", "source", n_tokens.alias("n_tokens"), "epoch", "block_order"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, its content share, and whether it passes the filter."""
    model = quality.fit_line_model(
        read_table(spark, source, "documents"), read_table(spark, source, "labels")
    )
    evaluated = quality.evaluate_quality(read_documents(spark, source), model).select(
        "doc_id", "quality.*"
    )
    return evaluated.withColumn(
        "n_boilerplate_lines", _array_length(col("boilerplate_lines"))
    ).drop("boilerplate_lines")


def repeated_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return substring deduplication statistics for each document, with a digest of the remaining text."""
    return repeats.remove_duplicate_substrings(read_documents(spark, source)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_length(col("removed")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the rule that matched."""
    evaluated = urls.filter_urls(read_table(spark, source, "pages"), URL_RULES)
    return evaluated.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those found by the four base recognizers."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        triples = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(triples, ",")

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return pii.find_pii(read_documents(spark, source)).select(
        "doc_id",
        *(
            _array_length(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("pii")).alias("spans"),
    )


def chat_examples(spark: SparkSession, source: str) -> DataFrame:
    """Return one training example per assistant turn in the conversations."""
    return chat.build_prefix_examples(read_table(spark, source, "conversations"))


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return the fingerprint anchors of each document."""
    return fingerprints.with_fingerprints(read_documents(spark, source)).select(
        "doc_id", "anchors"
    )


REPORTS = (
    near_duplicate_classes,
    license_scan,
    bpe_round_trip,
    temperature_mix,
    quality_verdicts,
    repeated_spans,
    url_verdicts,
    personal_data,
    chat_examples,
    document_fingerprints,
)


def _array_length(values: Column) -> Column:
    return size(values).cast("long")


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


# DuckDB reference queries for cross-checking the two reports that do not depend on a model or vocabulary.
NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
), counted AS (
    SELECT doc_id, count(*) FILTER (other != doc_id) AS n_links FROM sizes LEFT JOIN links USING (doc_id) GROUP BY ALL
)
SELECT doc_id, n_shingles, min(origin) AS component_id, n_links
FROM reached JOIN sizes USING (doc_id) JOIN counted USING (doc_id) GROUP BY ALL
"""

REPEATED_SPANS_SQL = """
WITH blocks AS (
    SELECT doc_id, start, substr(digits, 2 * start + 1, 1000) AS digits
    FROM (SELECT doc_id, hex(text) AS digits, unnest(range(0, strlen(text), 400)) AS start FROM documents)
), bytes AS (
    SELECT doc_id, start + step AS place, substr(digits, 2 * step + 1, 200) AS ahead
    FROM (SELECT *, unnest(range(least(strlen(digits) // 2, 400))) AS step FROM blocks)
), judged AS (
    SELECT doc_id, place, left(ahead, 2) AS byte,
           strlen(ahead) = 200 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS again
    FROM bytes
), covered AS (
    SELECT doc_id, place, byte, bool_or(again) OVER (in_order ROWS 99 PRECEDING) AS gone,
           bool_or(again) OVER (in_order ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS after_gone
    FROM judged WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (gone AND after_gone IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
