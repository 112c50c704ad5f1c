"""Document quality filtering by line-level sequence labelling.

A conditional random field (CRF) labels each line as content or boilerplate, based on the line's features and its
neighbours' labels. A document is kept if it passes two base rules and enough of its characters are in content lines.
The model is fitted on a bounded sample of labelled documents; inference is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, posexplode, xxhash64

from ledgerfold.llm.arrays import lengths_to_offsets, from_binary_array, to_binary_array
from ledgerfold.llm.corpus import unique_column_name
from ledgerfold.llm.crf import LinearChainCRF
from ledgerfold.llm.lines import FEATURES, LineFeatures
from ledgerfold.llm.texts import sliced_udf

# Labels are document-level. To expose the model to label transitions, short runs of lines from different documents
# are concatenated into training sequences.
_RUN_LINES = 4
_CHAIN_LINES = 16

_QUALITY_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"""


@dataclass(frozen=True)
class QualityThresholds:
    """Minimum word count, maximum percentage of words in repeated 5-grams, and minimum content share."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_lines: int = 16_000,
) -> LinearChainCRF:
    """Fit the model on at most ``max_lines`` lines from at most ``max_documents`` labelled documents, sampled by hash.

    Lines in a document with ``quality`` 1 are content unless they duplicate an earlier line; all others are
    boilerplate. Null labels are ignored, and the lowest label is used when an id has several. With no labelled lines,
    the model classifies every line as content.
    """

    def extract_line_features(texts: pa.Array) -> pa.Array:
        lines = LineFeatures.of(texts)
        packed_features = to_binary_array(
            lines.features.ravel(), np.arange(len(lines.features) + 1) * len(FEATURES)
        )
        return pa.ListArray.from_arrays(lines.bounds.astype(np.int32), packed_features)

    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
    )
    sample = doc_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    line_features = posexplode(
        sliced_udf(extract_line_features, "array<binary>")("text")
    ).alias("line", "features")
    lines = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "is_good", line_features)
    )
    interleaved = lines.orderBy(
        xxhash64("doc_id", floor(col("line") / _RUN_LINES)), "line", "features"
    )
    training_lines = interleaved.limit(max_lines).toArrow()

    features = (
        from_binary_array(training_lines["features"])[0]
        .view(float)
        .reshape(-1, len(FEATURES))
    )
    is_content = training_lines["is_good"].to_numpy() & (
        features[:, FEATURES.index("is_duplicate")] == 0
    )
    sequence_indices = np.arange(0, len(features), _CHAIN_LINES)[:, None] + np.arange(
        _CHAIN_LINES
    )
    sequence_indices %= max(len(features), 1)
    return LinearChainCRF.fit(
        features[sequence_indices], is_content[sequence_indices].astype(int)
    )


def evaluate_quality(
    docs: DataFrame,
    model: LinearChainCRF,
    thresholds: QualityThresholds = QualityThresholds(),
    into: str = "quality",
) -> DataFrame:
    """Add or replace the struct column ``into`` with the quality metrics and filter result for each ``text``.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts lines that contain a word and duplicate an
    earlier line, and ``n_repeat_words`` counts words in repeated 5-grams. ``boilerplate_lines`` holds zero-based line
    numbers. A null or blank text has no words or content and is not kept. Every row is evaluated independently,
    including duplicates.
    """

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        lines = LineFeatures.of(texts)
        counts = {name: lines.per_text(values) for name, values in lines.counts.items()}
        is_content = model.decode(lines.features, lines.bounds)
        content_share = lines.per_text(
            lines.counts["word_chars"] * is_content
        ) / np.maximum(counts["word_chars"], 1)
        too_repetitive = (
            100 * counts["n_repeat_words"]
            > thresholds.max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < thresholds.min_words) | too_repetitive
        boilerplate_offsets = lengths_to_offsets(lines.per_text(~is_content)).astype(
            np.int32
        )
        result = {
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= thresholds.min_content_share),
            "content_share": content_share,
            "boilerplate_lines": pa.ListArray.from_arrays(
                boilerplate_offsets, lines.number[~is_content].astype(np.int32)
            ),
        }
        return pa.record_batch(counts | result).to_struct_array()

    return docs.withColumn(
        into, sliced_udf(evaluate_batch, _QUALITY_RESULT_SCHEMA)("text")
    )


def drop_low_quality(
    docs: DataFrame,
    model: LinearChainCRF,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    quality_col = unique_column_name(docs, "verdict")
    return (
        evaluate_quality(docs, model, thresholds, quality_col)
        .filter(col(quality_col)["kept"])
        .drop(quality_col)
    )
