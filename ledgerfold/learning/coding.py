"""Posting type classification for journal entries, trained on entries that are already labelled.

The model is multinomial naive Bayes over hashed features, materialized as a sparse table of types and features. Scoring
runs in blocks of bounded size. Each block is broadcast and updates every entry's best type and running normaliser, so
the entries are never shuffled and the number of types is unlimited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exp,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerfold.functions.periods import LAST_QUARTER_START
from ledgerfold.layers.silver import with_status
from ledgerfold.learning import words
from ledgerfold.learning.words import NUM_FEATURES, extract_feature_indices
from ledgerfold.operators.joins import lookup
from ledgerfold.sources.extracts import read_extract
from ledgerfold.sources.schemas import JOURNAL_ENTRY, POSTING_TYPE
from ledgerfold.workspace import materialize

# Pickle the words module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(words)

# Total pseudo-count used to smooth each type's feature frequencies towards the journal-wide distribution.
SMOOTHING = 200

# Approximate number of weights per broadcast block, at 12 bytes each. A type is never split across blocks.
BLOCK_WEIGHTS = 4_000_000

# Non-text features: the amount's sign, its magnitude per currency, and a day-of-month bucket.
FEATURE_EXPRS = (
    "int(sign(amount))",
    "struct(currency_code, floor(2 * log10(abs(amount))))",
    "IF(journal_date = last_day(journal_date), -1, day(journal_date) div 6)",
)

# Running state over the types scored so far: the most likely type, its log score, the log-sum-exp of all scores,
# and the log score of the entry's assigned type.
_SCORE_ACCUMULATOR_TYPE = (
    "struct<best_type: bigint, best: double, total: double, own: double>"
)


@dataclass(frozen=True)
class PostingTypeClassifier:
    """Multinomial naive Bayes classifier for posting types.

    ``types`` has one row per posting type with its ``log_prior``, a ``per_feature`` penalty and its feature weights in
    ``lifts``. Features not seen in training carry no information about the type and are ignored.
    """

    traits: tuple[str, ...]
    types: DataFrame
    blocks: int
    is_seen: np.ndarray

    @classmethod
    def train(
        cls, labelled_df: DataFrame, feature_exprs: tuple[str, ...] = ()
    ) -> PostingTypeClassifier:
        """Train on description tokens and ``feature_exprs``.

        Every entry must have a posting type. A model trained on empty input produces null scores.
        """
        counts_df = materialize(_count_features(labelled_df, feature_exprs))
        is_feature = col("feature") < NUM_FEATURES
        feature_count = zeroifnull(F.sum(when(is_feature, col("times"))))
        num_weights, total_count, features = counts_df.agg(
            count("*"), feature_count, collect_set("feature")
        ).first()
        smoothing_df = counts_df.groupBy("feature").agg(
            (SMOOTHING * F.sum("times") / max(total_count, 1)).alias("blend")
        )
        lift = struct(
            col("feature").cast("int"), log1p(col("times") / col("blend")).alias("lift")
        )
        types = (
            lookup(counts_df, smoothing_df, ["feature"])
            .groupBy("posting_type_id")
            .agg(
                log(F.sum("times") - feature_count).alias("log_prior"),
                log(feature_count + SMOOTHING).alias("per_feature"),
                collect_list(when(is_feature, lift)).alias("lifts"),
            )
        )
        return cls(
            feature_exprs,
            materialize(types),
            math.ceil(num_weights / BLOCK_WEIGHTS),
            np.isin(range(NUM_FEATURES), features),
        )

    def score(self, entries: DataFrame) -> DataFrame:
        """Add ``suggested_type_id``, its probability ``confidence``, and the assigned type's probability ``own_chance``."""
        scored_df = entries.withColumn("tally", lit(None).cast(_SCORE_ACCUMULATOR_TYPE))
        for block in range(self.blocks):
            types = self.types.filter(
                pmod(xxhash64("posting_type_id"), self.blocks) == block
            ).toArrow()
            block_df = (materialize(scored_df) if block else scored_df).withColumn(
                "latest", self._tally(types)
            )
            scored_df = block_df.withColumn(
                "tally", _merge_accumulators(col("tally"), col("latest"))
            ).drop("latest")
        return scored_df.selectExpr(
            *entries.columns,
            "tally.best_type AS suggested_type_id",
            "exp(tally.best - tally.total) AS confidence",
            "exp(tally.own - tally.total) AS own_chance",
        )

    def _tally(self, types: pa.Table) -> Column:
        """Return the score accumulator for one block of types, or null if it is empty. Ties go to the lowest type id."""
        broadcast_types = self.types.sparkSession.sparkContext.broadcast(
            types.sort_by("posting_type_id")
        )
        is_seen = self.is_seen

        @arrow_udf(_SCORE_ACCUMULATOR_TYPE)
        def score_batch(
            descriptions: pa.Array, extra_features: pa.Array, labels: pa.Array
        ) -> pa.Array:
            (rows, features), num_rows = extract_feature_indices(
                descriptions, extra_features
            ), len(labels)
            seen_counts = np.bincount(rows, is_seen[features], num_rows)
            label_ids = labels.fill_null(0).to_numpy()
            best_type, (best_score, log_norm, label_score) = np.zeros(
                num_rows, np.int64
            ), np.full((3, num_rows), -np.inf)
            for type_id, log_prior, feature_penalty, lifts in zip(
                *broadcast_types.value.columns
            ):
                weights = np.zeros(NUM_FEATURES)
                weights[lifts.values.field(0).to_numpy()] = lifts.values.field(
                    1
                ).to_numpy()
                log_score = log_prior.as_py() - feature_penalty.as_py() * seen_counts
                log_score += np.bincount(rows, weights[features], num_rows)
                best_type[log_score > best_score] = type_id.as_py()
                best_score = np.maximum(best_score, log_score)
                log_norm = np.logaddexp(log_norm, log_score)
                label_score = np.where(
                    label_ids == type_id.as_py(), log_score, label_score
                )
            label_score = pa.array(
                label_score,
                mask=np.isinf(label_score)
                | labels.is_null().to_numpy(zero_copy_only=False),
            )
            names = ["best_type", "best", "total", "own"]
            return pa.StructArray.from_arrays(
                [best_type, best_score, log_norm, label_score],
                names,
                mask=pa.array(np.isinf(best_score)),
            )

        return score_batch(
            "description", _hash_features(self.traits), "posting_type_id"
        )


def suggest_types(
    entries: DataFrame, posting_types_df: DataFrame, cutoff: date
) -> DataFrame:
    """Train on the entries before ``cutoff`` that have an active type, and suggest a type for all the others."""
    status_df = with_status(entries, POSTING_TYPE, posting_types_df, "status")
    has_active_type = col("status") == "active"
    is_training = has_active_type & (col("journal_date") < cutoff)
    model = PostingTypeClassifier.train(status_df.filter(is_training), FEATURE_EXPRS)
    known_type = when(has_active_type, col("posting_type_id")).alias("known_type_id")
    return model.score(status_df.filter(~is_training)).select(
        "journal_entry_id",
        "journal_date",
        known_type,
        "suggested_type_id",
        "confidence",
    )


def posting_type_suggestion(
    spark: SparkSession, source: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Suggest a posting type for recent entries and for those whose type is missing, unknown or retired."""
    return suggest_types(
        read_extract(spark, source, JOURNAL_ENTRY),
        read_extract(spark, source, POSTING_TYPE),
        cutoff,
    )


def _merge_accumulators(left: Column, right: Column) -> Column:
    """Merge two score accumulators, either of which may be null."""
    is_left_best = (left["best"] > right["best"]) | (
        (left["best"] == right["best"]) & (left["best_type"] < right["best_type"])
    )
    max_total = greatest(left["total"], right["total"])
    abs_diff = F.abs(left["total"] - right["total"])
    best = coalesce(when(is_left_best, left), right, left)
    merged = best.withField("total", max_total + zeroifnull(log1p(exp(-abs_diff))))
    return merged.withField("own", coalesce(left["own"], right["own"]))


def _count_features(
    labelled_df: DataFrame, feature_exprs: tuple[str, ...]
) -> DataFrame:
    """Count feature occurrences per posting type. The sentinel feature ``NUM_FEATURES`` counts the type's entries."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            type_ids, type_indices = np.unique(
                batch["posting_type_id"].to_numpy(), return_inverse=True
            )
            rows, features = extract_feature_indices(
                batch["description"], batch["traits"]
            )
            offsets = type_indices * (NUM_FEATURES + 1)
            keys, counts = np.unique(
                np.concatenate([offsets[rows] + features, offsets + NUM_FEATURES]),
                return_counts=True,
            )
            type_index, feature = np.divmod(keys, NUM_FEATURES + 1)
            yield pa.record_batch(
                {
                    "posting_type_id": type_ids[type_index],
                    "feature": feature,
                    "times": counts,
                }
            )

    return (
        labelled_df.select(
            "posting_type_id",
            "description",
            _hash_features(feature_exprs).alias("traits"),
        )
        .mapInArrow(
            count_batches, "posting_type_id bigint, feature bigint, times bigint"
        )
        .groupBy("posting_type_id", "feature")
        .agg(F.sum("times").alias("times"))
    )


def _hash_features(feature_exprs: tuple[str, ...]) -> Column:
    features = (
        F.expr(f"pmod(hash({index}, {expr}), {NUM_FEATURES})")
        for index, expr in enumerate(feature_exprs)
    )
    return array(*features).cast("array<int>")
