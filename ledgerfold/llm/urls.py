"""Rule-based URL filtering, falling back to the likelihood ratio of two character-level language models.

URLs matched by the rules provide the labelled examples. One Markov model is trained per label (allowed or blocked),
with 20% of the examples held out. A URL's score is its per-character log-likelihood ratio of blocked to allowed. The
held-out set is used to calibrate scores into probabilities. The data collected to the driver and broadcast is bounded
by the alphabet size regardless of the number of URLs, and URLs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    exp,
    lit,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from ledgerfold.llm.expressions import ascii_lower, null_to_empty
from ledgerfold.llm.markov import extract_ngrams, compute_log_probabilities
from ledgerfold.llm.texts import bounded_slices, sliced_udf

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_FOLDS = 5
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Blocked-to-allowed log-likelihood ratios per character n-gram, with a linear calibration from score to log odds."""

    log_ratios: Broadcast
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, url: Column | str) -> Column:
        """Return the mean log-likelihood ratio over a URL's bytes and its end marker."""
        log_ratios = self.log_ratios

        def mean_ratio(urls: pa.Array) -> pa.Array:
            ngrams, offsets = extract_ngrams(urls)
            return pa.array(
                np.add.reduceat(log_ratios.value[ngrams], offsets[:-1], dtype=float)
                / np.diff(offsets)
            )

        return sliced_udf(mean_ratio, "double")(url)

    def block_chance(self, url: Column | str) -> Column:
        """Return the calibrated probability that a URL belongs to the blocked class."""
        return 1 / (1 + exp(-(self.score(url) * self.slope + self.intercept)))


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], block_threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``block_chance`` and ``verdict`` columns.

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is null and the URL is
    blocked when its probability exceeds ``block_threshold``. URLs that are null or lack ``://`` get an empty host and
    path, so they fall back to the model. No rows are dropped, and duplicate rows each count in training.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    with_rules = pages.withColumns(
        {"host": ascii_lower(host), "path": path}
    ).withColumn("rule", _longest_matching_rule(rules))
    examples = with_rules.filter("rule IS NOT NULL").select(
        "url", (col("rule.verdict") == BLOCK).alias("is_blocked")
    )
    scored = with_rules.withColumn(
        "block_chance", fit_url_model(examples).block_chance("url")
    )
    model_verdict = when(col("block_chance") > block_threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {"verdict": coalesce("rule.verdict", model_verdict), "rule": col("rule.name")}
    )


def fit_url_model(examples: DataFrame, min_context: int = 4) -> UrlModel:
    """Fit and calibrate a model on the ``url`` and ``is_blocked`` columns.

    Calibration requires both labels in the held-out set. Otherwise, every URL gets a probability of 0.5.
    """
    examples = examples.select("url", "is_blocked").filter("is_blocked IS NOT NULL")
    is_held_out = pmod(xxhash64("url"), lit(_FOLDS)) == 0
    partial_counts = examples.filter(~is_held_out).mapInArrow(
        _count_ngrams, "cell long, count long"
    )
    keys, counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("cell").sum("count").toArrow().columns
    )
    allowed, blocked = (
        compute_log_probabilities(
            keys[keys % 2 == label] // 2, counts[keys % 2 == label], min_context
        )
        for label in (0, 1)
    )
    model = UrlModel(
        examples.sparkSession.sparkContext.broadcast(
            (blocked - allowed).astype(np.float32)
        )
    )

    held_out = examples.filter(is_held_out).select(
        F.round(model.score("url"), 2).alias("score"), "is_blocked"
    )
    bins = held_out.groupBy("score").agg(
        count_if("is_blocked"), count_if(~col("is_blocked"))
    )
    slope, intercept = _calibrate(
        *(column.to_numpy() for column in bins.toArrow().sort_by("score").columns)
    )
    return replace(model, slope=slope, intercept=intercept)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts for each slice. The lowest bit of ``cell`` encodes the ``is_blocked`` label."""
    for batch in batches:
        for chunk in bounded_slices(batch["url"]):
            ngrams, offsets = extract_ngrams(batch["url"][chunk])
            is_blocked = np.repeat(
                batch["is_blocked"][chunk].to_numpy(zero_copy_only=False),
                np.diff(offsets),
            )
            yield pa.record_batch(
                list(np.unique(2 * ngrams + is_blocked, return_counts=True)),
                ["cell", "count"],
            )


def _calibrate(
    scores: np.ndarray, blocked_counts: np.ndarray, allowed_counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling: logistic regression on the label counts per score, with targets smoothed away from 0 and 1."""
    if not (blocked_counts.any() and allowed_counts.any()):
        return 0.0, 0.0
    totals = blocked_counts + allowed_counts
    targets = blocked_counts * (1 - 1 / (blocked_counts.sum() + 2)) + allowed_counts / (
        allowed_counts.sum() + 2
    )
    design = np.column_stack([scores, np.ones_like(scores)])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (
            totals * probabilities * (1 - probabilities)
        ) @ design + 1e-3 * np.eye(2)
        weights += np.linalg.solve(
            hessian, design.T @ (targets - totals * probabilities)
        )
    return float(weights[0]), float(weights[1])
