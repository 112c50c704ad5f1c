"""Temperature sampling to rebalance a corpus's sources within a token budget.

A source's weight is its token share raised to an exponent, then normalized. Exponent 1 keeps the original proportions
and 0 makes them uniform. Bisection finds the largest exponent that meets the target entropy, and increases it if a
small source would be oversampled beyond the epoch limit.

Each source gets as many full epochs as its budget allows. For the final partial epoch, its documents are hashed into
blocks, which are permuted and taken in order until the budget is exhausted. A source with n documents has about
sqrt(n) blocks, so no task sorts more than that many rows, even under heavy skew. Only ids and token counts are
shuffled for this; the texts are joined to a plan with one row per source.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgerfold.llm.corpus import unique_column_name
from ledgerfold.llm.expressions import index_range
from ledgerfold.operators.joins import lookup
from ledgerfold.workspace import materialize

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Targets and limits for a source mixture.

    ``entropy`` is the target entropy of the weights, as a fraction of that of uniform weights. ``budget`` is the token
    count as a multiple of the corpus size. ``max_epochs`` caps the passes over any source and takes priority over
    ``entropy``. The default budget equals the corpus size, so a source is downsampled only if its weight requires it.
    """

    entropy: float = 0.98
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "The entropy must lie between 0 and 1, and the budget between 0 and max_epochs."
            )


def word_count(text: Column | str = "text") -> Column:
    """Count words as a proxy for the token count of untokenized text."""
    return regexp_count(text, lit(r"\S+"))


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), token_count: Column | None = None
) -> DataFrame:
    """Return one row for each time a document is sampled, with a zero-based ``epoch`` and a ``block_order``.

    Sorting by ``block_order`` interleaves the blocks of all sources and epochs. Existing columns with either name are
    replaced. ``token_count`` gives a document's size and defaults to its word count. Each source meets its budget to
    within one document. Null is treated as its own source. Null text has zero tokens, and sources with no tokens are
    not sampled. Rows with the same source and ``doc_id``, including null, all count and are sampled together.
    """
    sampled, sample_col = _sample_documents(docs, target, token_count)
    return sampled.withColumns(
        {"epoch": col(sample_col)["epoch"], "block_order": xxhash64(sample_col)}
    ).drop(sample_col)


def resample(
    docs: DataFrame, target: MixTarget = MixTarget(), token_count: Column | None = None
) -> DataFrame:
    """Return the same rows as :func:`mix_sources`, with only the original columns of ``docs``, unchanged."""
    sampled, sample_col = _sample_documents(docs, target, token_count)
    return sampled.drop(sample_col)


def plan_mixture(
    docs: DataFrame, target: MixTarget = MixTarget(), token_count: Column | None = None
) -> DataFrame:
    """Return each source's token count, weight, budget, full epochs and cutoff position for its partial epoch."""
    size = greatest(word_count() if token_count is None else token_count, lit(0)).cast(
        "long"
    )
    doc_sizes = materialize(docs.select("source", "doc_id", size.alias("tokens")))
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("tokens").alias("source_tokens"), count("*").alias("n_docs")
    )
    budgets = materialize(
        _with_budgets(source_totals.filter("source_tokens > 0"), target)
    )

    doc_positions = lookup(doc_sizes, budgets, ["source"], "inner").select(
        "source",
        "tokens",
        "rest",
        _shuffle_position(col("n_blocks"), target.seed).alias("place"),
    )
    block_totals = doc_positions.groupBy("source", "rest", "place.block").agg(
        F.sum("tokens").alias("tokens")
    )
    cutoff_blocks = _find_budget_cutoff(block_totals, "block")
    doc_blocks = doc_positions.select("source", "place.block", "place", "tokens")
    cutoff_block_docs = lookup(doc_blocks, cutoff_blocks, ["source", "block"], "inner")
    position_totals = cutoff_block_docs.groupBy("source", "rest", "place").agg(
        F.sum("tokens").alias("tokens")
    )
    cutoffs = _find_budget_cutoff(position_totals, "place").select(
        "source", col("place").alias("last_place")
    )
    return materialize(lookup(budgets.drop("rest"), cutoffs, ["source"]))


def choose_exponent(
    n_tokens: np.ndarray, n_sources: np.ndarray, target: MixTarget
) -> float:
    """Return the sampling exponent for a corpus in which ``n_sources[i]`` sources have ``n_tokens[i]`` tokens each."""
    shares = n_tokens / (n_tokens @ n_sources)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ n_sources)

    def meets_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(weights * np.log(weights)) @ n_sources >= target.entropy * math.log(
            n_sources.sum()
        )

    def exceeds_max_epochs(exponent: float) -> bool:
        return (
            target.budget * (compute_weights(exponent) / shares).max()
            > target.max_epochs
        )

    return max(
        _bisect_boundary(meets_target_entropy), _bisect_boundary(exceeds_max_epochs)
    )


def _sample_documents(
    docs: DataFrame, target: MixTarget, token_count: Column | None
) -> tuple[DataFrame, str]:
    """Return one row per sample with an added struct column of ``block`` and ``epoch``, and that column's name."""
    plan_col = unique_column_name(docs, "plan")
    sample_col = unique_column_name(docs, "draw")
    plans = plan_mixture(docs, target, token_count).select(struct("*").alias(plan_col))
    docs_with_plan = docs.join(plans, col("source").eqNullSafe(col(plan_col)["source"]))

    pos = _shuffle_position(col(plan_col)["n_blocks"], target.seed)
    n_epochs = col(plan_col)["whole_epochs"] + when(
        pos <= col(plan_col)["last_place"], 1
    ).otherwise(0)
    samples = transform(
        index_range(n_epochs),
        lambda i: struct(pos["block"].alias("block"), i.alias("epoch")),
    )
    return (
        docs_with_plan.withColumn(sample_col, explode(samples)).drop(plan_col),
        sample_col,
    )


def _bisect_boundary(predicate: Callable[[float], bool]) -> float:
    """Find the point in [0, 1] where ``predicate`` changes from true to false."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if predicate(middle) else (low, middle)
    return high


def _with_budgets(source_totals: DataFrame, target: MixTarget) -> DataFrame:
    """Add per-source budgets. Collects only a histogram of source sizes: fewer than sqrt(2T) rows for T tokens."""
    histogram = (
        source_totals.groupBy("source_tokens")
        .count()
        .toArrow()
        .sort_by("source_tokens")
    )
    n_tokens, n_sources = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = choose_exponent(n_tokens, n_sources, target) if len(n_tokens) else 1.0
    weight = try_divide(
        F.pow("source_tokens", exponent), lit(float(n_tokens**exponent @ n_sources))
    )
    budget = F.round(weight * (target.budget * float(n_tokens @ n_sources))).cast(
        "long"
    )
    return source_totals.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": least(budget, floor(col("source_tokens") * target.max_epochs)),
            "n_blocks": ceil(sqrt("n_docs")),
        }
    ).selectExpr(
        "*",
        "budget div source_tokens AS whole_epochs",
        "budget % source_tokens AS rest",
    )


def _shuffle_position(n_blocks: Column, seed: int) -> Column:
    """Return a document's pseudorandom sort key within its source: its block's hash, then a hash within the block."""
    doc_hash = xxhash64("doc_id", lit(seed))
    block_hash = xxhash64(pmod(doc_hash, n_blocks), "source", lit(seed))
    return struct(block_hash.alias("block"), doc_hash.alias("within"))


def _find_budget_cutoff(token_totals: DataFrame, order_col: str) -> DataFrame:
    """Return the row that exhausts each source's remaining budget (``rest``), with the budget left before that row."""
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("tokens")
    with_remaining = token_totals.withColumn("rest", col("rest") - prior_tokens)
    return with_remaining.filter("rest > 0 AND rest <= tokens").select(
        "source", order_col, "rest"
    )
