"""Test sampling exponent selection and how closely resampling meets each source's token budget."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ledgerfold.llm import mixing, queries
from ledgerfold.llm.corpus import read_documents
from ledgerfold.llm.mixing import MixTarget
from tests.llm.support import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, text string"
TOKENS = np.array([9000.0, 900.0, 100.0])


def weights(token_counts, target):
    raw_weights = token_counts ** mixing.choose_exponent(
        token_counts, np.ones(len(token_counts)), target
    )
    return raw_weights / raw_weights.sum()


def test_exponent_achieves_target_entropy():
    source_weights = weights(TOKENS, MixTarget(entropy=0.8, max_epochs=100))
    assert -(source_weights @ np.log(source_weights)) == pytest.approx(0.8 * np.log(3))


def test_max_epochs_overrides_target_entropy():
    source_weights = weights(TOKENS, MixTarget(entropy=1, budget=1, max_epochs=4))
    assert (source_weights * TOKENS.sum() / TOKENS).max() == pytest.approx(4)


def test_preserves_source_proportions_when_entropy_target_is_already_met():
    assert weights(TOKENS, MixTarget(entropy=0.1)) == pytest.approx(
        TOKENS / TOKENS.sum()
    )


@pytest.mark.usefixtures("as_if_large")
def test_meets_source_budgets_regardless_of_partitioning(spark):
    sources = ["hot"] * 900 + ["middle"] * 90 + [None] * 20
    rows = [
        (doc_id, source, generate_text(1 + doc_id % 20, doc_id))
        for doc_id, source in enumerate(sources)
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    target = MixTarget(entropy=0.8, budget=1, max_epochs=10)
    sampled_rows = sorted(mixing.mix_sources(docs_df, target).collect())
    assert sampled_rows == sorted(
        mixing.mix_sources(docs_df.repartition(5), target).collect()
    )

    def count_tokens(records):
        totals = [
            sum(len(row[2].split()) for row in records if row[1] == source)
            for source in Counter(sources)
        ]
        return np.array(totals, float)

    excess_tokens = (
        count_tokens(sampled_rows)
        - weights(count_tokens(rows), target) * count_tokens(rows).sum()
    )
    assert all(-1 < excess < 20 for excess in excess_tokens)
    sample_counts = Counter(row.doc_id for row in sampled_rows)
    assert all(
        np.ptp([sample_counts[row[0]] for row in rows if row[1] == source]) <= 1
        for source in set(sources)
    )
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)


def test_neutral_target_samples_edge_case_rows_once(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", generate_text(50_000, 1)),
        (2, "a", None),
        (3, "wordless", ""),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    sampled_df = mixing.resample(docs_df, MixTarget(entropy=0, budget=1))
    assert sampled_df.columns == docs_df.columns
    assert Counter(row[:3] for row in sampled_df.collect()) == Counter(rows[:4])
    assert preserves_conflicting_columns(sampled_df.collect())


def test_meets_token_budget_on_sample_corpus(spark, sample, sample_texts):
    token_counts = [len(text.split()) for text in sample_texts]
    rows = queries.temperature_mix(spark, sample).collect()
    assert all(
        row.n_tokens == token_counts[row.doc_id] and row.epoch < MixTarget.max_epochs
        for row in rows
    )
    plans = mixing.plan_mixture(read_documents(spark, sample)).collect()
    assert sum(plan.budget for plan in plans) == pytest.approx(
        sum(token_counts), abs=len(plans)
    )
    for plan in plans:
        sampled_token_counts = [
            row.n_tokens for row in rows if row.source == plan.source
        ]
        assert 0 <= sum(sampled_token_counts) - plan.budget < max(sampled_token_counts)


def test_samples_each_document_once_when_corpus_is_balanced(spark, data_dir):
    source = str(data_dir / "sf0.01")
    docs_df = read_documents(spark, source)
    for sampled_df in (
        queries.temperature_mix(spark, source),
        corpus_pipeline.mix_sources(spark, docs_df, source),
    ):
        assert sorted(sampled_df.select("doc_id").collect()) == sorted(
            docs_df.select("doc_id").collect()
        )


def test_empty_corpus_returns_no_rows(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
