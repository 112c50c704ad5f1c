"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from ledgerfold.llm import bpe, mixing
from ledgerfold.llm.corpus import read_table
from ledgerfold.workspace import materialize
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def stages(spark, sample):
    """Return the sample plus edge-case rows, followed by each stage's output. The email address is synthetic."""
    docs_df = read_table(spark, sample, "documents")
    email_row = (
        9_000,
        f"{generate_text(30_000, 1)} someone@mail.example.",
        None,
        None,
        None,
    )
    edge_case_rows = [
        (9_001 + index, text, None, "src0", None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    extra_df = spark.createDataFrame(
        [
            email_row,
            email_row,
            (None, f"{generate_text(50, 2)}.", "en", "src0", 0),
            *edge_case_rows,
        ],
        docs_df.schema,
    )
    stage_dfs = [with_conflicting_columns(docs_df.unionByName(extra_df))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample)))
    return stage_dfs


def test_all_stages_except_last_preserve_schema(stages):
    assert all(df.dtypes == stages[0].dtypes for df in stages[:-1])
    assert preserves_conflicting_columns(stages[-1].collect())


def test_drops_low_quality_documents(stages):
    filtered_rows = stages[1].collect()
    assert not any(brute_force.quality_counts(row.text)[-1] for row in filtered_rows)
    assert 0.7 < len(filtered_rows) / stages[0].count() < 0.95


def test_deduplication_keeps_first_document_per_cluster(stages):
    ids, texts = zip(
        *sorted(
            {
                (row.doc_id, row.text)
                for row in stages[1].filter("doc_id IS NOT NULL").collect()
            }
        )
    )
    expected_ids = [
        ids[index]
        for index, _, root_index, _ in brute_force.similarity_join(texts)
        if index == root_index
    ]
    assert sorted(row.doc_id for row in stages[2].collect()) == expected_ids and len(
        expected_ids
    ) < len(ids)


def test_masks_pii(stages):
    masked_rows = stages[3].collect()
    assert len(masked_rows) == stages[2].count()
    assert all(
        row.n_chars == len(row.text) and not brute_force.formatted_data(row.text)
        for row in masked_rows
    )
    assert next(row.text for row in masked_rows if row.doc_id == 9_000).endswith(
        " [EMAIL]."
    )


def test_mixing_preserves_total_tokens_and_follows_source_weights(stages):
    input_rows = stages[3].collect()
    sampled_rows = stages[4].collect()
    plans = mixing.plan_mixture(stages[3]).collect()
    assert abs(sum(plan.budget - plan.source_tokens for plan in plans)) <= len(plans)
    assert len(sampled_rows) != len(input_rows)
    for plan in plans:
        before, after = (
            [row for row in rows if row.source == plan.source]
            for rows in (input_rows, sampled_rows)
        )
        token_counts = [len(row.text.split()) for row in after]
        assert 0 <= sum(token_counts) - plan.budget < max(token_counts)
        assert plan.budget < plan.source_tokens or set(after) == set(before)


def test_tokenizes_every_sampled_row(stages):
    expected = Counter((row.doc_id, row.text.encode()) for row in stages[4].collect())
    assert (
        Counter(
            (row.doc_id, row.decoded)
            for row in bpe.decode(stages[5], bpe.Vocabulary.load()).collect()
        )
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
