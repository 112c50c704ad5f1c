"""Test the CRF and quality counts against brute force, and quality predictions against held-out labels."""

from itertools import product

import numpy as np
import pytest

from ledgerfold.llm import quality, queries
from ledgerfold.llm.corpus import read_table
from ledgerfold.llm.crf import LinearChainCRF
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return tuple(
        read_table(spark, str(data_dir / "sf0.01"), name)
        for name in ("documents", "labels")
    )


@pytest.fixture(scope="module")
def model(corpus):
    docs_df, labels_df = corpus
    return quality.fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))


@pytest.mark.parametrize("seed", range(20))
def test_crf_decoding_and_marginals_match_path_enumeration(seed):
    rng = np.random.default_rng(seed)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    paths = np.array(list(product((0, 1), repeat=7)))
    potentials = np.exp(
        paths @ features @ crf.weights
        + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    assert (
        crf.decode(features, np.array([0, 0, 7])).tolist()
        == paths[potentials.argmax()].tolist()
    )
    marginals, transition_counts = crf.marginals(features[None])
    assert marginals[0] == pytest.approx(potentials @ paths / potentials.sum())
    assert transition_counts[0, 1] == pytest.approx(
        potentials @ (np.diff(paths) == 1).sum(axis=1) / potentials.sum()
    )


def test_quality_counts_match_brute_force(spark, model):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a\n\n \na\na \n \na\r\na",
        "a b c d e\na b c d e f",
        "x " * 6,
        "<#>é|",
        generate_text(50_000, 1),
    ]
    rows = sorted(
        quality.evaluate_quality(make_documents_df(spark, texts), model).collect()
    )
    assert [row.quality[:6] for row in rows] == list(
        map(brute_force.quality_counts, texts)
    )
    assert [row.quality.kept for row in rows] == [False] * (len(texts) - 1) + [True]


def test_quality_counts_match_brute_force_on_sample_corpus(spark, sample, sample_texts):
    rows = sorted(queries.quality_verdicts(spark, sample).collect())
    assert [row[1:7] for row in rows] == list(
        map(brute_force.quality_counts, sample_texts)
    )


def test_model_outperforms_base_rules_on_held_out_labels(corpus, model):
    docs_df, labels_df = corpus
    rows = (
        quality.evaluate_quality(docs_df, model, into="verdict")
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert (
        np.mean(
            [
                row.verdict.kept
                for row in rows
                if row.quality and not row.verdict.base_failed
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                row.verdict.kept
                for row in rows
                if not row.quality and not row.verdict.base_failed
            ]
        )
        < 0.1
    )


def test_classifies_boilerplate_per_line(spark, model):
    make_sentence = lambda seed: generate_text(40, seed).capitalize() + "."
    make_menu = lambda seed: " | ".join(words(12, seed))
    mostly_prose = "\n".join(
        [
            make_menu(1),
            "",
            make_sentence(2),
            make_sentence(3),
            make_sentence(4),
            make_menu(5),
            make_menu(6),
        ]
    )
    mostly_menus = "\n".join([*map(make_menu, range(8)), make_sentence(9)])
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [mostly_prose, mostly_menus])
    )
    assert quality.evaluate_quality(
        docs_df, model
    ).first().quality.boilerplate_lines == [0, 5, 6]
    filtered_rows = quality.drop_low_quality(docs_df, model).collect()
    assert [row.text for row in filtered_rows] == [
        mostly_prose
    ] and preserves_conflicting_columns(filtered_rows)


def test_applies_only_base_rules_without_labels(spark):
    docs_df = make_documents_df(spark, [" | ".join(words(20, 1)), "too short"])
    neutral_model = quality.fit_line_model(
        docs_df,
        spark.createDataFrame([(0, None), (None, 0)], "doc_id long, quality int"),
    )
    assert [
        row.doc_id for row in quality.drop_low_quality(docs_df, neutral_model).collect()
    ] == [0]
    assert (
        quality.drop_low_quality(make_documents_df(spark, []), neutral_model).collect()
        == []
    )
