"""Test URL rules on handwritten cases and the language models on held-out URLs. All URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerfold.llm import markov, queries, urls
from tests.llm.support import (
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)

MATCHED_URLS = {
    "https://WWW.Example.com/en/a?b/#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/es/?to=https://example.com/": ("net", "/es/", "net/es/", "block"),
    "http://É.example.net/fr/\n"
    + "a" * 300_000: ("É.example.net", "/fr/\n" + "a" * 300_000, "net/fr/", "block"),
}
UNMATCHED_URLS = {
    "https://example.com?/en/": ("example.com", ""),
    "https://example.com:80/en/": ("example.com:80", "/en/"),
    "example.com/en/": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def make_pages_df(spark, page_urls):
    return spark.createDataFrame(list(enumerate(page_urls)), "page_id long, url string")


def test_longest_matching_rule_takes_precedence(spark):
    rows = urls.filter_urls(
        with_conflicting_columns(
            make_pages_df(spark, [*MATCHED_URLS, *UNMATCHED_URLS] * 2)
        ),
        queries.URL_RULES,
    ).collect()
    expected = MATCHED_URLS | {
        url: (*parts, None, "allow") for url, parts in UNMATCHED_URLS.items()
    }
    assert len(rows) == 2 * len(expected) and preserves_conflicting_columns(rows)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_models_generalize_rules_to_unseen_hosts(spark):
    rng = random.Random(0)

    def generate_urls(host, topics, count):
        return [
            f"https://{name}.{host}/{'-'.join(rng.choices(topics, k=3))}"
            for name in words(count, rng.random())
        ]

    allowed_topics = ["science", "history", "manual", "library"]
    blocked_topics = ["casino", "jackpot", "bonus", "poker"]
    train_urls = generate_urls("one.test", allowed_topics, 400) + generate_urls(
        "two.test", blocked_topics, 400
    )
    unseen_urls = generate_urls("new.test", allowed_topics, 100) + generate_urls(
        "new.test", blocked_topics, 100
    )
    rules = [urls.UrlRule(urls.ALLOW, "one.test"), urls.UrlRule(urls.BLOCK, "two.test")]
    unmatched_rows = sorted(
        urls.filter_urls(make_pages_df(spark, train_urls + unseen_urls), rules)
        .filter("rule IS NULL")
        .collect()
    )
    assert [row.verdict for row in unmatched_rows] == ["allow"] * 100 + ["block"] * 100


def test_block_probabilities_are_calibrated_on_sample_corpus(spark, data_dir):
    matched_rows = (
        queries.url_verdicts(spark, str(data_dir / "sf0.1"))
        .filter("rule IS NOT NULL")
        .collect()
    )
    probs, is_blocked = np.array(
        [(row.block_chance, row.verdict == "block") for row in matched_rows]
    ).T
    assert probs.mean() == pytest.approx(is_blocked.mean(), abs=0.05)
    assert np.mean((probs > 0.5) == is_blocked) > 0.95


def test_every_context_has_smoothed_distribution():
    ngram_ids, counts = np.unique(
        markov.extract_ngrams(pa.array(["abab", "abc", None] * 3))[0],
        return_counts=True,
    )
    probs = np.exp(
        markov.compute_log_probabilities(ngram_ids, counts, min_context=2)
    ).reshape(-1, markov.ALPHABET_SIZE)
    assert np.allclose(probs.sum(axis=1), 1) and probs.min() > 0


def test_empty_input_returns_no_rows(spark):
    assert urls.filter_urls(make_pages_df(spark, []), []).collect() == []
