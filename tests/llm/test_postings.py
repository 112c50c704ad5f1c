"""Test single-stage and multi-stage shuffles of postings against in-memory counts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerfold.llm.postings import POSTINGS_PER_SHARD, find_duplicate_key_postings
from tests.llm.support import make_documents_df

SHARDS = 60


def run_exchange(docs_df, max_destinations):
    """Parse texts as lists of integer keys and return duplicate-key postings, each with the size of its batch."""

    def emit_postings(doc_ids, texts):
        pairs = [
            (doc_id, int(word))
            for doc_id, text in zip(doc_ids, texts.to_pylist())
            for word in text.split()
        ]
        doc_id, number = np.array(pairs, np.int64).reshape(-1, 2).T
        return {"key": number, "doc_id": doc_id, "number": number}

    def report_duplicates(postings):
        columns = {name: postings[name] for name in ("doc_id", "number", "common")}
        return pa.table(
            {**columns, "load": np.full(len(postings["key"]), len(postings["key"]))}
        )

    schema = "doc_id long, number int, common boolean, load long"
    estimated_postings = SHARDS * POSTINGS_PER_SHARD
    return find_duplicate_key_postings(
        docs_df,
        emit_postings,
        {"number": np.int32},
        estimated_postings,
        report_duplicates,
        schema,
        max_destinations,
    ).collect()


@pytest.mark.parametrize("max_destinations", [1000, 12, 3])
def test_reports_each_duplicate_once_and_distributes_hot_key(spark, max_destinations):
    rng = random.Random(0)
    keys_by_doc = [
        [0, rng.randrange(1, 150), rng.randrange(150, 9000)] for _ in range(3000)
    ] + [[]]
    counts = Counter(key for keys in keys_by_doc for key in keys)
    rows = run_exchange(
        make_documents_df(spark, (" ".join(map(str, keys)) for keys in keys_by_doc)),
        max_destinations,
    )

    expected = [
        (doc_id, key)
        for doc_id, keys in enumerate(keys_by_doc)
        for key in keys
        if counts[key] > 1
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert len({(row.number, row.common) for row in rows}) == len(
        {row.number for row in rows}
    )
    assert max(row.load for row in rows) < counts[0] / 4


def test_texts_without_postings_return_no_rows(spark):
    assert run_exchange(make_documents_df(spark, ["", ""]), 3) == []
