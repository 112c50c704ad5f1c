"""Test PII detection against reference regexes and bootstrapping on handwritten cases. All values are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql.functions import regexp_replace

from ledgerfold.llm import pii, queries
from ledgerfold.llm.corpus import read_table
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    make_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)

BASE_KINDS = ("email", "ip", "card", "phone")


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "10.0.0.1",
        "256",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        "000",
        "🙂",
        "\n",
        *"@.-_+ x7",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("".join(rng.choices(fragments, k=12)) for _ in range(1500)),
    ]
    pii_df = pii.find_pii(make_documents_df(spark, texts))
    spans = [
        [tuple(span) for span in row.pii if span.kind in BASE_KINDS]
        for row in sorted(pii_df.collect())
    ]
    assert spans == list(map(brute_force.formatted_data, texts))
    assert not uses_python_udf(pii_df)


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a." * 150_000 + " 1",
        "x@y" + ".z" * 150_000,
    ]
    rows = sorted(
        pii.find_pii(make_documents_df(spark, [*texts, "x@y.z " * 20_000])).collect()
    )
    assert [len(row.pii) for row in rows] == [0, 0, 0, 0, 1, 20_000]


def test_detects_sample_secrets_without_flagging_clean_documents(
    spark, data_dir, tmp_path
):
    # A low-entropy secret assigned to a name that no built-in pattern recognizes must be detected from context.
    source = str(tmp_path)
    docs_df = read_table(spark, str(data_dir / "sf0.1"), "documents").select(
        "doc_id", "text"
    )
    renamed_df = docs_df.withColumn(
        "text", regexp_replace("text", '(?i)token = "', 'handle = "')
    )
    synthetic_df = spark.createDataFrame(
        [(-1, f'handle = "{"a" * 39}1"')], docs_df.schema
    )
    renamed_df.union(synthetic_df).write.parquet(f"{source}/documents.parquet")
    rows = (
        queries.personal_data(spark, source)
        .join(read_table(spark, source, "documents"), "doc_id")
        .collect()
    )
    for row, text in ((row, row.text) for row in rows):
        kinds = [kind for kind, _, _ in brute_force.formatted_data(text)]
        assert row[1:5] == tuple(map(kinds.count, BASE_KINDS))
        must_flag, may_flag = (
            bool(kinds or re.search(pattern, text))
            for pattern in ('handle = "', "[0-9a-fA-F]{40}")
        )
        assert must_flag <= bool(row.spans) <= may_flag
    assert any("identifier" in row.spans for row in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_each_sample_secret_has_exactly_one_span(spark, data_dir, scale):
    rows = pii.find_pii(read_table(spark, str(data_dir / scale), "documents")).collect()
    for row in rows:
        expected = [
            ("secret", *match.span(1))
            for match in re.finditer('(?i)token = "([0-9a-f]{40})"', row.text)
        ]
        assert [tuple(span) for span in row.pii if span.kind == "secret"] == expected
    assert any(span.kind == "secret" for row in rows for span in row.pii)


def test_fully_masks_named_secrets_regardless_of_format(spark):
    # These credentials are synthetic test data.
    secrets = [
        "ab" * 15 + "a1",
        "made-up_password1",
        "bWFkZS11cA/a2V5+1w==",
        "madeUpHeaderOfAToken.body1.signature",
    ]
    formats = [
        "token={}",
        "PASSWORD: {} and so on",
        "my_api_key = '{}'",
        '"secret": "{}",',
        "apiKey  =  {}.",
    ]
    masked_df = pii.mask_pii(
        make_documents_df(
            spark, [fmt.format(secret) for fmt in formats for secret in secrets]
        ),
        pii.BootstrapConfig(0),
    )
    assert [row.text for row in sorted(masked_df.collect())] == [
        fmt.format("[SECRET]") for fmt in formats for _ in secrets
    ]


def test_detects_unnamed_high_entropy_secrets_but_not_long_identifiers(spark):
    # These secrets are synthetic test data.
    rng = random.Random(0)
    alphabets = ("0123456789abcdef", string.ascii_letters + string.digits)
    secrets = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(500)
    ]
    non_secrets = [
        "0a" * 16,
        "AbstractSingletonProxyFactoryBean2",
        "convertUtf8ToBase64StringWithPadding",
    ]
    rows = pii.find_pii(
        make_documents_df(spark, [f'"{value}"' for value in secrets + non_secrets]),
        pii.BootstrapConfig(0),
    ).collect()
    detected = [
        ("secret", 1, len(row.text) - 1) in map(tuple, row.pii) for row in sorted(rows)
    ]
    assert (
        all(detected[:500])
        and sum(detected[500:1000]) >= 490
        and not any(detected[1000:])
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("passes", "discovered"), [(1, 12), (2, 13)])
def test_bootstrapping_learns_new_patterns_from_discovered_values(
    spark, passes, discovered
):
    local_numbers = [f"555-01{number:02}" for number in range(13)]
    texts = [
        *(f"Please call +44 20 7946 00{number:02}" for number in range(40)),
        *(f"Please call {number}" for number in local_numbers[:12]),
        *(f"Fax: {number}" for number in local_numbers),
        *(f"Released in version 10.2.{number}" for number in range(20)),
        *["Order code +44 20 7946 0001"] * 50,
        "Order code AB-12345",
    ]
    rows = pii.find_pii(
        make_documents_df(spark, texts),
        pii.BootstrapConfig(passes=passes, min_confidence=0.5),
    ).collect()
    values = {
        row.text[span.start : span.end]
        for row in rows
        for span in row.pii
        if span.kind == "identifier"
    }
    assert values == set(local_numbers[:discovered])


def test_masking_changes_only_pii_spans_in_each_row(spark):
    rows = [
        (1, "é🙂 a@b.example, 10.0.0.1.", "é🙂 [EMAIL], [IP]."),
        (1, "é🙂 a@b.example, 10.0.0.1.", "é🙂 [EMAIL], [IP]."),
        (1, 'token = "0a1b2c3d4e5f6789a0b1c2d3e4f56789"', 'token = "[SECRET]"'),
        (None, "to root@10.0.0.1.example or 10.0.0.2", "to [EMAIL] or [IP]"),
        (2, "clean since 1999", "clean since 1999"),
        (2, "clean all along", "clean all along"),
        (3, None, None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, expected string")
    )
    masked_df = pii.mask_pii(docs_df)
    masked_rows = masked_df.collect()
    assert masked_df.columns == docs_df.columns and len(masked_rows) == len(rows)
    assert all(
        row.text == row.expected for row in masked_rows
    ) and preserves_conflicting_columns(masked_rows)


def test_empty_corpus_returns_no_rows(spark):
    assert pii.find_pii(make_documents_df(spark, [])).collect() == []
