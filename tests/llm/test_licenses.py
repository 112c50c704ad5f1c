"""Test licence scanning against a brute-force phrase search and on handwritten notices."""

import pytest

from ledgerfold.llm import queries
from ledgerfold.llm.license_templates import LicenseTemplate
from ledgerfold.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    make_documents_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)


def test_finds_all_license_name_mentions(spark, tmp_path, sample_texts):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *sample_texts,
        "MIT-license, mit MIT\nLICENSE license; apache_license",
        "general general public public license, General Public License",
        "mit licenses, émit license, license mit",
        f"{generate_text(30_000, 1)} mit license" * 2,
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for row, text in zip(
        sorted(queries.license_scan(spark, str(tmp_path)).collect()), texts, strict=True
    ):
        n_words, matches = brute_force.find_license_names(text)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:5] == (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_notice_matching_allows_variation_but_requires_key_phrases(spark):
    texts = [
        "Intro. Permission is hereby granted, free of charge, to any person obtaining a copy",
        "Permission is hereby granted, entirely free of charge, to any person who holds a copy",
        "Permission is hereby granted, free from charge, to any person obtaining a copy",
        "Permission is hereby granted, free of charge",
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    rows = sorted(scanned_df.collect())
    [exact], [fuzzy], altered_key_phrase, truncated = (
        row.licenses.notices for row in rows
    )
    assert (exact.label, exact.start, exact.score) == ("mit", 1, 1.0)
    assert fuzzy.label == "mit" and 0.7 < fuzzy.score < 1
    assert altered_key_phrase == truncated == []
    assert preserves_conflicting_columns(rows) and not uses_python_udf(scanned_df)


def test_empty_corpus_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            make_documents_df(spark, []), [LicenseTemplate("vague", "do as you like")]
        )
