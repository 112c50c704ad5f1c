"""Tests for expanding conversations into prefix-target training examples. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit, regexp_count

from ledgerfold.llm import chat
from tests.llm import brute_force
from tests.llm.support import uses_python_udf, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def test_examples_include_prior_turns_and_limit_loss_to_target_reply(spark):
    turns = [
        (1, 3, "assistant", "Four"),
        (1, 0, "user", "One"),
        (1, 1, "assistant", "Two"),
        (1, 2, "user", "Three"),
    ]
    examples_df = chat.build_prefix_examples(
        spark.createDataFrame([*turns, (1, 4, "user", "Five")], SCHEMA)
    )
    first = "### user: One</turn>\n### assistant: Two</turn>\n"
    second = first + "### user: Three</turn>\n### assistant: Four</turn>\n"
    actual = [
        (row.text, row.text[row.loss_start : row.loss_end])
        for row in sorted(examples_df.collect())
    ]
    assert actual == [(first, "Two"), (second, "Four")]
    assert not uses_python_udf(examples_df)


@pytest.mark.parametrize("turns_per_task", [3, 1000])
def test_adversarial_and_edge_case_turns_round_trip(spark, turns_per_task):
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(
            rng.choices(
                ["#", "### ", "\\", "</turn>", "\n", ": ", "<", "/", "é🙂", "$1", "\r"],
                k=7,
            )
        )

    turns = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(8)]),
            rng.choice(
                ["user", "assistant", "assistant", None, make_adversarial_text()]
            ),
            rng.choice([None, "", make_adversarial_text(), make_adversarial_text()]),
        )
        for _ in range(300)
    ]
    turns += [*turns[:20], (99, 0, "assistant", "long " * 100_000)]
    turns_df = with_conflicting_columns(spark.createDataFrame(turns, SCHEMA))
    examples_df = chat.build_prefix_examples(
        turns_df, keep_unanswered=True, turns_per_task=turns_per_task
    )

    def compute_digests(rows):
        full_text = "".join(f"{role}\n{text}\n" for role, text in rows)
        target_text = "".join(text for role, text in rows if role == "assistant")
        full_digest, target_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, target_text)
        )
        return len(rows), full_digest, len(target_text), target_digest

    expected = {
        conv_id: compute_digests(rows)
        for conv_id, rows in brute_force.group_conversations(turns).items()
    }
    assert {
        row.conv_id: row[1:5]
        for row in chat.summarize_round_trip(examples_df).collect()
    } == expected
    assert examples_df.filter(
        regexp_count("text", lit("###|</turn>")) != 2 * col("n_turns")
    ).isEmpty()


def test_empty_input_produces_no_examples(spark):
    assert (
        chat.summarize_round_trip(
            chat.build_prefix_examples(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
