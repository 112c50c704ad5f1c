"""Turning conversations into training examples by prefix-target expansion, with built-in functions only.

Every assistant turn becomes an example of its own: all earlier turns are its context, and only that reply is under
the loss. A turn is written as ``### role: text</turn>`` and a line feed. Inside roles and texts, a backslash goes
before each character that could form a marker, so no text can forge a turn and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from ledgerfold.llm.corpus import get_shuffle_partitions
from ledgerfold.llm.expressions import null_to_empty

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

_UNSAFE_IN_TEXT = r"[\\#]|(?<=<)/"
_UNSAFE_IN_ROLE = rf"{_UNSAFE_IN_TEXT}|\x20"


def build_prefix_examples(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_task: int = 1000,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example for each turn of ``target_role``.

    An example has ``conv_id``, ``n_turns``, its ``text``, the code points ``loss_start`` to ``loss_end`` (exclusive)
    of the reply, and ``is_whole``, which says that it reaches the end of its conversation. With ``keep_unanswered``, a
    conversation that does not end in a reply gets one more example with an empty loss span, so that no turn is lost.

    A null role or text is empty. Turns are ordered by number with null last, then by role and text; repeated rows are
    repeated turns. Rows without a ``conv_id`` belong to no conversation and are left out, and other columns are
    ignored.

    The turns are shuffled once. A task holds one conversation at a time, which is the size of its last example, and
    streams the examples. Those of a conversation with more than ``turns_per_task`` turns are made by several tasks.
    """
    n_turns = col("index") + 1
    is_reply = col("role") == target_role
    is_whole = n_turns == size("written")
    examples = (
        _group_conversations(turns, turns_per_task)
        .select(
            "conv_id", "written", "first", posexplode("roles").alias("offset", "role")
        )
        .withColumn("index", col("first") + col("offset"))
        .filter(is_reply | (is_whole & lit(keep_unanswered)))
        .withColumn("text", concat_ws("", F.slice("written", 1, n_turns)))
    )
    reply_chars = (
        length(get("written", "index"))
        - length(_format_header(col("role")))
        - len(TURN_END)
    )
    loss_end = length("text") - len(TURN_END)
    return examples.select(
        "conv_id",
        n_turns.alias("n_turns"),
        "text",
        (loss_end - when(is_reply, reply_chars).otherwise(0)).alias("loss_start"),
        loss_end.alias("loss_end"),
        is_whole.alias("is_whole"),
    )


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of an example, as they were before formatting."""

    def parsed(written: Column) -> Column:
        parts = split(substr(written, lit(len(TURN_START) + 1)), ROLE_END, 2)
        return struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(text, TURN_END), ""), parsed)


def extract_trainable_text() -> Column:
    """The text under an example's loss span, as it was before formatting."""
    return _unescape(
        substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def summarize_round_trip(examples: DataFrame) -> DataFrame:
    """Sizes and digests of each conversation, taken from its examples alone, to prove that formatting lost nothing.

    The examples must have been made with ``keep_unanswered``.
    """
    parsed = examples.select(
        "conv_id",
        length("text").alias("chars"),
        struct("n_turns", extract_trainable_text().alias("text")).alias("reply"),
        when(col("is_whole"), parse_turns(col("text"))).alias("turns"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        concat_ws("", sort_array(collect_list("reply"))["text"]).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _group_conversations(turns: DataFrame, turns_per_task: int) -> DataFrame:
    """Each conversation's ``written`` turns, with the ``roles`` of those from ``first`` on that the row expands."""
    grouped = turns.filter("conv_id IS NOT NULL").groupBy("conv_id")
    turn = struct(
        isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    whole = grouped.agg(sort_array(collect_list(turn)).alias("turns")).select(
        "conv_id",
        transform("turns", _format_turn).alias("written"),
        col("turns.role").alias("roles"),
    )
    if grouped.count().filter(col("count") > turns_per_task).isEmpty():
        return whole.withColumn("first", lit(0))

    is_long = size("roles") > turns_per_task
    firsts = sequence(lit(0), size("roles") - 1, lit(turns_per_task))
    parts = whole.filter(is_long).withColumn("first", explode(firsts))
    spread = parts.repartition(
        get_shuffle_partitions(turns.sparkSession), "conv_id", "first"
    )
    sliced = spread.withColumn(
        "roles", F.slice("roles", col("first") + 1, turns_per_task)
    )
    return whole.filter(~is_long).withColumn("first", lit(0)).unionByName(sliced)


def _format_turn(turn: Column) -> Column:
    return concat(
        _format_header(turn["role"]),
        _escape(turn["text"], _UNSAFE_IN_TEXT),
        lit(TURN_END),
    )


def _format_header(role: Column) -> Column:
    return concat(lit(TURN_START), _escape(role, _UNSAFE_IN_ROLE), lit(ROLE_END))


def _escape(text: Column, unsafe: str) -> Column:
    return regexp_replace(text, unsafe, r"\\$0")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")
