"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  Words",
    "\x00\x00 nul",
    "naïve 日本語 🙂 İK\u00a0x",
    "a" * 3000,
]

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "spans",
    "plan",
    "draw",
    "key",
    "count",
    "index",
    "start",
    "tokens",
    "root",
    "a.b",
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ré", "bo", "vu", "shi")


def words(word_count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
