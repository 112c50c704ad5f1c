"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window is a substring of a given length. Identical windows must reach the same suffix array, without building one
over the whole corpus:

1. Compute each window's anchor (minimizer): the minimum hash of its fixed-length substrings. Identical windows have the
   same anchor and adjacent windows usually share one, so a few postings identify all candidate duplicates.
2. Give each candidate a partition key, ``home``, based on its anchor's first occurrence. A copied span of text has the
   same partition key throughout, so it is shuffled as a single passage.
3. Build a suffix array over the passages in each shard. The longest common prefix (LCP) array identifies identical
   windows, and all but the first occurrence are duplicates.
4. Salt partition keys that are too large for one shard. The first occurrences within each of their shards are then
   deduplicated globally by a 128-bit digest.

The texts are shuffled once, by document, both to extract passages and later to remove duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerfold.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    from_binary_array,
    mix64,
    find_runs,
)
from ledgerfold.llm.corpus import deduplicate_by_id
from ledgerfold.llm.expressions import bind, null_to_empty
from ledgerfold.llm.postings import Postings, find_duplicate_key_postings, take
from ledgerfold.llm.shards import LOW_FOOTPRINT_CONF, ShardLayout
from ledgerfold.llm.suffix_array import build_lcp_array, build_suffix_array
from ledgerfold.operators.joins import lookup
from ledgerfold.session import session_defaults
from ledgerfold.workspace import materialize

WINDOW_BYTES = 100
SHARD_BYTES = 1 << 18

_ANCHOR_BYTES = 32

# Per-passage overhead in bytes, added when salting a partition key so that no split gets too many short passages.
_PASSAGE_COST = 400

# Number of windows per block when hashing long texts and splitting them into passages.
_BLOCK_SIZE = 1 << 15

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then start offset, and never cross documents. Returns ``doc_id``,
    ``n_bytes``, the maximal ``removed`` spans (end-exclusive), and the ``kept`` bytes, which may not be valid UTF-8.
    Null texts are treated as empty. Rows are deduplicated by id, keeping the greatest text. Rows with a null id and
    all other columns are ignored. ``shard_bytes`` does not affect the result.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    )
    texts = docs.select("doc_id", col("text").cast("binary").alias("bytes"))

    with session_defaults(docs.sparkSession, LOW_FOOTPRINT_CONF):
        passages = materialize(_find_candidate_passages(docs, length))
    passages = passages.withColumn("size", col("end") - col("start") + (length - 1))
    shards = ShardLayout.holding(
        docs.sparkSession, passages.agg(F.sum("size")).first()[0] or 0, shard_bytes
    )
    shard_results = shards.apply(
        _with_passage_bytes(texts, _with_shards(passages, shards, shard_bytes)),
        lambda shard: _find_shard_duplicates(shard, length),
        "doc_id long, start int, end int, digest binary",
    )
    duplicate_spans = _merge_spans(
        _drop_first_occurrences(shard_results).withColumn(
            "end", col("end") + (length - 1)
        )
    )
    spans = duplicate_spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )

    removed = coalesce("spans", array().cast(_SPANS_TYPE))
    return texts.join(spans, "doc_id", "left").select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        bind(col("bytes"), lambda data: _remove_spans(data, removed)).alias("kept"),
    )


def _find_candidate_passages(docs: DataFrame, length: int) -> DataFrame:
    """Return ``[start, end)`` runs of windows that have duplicated anchors and share a partition key (``home``)."""
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    candidates = find_duplicate_key_postings(
        docs,
        lambda ids, texts: _emit_anchor_postings(ids, texts, length),
        {"start": np.int32, "end": np.int32},
        2 * n_bytes // (length - _anchor_bytes(length) + 2),
        _with_partition_keys,
        "doc_id long, start int, end int, home long",
    )
    return _merge_spans(
        candidates.withColumn("block", expr(f"start div {_BLOCK_SIZE}")),
        "block",
        "home",
    ).drop("block")


def _anchor_bytes(length: int) -> int:
    return min(_ANCHOR_BYTES, length // 8 * 8)


def _find_anchor_changes(
    data: np.ndarray, text_starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows sharing an anchor. Every text starts a new run.

    A run whose anchor recurs may contain duplicates of its own windows, so it is split in two to emit the anchor twice.
    """
    anchor_bytes = _anchor_bytes(length)
    word_hashes = mix64(sliding_uint64(data))
    hashes = np.zeros(len(data) - anchor_bytes + 1, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + len(hashes)]
    anchors, width = hashes, 1
    while step := min(width, length - anchor_bytes + 1 - width):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    is_change = np.append(True, anchors[1:] != anchors[:-1])
    is_change[text_starts[(text_starts >= 0) & (text_starts < len(anchors))]] = True
    candidates = np.flatnonzero(
        is_change | (anchors == hashes[length - anchor_bytes :])
    )
    starts = candidates[is_change[candidates] | np.roll(is_change[candidates], 1)]
    return starts, anchors[starts]


def _emit_anchor_postings(ids: np.ndarray, texts: pa.Array, length: int) -> Postings:
    """Emit one posting for each run of windows that share an anchor within a text."""
    data, offsets = from_binary_array(texts)
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(data) - length + 1, _BLOCK_SIZE):
        starts, keys = _find_anchor_changes(
            data[offset : offset + _BLOCK_SIZE + length - 1], offsets - offset, length
        )
        changes.append(starts + offset)
        anchors.append(keys)
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)

    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([changes, window_ends]))
    starts, ends = boundaries[:-1], boundaries[1:]
    text_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_valid = (starts < ends) & (starts < window_ends[text_idx])
    starts = starts[is_valid]
    ends = ends[is_valid]
    text_idx = text_idx[is_valid]
    keys = anchors[np.searchsorted(changes, starts, "right") - 1]
    return {
        "key": keys,
        "doc_id": ids[text_idx],
        "start": starts - offsets[text_idx],
        "end": ends - offsets[text_idx],
    }


def _with_partition_keys(repeated: Postings) -> pa.Table:
    """Add a partition key (``home``) based on each anchor's first occurrence.

    Postings of a common anchor are not co-located, so they use the anchor itself as the key.
    """
    repeated = take(
        repeated, np.lexsort((repeated["start"], repeated["doc_id"], repeated["key"]))
    )
    run_starts, counts = find_runs(repeated["key"])
    origin_keys = mix64(repeated["doc_id"][run_starts]) + (
        repeated["start"][run_starts] // _BLOCK_SIZE
    ).astype(np.uint64)
    partition_keys = np.where(
        repeated["common"], repeated["key"], np.repeat(origin_keys, counts)
    )
    return pa.table({**repeated, "home": partition_keys.view(np.int64)}).drop_columns(
        ["key", "common"]
    )


def _merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge adjacent or overlapping spans within each document. Spans must not be nested."""
    window = Window.partitionBy("doc_id", *group_cols).orderBy("start")
    is_run_start = coalesce(col("start") > lag("end").over(window), lit(True))
    runs = spans.withColumn(
        "run",
        F.sum(is_run_start.cast("int")).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    merged = runs.groupBy("doc_id", *group_cols, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.drop("run")


def _with_shards(
    passages: DataFrame, shards: ShardLayout, shard_bytes: int
) -> DataFrame:
    """Add each passage's ``shard`` and an ``is_split`` flag for partition keys salted across several shards."""
    n_splits = ceil(F.sum(col("size") + _PASSAGE_COST) / shard_bytes)
    hot_keys = passages.groupBy("home").agg(n_splits.alias("parts")).filter("parts > 1")
    shard = pmod(
        xxhash64("home", pmod(xxhash64("doc_id", "start"), "parts")), lit(shards.count)
    )
    return lookup(passages, hot_keys, ["home"]).withColumns(
        {"shard": shard.cast("int"), "is_split": isnotnull("parts")}
    )


def _with_passage_bytes(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Extract each passage's ``bytes`` from its document."""

    def extract_passages(data: Column) -> Column:
        def with_bytes(passage: Column) -> Column:
            return passage.withField(
                "bytes", substr(data, passage["start"] + 1, passage["size"])
            ).dropFields("size")

        return transform("passages", with_bytes)

    passages_by_doc = passages.groupBy("doc_id").agg(
        collect_list(struct("shard", "is_split", "start", "end", "size")).alias(
            "passages"
        )
    )
    return texts.join(passages_by_doc, "doc_id").select(
        "doc_id", inline(bind(col("bytes"), extract_passages))
    )


def _find_shard_duplicates(shard: pa.Table, length: int) -> pa.Table:
    """Return runs of duplicate windows, plus a ``digest`` row for each shard-local first occurrence under a salted key."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    # Exact copies of an earlier passage contain only duplicate windows, so exclude them to keep the sort small.
    codes = shard["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    duplicates = shard.select(["doc_id", "start", "end"]).filter(~is_first)
    passages = shard.filter(is_first)

    data, offsets = from_binary_array(passages["bytes"])
    byte_to_passage = np.repeat(np.arange(len(passages)), np.diff(offsets))
    is_window_start = np.arange(len(data)) + length <= offsets[1:][byte_to_passage]
    suffix_array = build_suffix_array(data, length)
    suffix_array = suffix_array[is_window_start[suffix_array]]
    group_starts = np.flatnonzero(build_lcp_array(data, suffix_array, length) < length)
    first_occurrences = np.minimum.reduceat(suffix_array, group_starts)
    is_duplicate = is_window_start.copy()
    is_duplicate[first_occurrences] = False

    def to_doc_spans(starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        passage_idx = byte_to_passage[starts]
        shift = passages["start"].to_numpy()[passage_idx] - offsets[passage_idx]
        start, end = ((edge + shift).astype(np.int32) for edge in (starts, ends))
        return pa.table(
            {"doc_id": passages["doc_id"].take(passage_idx), "start": start, "end": end}
        )

    edges = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    pending = first_occurrences[
        passages["is_split"].to_numpy()[byte_to_passage[first_occurrences]]
    ]
    raw = data.tobytes()
    digests = pa.array(
        (xxhash.xxh3_128_digest(raw[pos : pos + length]) for pos in pending.tolist()),
        pa.binary(),
    )
    tables = [
        to_doc_spans(pending, pending + 1).append_column("digest", digests),
        to_doc_spans(edges[::2], edges[1::2]),
        duplicates,
    ]
    return pa.concat_tables(tables, promote_options="default")


def _drop_first_occurrences(shard_results: DataFrame) -> DataFrame:
    """Drop the first occurrence of each digest. Each shard emits a given digest at most once."""
    window = Window.partitionBy(
        "digest", when(isnull("digest"), col("doc_id"))
    ).orderBy("doc_id", "start")
    ranked = shard_results.withColumn("rank", row_number().over(window))
    return ranked.filter("digest IS NULL OR rank > 1").select("doc_id", "start", "end")


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans``. The casts leave the bytes unchanged and allow a single ``concat_ws``."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substr(data, start + 1, end - start).cast("string"),
    )
    return concat_ws("", segments).cast("binary")
