"""Find duplicate hashed keys in a corpus.

A corpus yields a key every few bytes, and most keys are unique. Postings are therefore shuffled as packed binary
blocks, one row per batch and destination, and only those with a duplicate key are expanded into rows. When there are
more shards than a batch can fill, the shuffle is multi-stage: postings go to any shard in the target range, where they
are regrouped and forwarded. This keeps blocks large and per-shard load bounded at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerfold.llm.arrays import lengths_to_offsets, mix64, find_runs, to_binary_array
from ledgerfold.llm.shards import ShardLayout
from ledgerfold.llm.texts import bounded_slices

# Parallel arrays that always include ``key`` and ``doc_id``.
Postings = dict[str, np.ndarray]

POSTINGS_PER_SHARD = 1 << 19
SLICES_PER_BATCH = 16
MAX_DESTINATIONS = 1 << 12

# A key seen this often in one batch is common (a hot key). One posting goes to the key's shard as a marker and the
# rest are partitioned by document, which avoids skew even if a key appears in a third of all documents.
COMMON_KEY_THRESHOLD = 6
_PLAIN, _HERALD, _DEALT_OUT = range(3)

_PACKED_SCHEMA = "shard int, postings binary"


def find_duplicate_key_postings(
    docs: DataFrame,
    emit_postings: Callable[[np.ndarray, pa.Array], Postings],
    payload_types: Mapping[str, type],
    estimated_postings: int,
    process_duplicates: Callable[[Postings], pa.Table],
    schema: str,
    max_destinations: int = MAX_DESTINATIONS,
) -> DataFrame:
    """Run ``emit_postings`` on ids and texts, and pass the postings with a duplicate key to ``process_duplicates``.

    ``estimated_postings`` is the approximate total number of postings. ``payload_types`` gives the types of the fields
    other than ``key`` and ``doc_id``. ``process_duplicates`` receives an extra field, ``common``, which is the same
    for all postings of a key. If it is false, all postings of that key arrive in a single call.

    Keys are truncated to their shard id plus 32 bits. Equal keys stay equal, so there are no false negatives, but about
    one posting in ten thousand is a false positive from a hash collision. Callers must verify the results.
    """
    shards = ShardLayout.holding(
        docs.sparkSession, estimated_postings, POSTINGS_PER_SHARD
    )
    widths = _shard_range_widths(shards.count, max_destinations)
    record_dtype = np.dtype(
        [
            ("key", np.uint64),
            ("doc_id", np.int64),
            *payload_types.items(),
            ("role", np.uint8),
        ]
    )

    def to_records(postings: Postings) -> np.ndarray:
        records = np.zeros(len(postings["key"]), record_dtype)
        for name, values in {
            **postings,
            "key": mix64(postings["key"]) % (shards.count << 32),
        }.items():
            records[name] = values
        return records

    def emit_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        emitted = (
            to_records(
                emit_postings(
                    batch["doc_id"][row_slice].to_numpy(), batch["text"][row_slice]
                )
            )
            for batch in batches
            for row_slice in bounded_slices(batch["text"])
        )
        for records in map(np.concatenate, batched(emitted, SLICES_PER_BATCH)):
            yield from _partition_records(
                records, range(shards.count), widths[0]
            ).to_batches()

    def add_shuffle_stage(packed: DataFrame, width: int, next_width: int) -> DataFrame:
        def repartition_shard(shard: pa.Table) -> pa.Table:
            range_start = shard["shard"][0].as_py() // width * width
            return _partition_records(
                _unpack_records(shard, record_dtype),
                range(range_start, min(range_start + width, shards.count)),
                next_width,
            )

        return shards.apply(packed, repartition_shard, _PACKED_SCHEMA)

    # Sort so that a retried task forms the same batches and therefore partitions its postings deterministically.
    packed = (
        docs.select("doc_id", "text")
        .sortWithinPartitions("doc_id")
        .mapInArrow(emit_and_partition, _PACKED_SCHEMA)
    )
    for width, next_width in pairwise(widths):
        packed = add_shuffle_stage(packed, width, next_width)
    return shards.apply(
        packed,
        lambda shard: process_duplicates(
            _select_duplicate_keys(_unpack_records(shard, record_dtype))
        ),
        schema,
    )


def take(postings: Postings, indices: np.ndarray) -> Postings:
    """Return the postings at ``indices``."""
    return {name: values[indices] for name, values in postings.items()}


def _shard_range_widths(n_shards: int, max_destinations: int) -> list[int]:
    """Return the width of the destination shard ranges for each shuffle stage. The last width is 1."""
    n_stages = max(math.ceil(math.log(n_shards, max_destinations)), 1)
    fan_out = math.ceil(n_shards ** (1 / n_stages))
    return [fan_out**remaining for remaining in reversed(range(n_stages))]


def _partition_records(records: np.ndarray, shards: range, width: int) -> pa.Table:
    """Pack records into one block per range of ``width`` shards, and assign each block to a shard in its range."""
    _mark_common_keys(records)
    shard_offsets = (records["key"] >> 32).view(np.int64) - shards.start
    is_routed_by_doc = records["role"] == _DEALT_OUT
    shard_offsets[is_routed_by_doc] = mix64(records["doc_id"][is_routed_by_doc]) % len(
        shards
    )

    destinations = shard_offsets // width
    order = np.argsort(
        destinations.astype(np.min_scalar_type(len(shards) // width)), kind="stable"
    )
    starts, counts = find_runs(destinations[order])
    first_records = records.take(order[starts])
    range_starts = shards.start + destinations[order[starts]] * width
    block_hashes = (
        mix64(first_records["key"] + mix64(first_records["doc_id"])) >> 1
    ).view(np.int64)
    shard_ids = range_starts + block_hashes % np.minimum(
        width, shards.stop - range_starts
    )
    return pa.table(
        {
            "shard": shard_ids.astype(np.int32),
            "postings": _pack_records(records.take(order), lengths_to_offsets(counts)),
        }
    )


def _mark_common_keys(records: np.ndarray) -> None:
    key_routed_indices = np.flatnonzero(records["role"] != _DEALT_OUT)
    keys = records["key"][key_routed_indices]
    order = np.argsort(keys)
    sorted_indices, (starts, counts) = key_routed_indices[order], find_runs(keys[order])
    is_common = counts >= COMMON_KEY_THRESHOLD
    records["role"][sorted_indices[np.repeat(is_common, counts)]] = _DEALT_OUT
    records["role"][np.minimum.reduceat(sorted_indices, starts)[is_common]] = _HERALD


def _pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack records into blocks, transposing each into byte planes in place so low-entropy bytes compress well."""
    byte_matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    for start, end in pairwise(offsets.tolist()):
        byte_matrix[start:end] = byte_matrix[start:end].T.reshape(-1, records.itemsize)
    return to_binary_array(byte_matrix.ravel(), offsets * records.itemsize)


def _unpack_records(shard: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Unpack a shard's records in a deterministic order, regardless of the order in which its blocks arrived."""
    blocks = sorted(shard["postings"].to_pylist())
    byte_planes = np.concatenate(
        [
            np.frombuffer(block, np.uint8).reshape(record_dtype.itemsize, -1)
            for block in blocks
        ],
        axis=1,
    )
    return byte_planes.T.flatten().view(record_dtype)


def _select_duplicate_keys(records: np.ndarray) -> Postings:
    keys = records["key"].copy()
    order = np.argsort(keys)
    starts, counts = find_runs(keys[order])
    is_common = np.repeat(
        np.logical_or.reduceat((records["role"] != _PLAIN)[order], starts), counts
    )
    is_duplicate = is_common | np.repeat(counts > 1, counts)
    fields = {name: records[name] for name in records.dtype.names if name != "role"}
    return {**take(fields, order[is_duplicate]), "common": is_common[is_duplicate]}
