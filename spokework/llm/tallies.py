"""Exact counts of integer keys, shuffled in compressed blocks rather than one row per key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokework.llm.arrays import run_start_mask, record_batch, group_sorted_batches

# Distinct keys in ascending order, and their counts.
Tally = tuple[np.ndarray, np.ndarray]

BLOCKS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "size": pa.int64(), "data": pa.binary()}
)

_BUFFERED_KEYS = 1 << 20


def merge_tallies(tallies: list[Tally]) -> Tally:
    """Merge `tallies` by summing the counts for each key. Input keys need not be sorted."""
    keys, counts = map(np.concatenate, zip(*tallies))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.add.reduceat(counts[order], starts)


def buffer_tallies(tallies: Iterable[Tally]) -> Iterator[Tally]:
    """Buffer and merge consecutive `tallies` into chunks large enough to pack efficiently."""
    buffer, num_keys = [], 0
    for tally in tallies:
        buffer.append(tally)
        num_keys += len(tally[0])
        if num_keys >= _BUFFERED_KEYS:
            merged = merge_tallies(buffer)
            buffer = []
            num_keys = 0
            yield merged
    if num_keys:
        yield merge_tallies(buffer)


def pack_tally(
    keys: np.ndarray, counts: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    """Serialise a non-empty tally as one compressed block per bucket, given each key's bucket."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    codec, sizes, blocks = pa.Codec("zstd"), [], []
    for indices in np.split(order, starts[1:]):
        values = np.concatenate([keys[indices], counts[indices]])
        values[1 : len(indices)] -= keys[indices[:-1]]
        sizes.append(values.nbytes)
        # Key deltas and counts are small, so grouping bytes by significance improves compression.
        blocks.append(
            codec.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), True)
        )
    bucket_ids = buckets[order[starts]].astype(np.int64)
    return record_batch(BLOCKS_SCHEMA, bucket=bucket_ids, size=sizes, data=blocks)


def partition_by_bucket(blocks: DataFrame) -> DataFrame:
    """Repartition and sort blocks by bucket, as required by `sum_by_bucket`."""
    return blocks.repartition("bucket").sortWithinPartitions("bucket")


def sum_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[Tally]:
    """Yield one merged tally per bucket. Memory scales with distinct keys, not block count."""
    for group in group_sorted_batches(batches, "bucket"):
        tallies = buffer_tallies(_unpack_tallies(group))
        total = next(tallies)
        for tally in tallies:
            total = merge_tallies([total, tally])
        yield total


def _unpack_tallies(batches: Iterable[pa.RecordBatch]) -> Iterator[Tally]:
    codec = pa.Codec("zstd")
    for batch in batches:
        for size, data in zip(batch["size"].to_pylist(), batch["data"].to_pylist()):
            byte_planes = np.frombuffer(codec.decompress(data, size), np.uint8).reshape(
                8, -1
            )
            deltas, counts = byte_planes.T.copy().view(np.int64).reshape(2, -1)
            yield deltas.cumsum(), counts
