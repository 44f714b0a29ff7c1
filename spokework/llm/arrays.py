"""Small NumPy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of integer or boolean `values`."""
    return np.diff(segment_offsets(values)[segment_offsets(lengths)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = segment_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def duplicate_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the indices of elements in runs longer than one, given a `run_start_mask` result."""
    is_singleton = is_run_start.copy()
    is_singleton[:-1] &= is_run_start[1:]
    return np.flatnonzero(~is_singleton)


def mix64(value):
    """Apply the SplitMix64 finaliser, a bijective hash, to an unsigned integer or array of them."""
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
    value = (value ^ value >> 27) * 0x94D049BB133111EB & 0xFFFFFFFFFFFFFFFF
    return value ^ value >> 31


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or 0 for nulls."""
    return pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)


def flat_bytes(strings: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the bytes of `strings`, which must not contain nulls."""
    binary = strings.cast(pa.large_binary())
    if not len(binary):
        return np.zeros(0, np.uint8)
    _, offsets, data = binary.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from consecutive byte segments of `data`."""
    buffers = [None, pa.py_buffer(segment_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split consecutive items into slices whose total size exceeds `limit` by at most one item."""
    starts = np.flatnonzero(
        run_start_mask(segment_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield the batch slices for each key value. Input must be sorted by integer column `key`."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            starts = np.flatnonzero(run_start_mask(keys)).tolist()
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                yield keys[start], batch[start:end]

    for _, group in groupby(iter_slices(), itemgetter(0)):
        yield map(itemgetter(1), group)


def record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch with `schema`, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
