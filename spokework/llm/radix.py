"""Executor-side steps of a distributed radix sort of suffixes, limited to a fixed byte window.

Shuffling each suffix with its own copy of the window would multiply the corpus size by the window
length. Instead, a suffix's leading radix digit is its anchor (minimizer): the substring of its
window with the lowest hash. Equal windows have equal anchors, and adjacent suffixes usually do too,
so they are shuffled together as one run of text. Within a bucket, the digits are the window bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from spokework.llm.arrays import (
    binary_array,
    byte_lengths,
    run_start_mask,
    flat_bytes,
    duplicate_indices,
    concat_ranges,
    mix64,
    segment_offsets,
    slice_by_size,
    record_batch,
    segment_ids,
    group_sorted_batches,
)

LOCATION_COLUMNS = ("doc_id", "variant", "start")
COUNTS_SCHEMA = pa.schema({"bucket": pa.int64(), "suffixes": pa.int64()})
# A block holds the compressed runs that one task sends to one bucket in a single flush.
BLOCKS_SCHEMA = pa.schema(
    [*COUNTS_SCHEMA, ("places", pa.binary()), ("data", pa.binary())]
)
SPANS_AND_BLOCKS_SCHEMA = pa.schema(
    [*BLOCKS_SCHEMA, *((name, pa.int64()) for name in (*LOCATION_COLUMNS, "end"))]
)

_RUN_SUFFIXES = 48
_CHUNK_BYTES = 1 << 16
_BUFFERED_BYTES = 24 << 20
_UNPACKED_SUFFIXES = 1 << 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class RadixPass(NamedTuple):
    """Settings for one distributed pass, which splits a bucket into `fan` partitions.

    The partition key is an anchor of `anchor` bytes. Only the partitions whose id modulo `waves`
    equals `wave` are processed.
    """

    window: int
    anchor: int
    fan: int
    wave: int = 0
    waves: int = 1


class Runs(NamedTuple):
    """Contiguous text segments, each representing the suffixes whose windows it fully contains."""

    places: np.ndarray
    data: pa.Array

    def take(self, indices: np.ndarray) -> Runs:
        return Runs(self.places[indices], self.data.take(indices))


def count_suffixes(
    batches: Iterable[pa.RecordBatch], digit: RadixPass
) -> Iterator[pa.RecordBatch]:
    """Count the suffixes of the text chunks in `batches` per first-pass bucket."""
    counts = np.zeros(digit.fan, np.int64)
    for runs in _chunk_runs(map(_batch_to_runs, batches)):
        _, suffix_counts, partition_ids = _split_by_anchor(runs, digit, 0)
        np.add.at(counts, partition_ids, suffix_counts)
    non_empty = np.flatnonzero(counts)
    yield record_batch(
        COUNTS_SCHEMA, bucket=_bucket(0, non_empty), suffixes=counts[non_empty]
    )


def deal_suffixes(
    batches: Iterable[pa.RecordBatch], digit: RadixPass
) -> Iterator[pa.RecordBatch]:
    """Partition the suffixes of the text chunks in `batches` into blocks by first-pass bucket."""
    return _partition_runs(map(_batch_to_runs, batches), digit, 0, BLOCKS_SCHEMA)


def sort_buckets(
    batches: Iterable[pa.RecordBatch], digit: RadixPass
) -> Iterator[pa.RecordBatch]:
    """Sort each bucket and yield the spans that duplicate text from a document with a smaller id.

    The input blocks must be sorted by `lane`. A lane is either a whole bucket or a slice of an
    oversized (`overfull`) one, which is repartitioned using `digit` instead of being sorted.
    """
    for lane_batches in group_sorted_batches(batches, "lane"):
        first_batch = next(lane_batches)
        stream = (
            _unpack_blocks(blocks[chunk])
            for blocks in chain([first_batch], lane_batches)
            for chunk in slice_by_size(
                blocks["suffixes"].to_numpy(), _UNPACKED_SUFFIXES
            )
        )
        spans: list[pa.RecordBatch] = []
        if first_batch["overfull"][0].as_py():
            deduplicated = (_deduplicate_runs(runs, spans) for runs in stream)
            yield from _partition_runs(
                deduplicated,
                digit,
                first_batch["bucket"][0].as_py(),
                SPANS_AND_BLOCKS_SCHEMA,
            )
        else:
            run_buffer: list[Runs] = []
            for runs in stream:
                run_buffer = [
                    _deduplicate_runs(_concat_runs([*run_buffer, runs]), spans)
                ]
            spans.append(_find_repeated_spans(run_buffer[0], digit.window))
        yield from spans


def group_equal_windows(
    data: np.ndarray, suffixes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort `suffixes` of `data` by their first `window` bytes using an MSD radix sort.

    A suffix left in a singleton group after a pass cannot be a duplicate and is dropped. Returns
    the remaining suffixes in order, with ascending group ids that are equal for equal windows.
    """
    prefixes = _uint64_windows(data)
    group_ids = np.zeros(len(suffixes), np.uint64)
    depth = 0
    while depth < window and len(suffixes):
        width = min((64 - int(group_ids[-1]).bit_length()) // 8, window - depth)
        keys = (
            group_ids << 8 * width
            | prefixes[suffixes + depth].byteswap() >> 64 - 8 * width
        )
        order = np.argsort(keys)
        is_first = run_start_mask(keys[order])
        tied = duplicate_indices(is_first)
        suffixes = suffixes[order[tied]]
        group_ids = np.cumsum(is_first[tied], dtype=np.uint64)
        depth += width
    return suffixes, group_ids.astype(np.int64)


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8 bytes at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _batch_to_runs(batch: pa.RecordBatch) -> Runs:
    locations = np.column_stack([batch[name].to_numpy() for name in LOCATION_COLUMNS])
    return Runs(locations, batch["data"].cast(pa.large_binary()))


def _concat_runs(chunks: Sequence[Runs]) -> Runs:
    locations, data = zip(*chunks)
    return (
        chunks[0]
        if len(chunks) == 1
        else Runs(np.concatenate(locations), pa.concat_arrays(data))
    )


def _chunk_runs(stream: Iterable[Runs]) -> Iterator[Runs]:
    for runs in stream:
        for chunk in slice_by_size(byte_lengths(runs.data), _CHUNK_BYTES):
            yield Runs(runs.places[chunk], runs.data[chunk])


def _bucket(parent: int, partition_ids: np.ndarray) -> np.ndarray:
    """Return child bucket ids for `parent`. Buckets whose ids collide are sorted together."""
    return (mix64(parent + 1) >> 2) + partition_ids


def _split_by_anchor(
    runs: Runs, digit: RadixPass, parent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, suffix count and partition id of each run of suffixes sharing an anchor."""
    prefixes = _uint64_windows(flat_bytes(runs.data)).copy()
    n_anchors = len(prefixes) - digit.anchor + 1
    min_hashes = np.zeros(n_anchors, np.uint64)
    for pos in range(0, digit.anchor, 8):
        min_hashes ^= (
            prefixes[pos : pos + n_anchors] & (1 << 8 * min(8, digit.anchor - pos)) - 1
        )
        min_hashes *= _HASH_MULTIPLIER
    n_seen = 1
    n_candidates = digit.window - digit.anchor + 1
    while step := min(n_seen, n_candidates - n_seen):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_seen = n_seen + step

    offsets = segment_offsets(byte_lengths(runs.data))
    valid_ends = offsets[1:] - digit.window + 1
    is_boundary = np.append(run_start_mask(min_hashes), True)
    is_boundary[offsets[:-1]] = is_boundary[valid_ends] = True
    bounds = np.flatnonzero(is_boundary)
    is_valid = (
        bounds[:-1] < valid_ends[np.searchsorted(offsets, bounds[:-1], "right") - 1]
    )
    starts = bounds[:-1][is_valid]
    ends = bounds[1:][is_valid]

    # Periodic text keeps the same anchor over long spans. Splitting it into fixed-size runs
    # produces duplicates that only need to be sorted once.
    n_splits = -((starts - ends) // _RUN_SUFFIXES)
    starts = np.repeat(starts, n_splits) + _RUN_SUFFIXES * concat_ranges(0, n_splits)
    suffix_counts = np.minimum(np.repeat(ends, n_splits) - starts, _RUN_SUFFIXES)
    partition_ids = (mix64(min_hashes[starts] ^ parent) % digit.fan).astype(np.uint16)
    in_wave = partition_ids % digit.waves == digit.wave
    return starts[in_wave], suffix_counts[in_wave], partition_ids[in_wave]


def _partition_runs(
    stream: Iterable[Runs], digit: RadixPass, parent: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    positions = np.arange(_RUN_SUFFIXES + digit.window - 1, dtype=np.int32)
    run_buffer, id_buffer, buffered_bytes = [], [], 0
    for runs in _chunk_runs(stream):
        starts, suffix_counts, partition_ids = _split_by_anchor(runs, digit, parent)
        offsets = segment_offsets(byte_lengths(runs.data))
        lengths = suffix_counts + digit.window - 1
        source_indices = np.searchsorted(offsets, starts, "right") - 1
        locations = runs.places[source_indices]
        locations[:, 2] += starts - offsets[source_indices]
        padded = np.concatenate(
            [flat_bytes(runs.data), np.zeros(len(positions), np.uint8)]
        )
        data = sliding_window_view(padded, len(positions))[starts][
            positions < np.int32(lengths)[:, None]
        ]
        run_buffer.append(Runs(locations, binary_array(data, lengths)))
        id_buffer.append(partition_ids)
        buffered_bytes += data.nbytes
        if buffered_bytes >= _BUFFERED_BYTES:
            yield record_batch(
                schema, **_pack_blocks(run_buffer, id_buffer, parent, digit.window)
            )
            buffered_bytes = 0
    if run_buffer:
        yield record_batch(
            schema, **_pack_blocks(run_buffer, id_buffer, parent, digit.window)
        )


def _pack_blocks(
    run_buffer: list[Runs], id_buffer: list[np.ndarray], parent: int, window: int
) -> dict:
    """Return the columns for one compressed block per partition. Clears both buffers in place."""
    runs = _concat_runs(run_buffer)
    partition_ids = np.concatenate(id_buffer)
    del run_buffer[:], id_buffer[:]
    order = np.argsort(partition_ids, kind="stable")
    runs = runs.take(order)
    partition_ids = partition_ids[order].astype(np.int64)
    lengths = byte_lengths(runs.data)
    data = flat_bytes(runs.data)
    offsets = segment_offsets(lengths)
    block_starts = np.flatnonzero(run_start_mask(partition_ids))
    block_bounds = list(
        zip(block_starts.tolist(), [*block_starts[1:].tolist(), len(partition_ids)])
    )
    # Integers compress much better when transposed into byte planes than when stored sequentially.
    metadata = np.column_stack([runs.places, lengths]).view(np.uint8)
    compress = zstandard.ZstdCompressor(level=1).compress
    return {
        "bucket": _bucket(parent, partition_ids[block_starts]),
        "suffixes": np.add.reduceat(lengths - window + 1, block_starts),
        "places": [
            compress(metadata[start:end].T.tobytes()) for start, end in block_bounds
        ],
        "data": [
            compress(data[offsets[start] : offsets[end]]) for start, end in block_bounds
        ],
    }


def _unpack_blocks(blocks: pa.RecordBatch) -> Runs:
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(block), np.uint8).reshape(
            8 * (len(LOCATION_COLUMNS) + 1), -1
        )
        for block in blocks["places"].to_pylist()
    ]
    metadata = np.ascontiguousarray(np.hstack(byte_planes).T).view(np.int64)
    data = np.frombuffer(
        b"".join(map(decompress, blocks["data"].to_pylist())), np.uint8
    )
    return Runs(metadata[:, :-1], binary_array(data, metadata[:, -1]))


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum of `values` within its group."""
    group_mins = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def _build_span_batch(
    locations: np.ndarray, start: np.ndarray | int, end: np.ndarray
) -> pa.RecordBatch:
    doc_id, variant, offset = locations.T
    return record_batch(
        SPANS_AND_BLOCKS_SCHEMA,
        doc_id=doc_id,
        variant=variant,
        start=offset + start,
        end=offset + end,
    )


def _deduplicate_runs(runs: Runs, spans: list[pa.RecordBatch]) -> Runs:
    """Drop runs that exactly match a run from an earlier document and append them to `spans`."""
    doc_id = runs.places[:, 0]
    is_duplicate = doc_id > _min_per_group(
        runs.data.dictionary_encode().indices.to_numpy(), doc_id
    )
    spans.append(
        _build_span_batch(
            runs.places[is_duplicate], 0, byte_lengths(runs.data)[is_duplicate]
        )
    )
    return runs.take(np.flatnonzero(~is_duplicate))


def _find_repeated_spans(runs: Runs, window: int) -> pa.RecordBatch:
    """Sort a bucket and return its repeated spans. Identical runs must come from one document."""
    encoded = runs.data.dictionary_encode()
    run_codes = encoded.indices.to_numpy()
    lengths = byte_lengths(encoded.dictionary)
    doc_id_by_code = np.zeros(len(lengths), np.int64)
    offsets = segment_offsets(lengths)
    doc_id_by_code[run_codes] = runs.places[:, 0]

    starts = concat_ranges(offsets[:-1], lengths - window + 1)
    suffixes, group_ids = group_equal_windows(
        flat_bytes(encoded.dictionary), starts, window
    )
    doc_id = doc_id_by_code[np.searchsorted(offsets, suffixes, "right") - 1]
    repeated = np.sort(suffixes[doc_id > _min_per_group(group_ids, doc_id)])

    # Merge a run's consecutive repeated suffixes into one span, emitted for every copy of that run.
    suffix_codes = np.searchsorted(offsets, repeated, "right") - 1
    first_indices = np.flatnonzero(
        run_start_mask(repeated - np.arange(len(repeated)))
        | run_start_mask(suffix_codes)
    )
    start = repeated[first_indices] - offsets[suffix_codes[first_indices]]
    end = start + np.diff(first_indices, append=len(repeated)) + window - 1
    span_counts = np.bincount(suffix_codes[first_indices], minlength=len(lengths))
    span_ids = concat_ranges(
        segment_offsets(span_counts)[run_codes], span_counts[run_codes]
    )
    return _build_span_batch(
        runs.places[segment_ids(span_counts[run_codes])], start[span_ids], end[span_ids]
    )
