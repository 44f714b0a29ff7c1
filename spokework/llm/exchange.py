"""Exchange clustering (Kneser and Ney 1993), distributed following Uszkoreit and Brants (2008).

Each unit (a word or a group of rare words) is moved to the class that most increases the
likelihood of a class bigram model. Bigram counts stay on the executors, in blocks that never split
a unit. Only the class assignments (one byte per unit for up to 256 classes) and the class
transition counts pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokework.llm import tallies
from spokework.llm.arrays import (
    run_start_mask,
    mix64,
    segment_offsets,
    slice_by_size,
    record_batch,
    segment_ids,
    segment_sums,
)
from spokework.llm.frames import briefly_settled, map_batches

# The unit that separates consecutive texts. It has a dedicated class with the same ID.
BOUNDARY = 0

_FIBONACCI_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BUFFERED_TOKENS = 1 << 21
_BLOCK_ENTRIES = 1 << 17
# Fixed overhead added to each unit's neighbour count, to cap the number of units per block.
_UNIT_ENTRIES = 128

# The two sides are stored separately, because counting transitions reads only the first.
_FOLLOWING_COLUMNS = ["units", "lengths_after", "neighbours_after", "counts_after"]
_PRECEDING_COLUMNS = ["units", "lengths_before", "neighbours_before", "counts_before"]
_CONTEXTS_SCHEMA = pa.schema(
    dict.fromkeys([*_FOLLOWING_COLUMNS, *_PRECEDING_COLUMNS], pa.binary())
)
_TRANSITIONS_SCHEMA = pa.schema({"cell": pa.int64(), "n": pa.float64()})
_MOVES_SCHEMA = pa.schema({"unit": pa.int64(), "to": pa.int64()})


class Clustering(NamedTuple):
    """The class of each unit, and the transition counts from class (row) to class (column)."""

    class_of: np.ndarray
    transitions: np.ndarray

    def likelihood(self) -> float:
        """Return the training log-likelihood, up to a constant independent of the clustering."""
        return (
            _n_log_n(self.transitions).sum()
            - 2 * _n_log_n(self.transitions.sum(axis=0)).sum()
        )


class Contexts(NamedTuple):
    """The `neighbours` of `units` and their bigram `counts`, stored contiguously per unit.

    When both sides are stored together, the IDs of preceding neighbours are offset by the total
    number of units.
    """

    units: np.ndarray
    lengths: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray

    def only(self, unit_mask: np.ndarray) -> Contexts:
        mask = np.repeat(unit_mask, self.lengths)
        return Contexts(
            self.units[unit_mask],
            self.lengths[unit_mask],
            self.neighbours[mask],
            self.counts[mask],
        )

    def sides(self, units: int) -> Iterator[Contexts]:
        """Yield the following, then the preceding contexts. `units` is the total unit count."""
        is_preceding = self.neighbours >= units
        for mask, offset in ((~is_preceding, 0), (is_preceding, units)):
            lengths = segment_sums(mask, self.lengths)
            yield Contexts(
                self.units, lengths, self.neighbours[mask] - offset, self.counts[mask]
            )


def count_bigram_blocks(
    sequences: Iterable[tuple[np.ndarray, np.ndarray]], units: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count the bigrams in a task's unit `sequences`, each wrapping from its last unit to its first.

    Each sequence comes with a mask that says whether to count the bigram ending at each position.
    Yields a possibly empty batch every few million tokens and after the last sequence.
    """

    def count_and_pack(chunks: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(chunks), return_counts=True)
        if not len(pairs):
            return pa.RecordBatch.from_pylist([], tallies.BLOCKS_SCHEMA)
        hashes = pairs.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER >> 32
        return tallies.pack_tally(pairs, counts, hashes.astype(np.uint32) % buckets)

    buffer, num_tokens = [], 0
    for sequence, mask in sequences:
        buffer.append((np.roll(sequence, 1) * np.int64(units) + sequence)[mask])
        num_tokens += len(sequence)
        if num_tokens >= _BUFFERED_TOKENS:
            yield count_and_pack(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield count_and_pack(buffer)


def cluster(
    bigrams: DataFrame, units: int, buckets: int, classes: int, sweeps: int
) -> Clustering:
    """Cluster `units` into `classes` from `count_bigram_blocks` output, aggregated in `buckets`.

    Units that move in the same sweep do not see each other's moves, so they are split into groups
    that move round-robin. A sweep that does not improve the likelihood is rolled back, and later
    sweeps use smaller groups.
    """
    routed = map_batches(
        tallies.partition_by_bucket(bigrams),
        tallies.BLOCKS_SCHEMA,
        _route_bigram_counts,
        units,
        buckets,
    )
    with briefly_settled(routed, "bigrams") as bigram_counts:
        packed = map_batches(
            tallies.partition_by_bucket(bigram_counts),
            _CONTEXTS_SCHEMA,
            _pack_contexts,
            units,
        )
        with briefly_settled(packed, "contexts") as contexts:
            return _run_exchange_sweeps(contexts, units, classes, sweeps)


def _run_exchange_sweeps(
    contexts: DataFrame, units: int, classes: int, sweeps: int
) -> Clustering:
    following = contexts.select(*_FOLLOWING_COLUMNS)

    def build_clustering(class_of: np.ndarray) -> Clustering:
        cells = map_batches(
            following, _TRANSITIONS_SCHEMA, _count_transitions, class_of, classes
        ).toArrow()
        sums = np.bincount(
            cells["cell"].to_numpy(), cells["n"].to_numpy(), classes * classes
        )
        return Clustering(class_of, sums.reshape(classes, classes).astype(float))

    initial_classes = np.resize(
        np.arange(1, classes, dtype=np.min_scalar_type(classes - 1)), units - 1
    )
    best = build_clustering(np.insert(initial_classes, 0, BOUNDARY))
    turns, idle_sweeps = 2, 0
    for sweep in range(sweeps):
        moves = map_batches(
            contexts, _MOVES_SCHEMA, _find_best_moves, best, sweep, turns
        ).toArrow()
        idle_sweeps = 0 if len(moves) else idle_sweeps + 1
        if idle_sweeps >= turns:
            break
        if not idle_sweeps:
            class_of = best.class_of.copy()
            class_of[moves["unit"].to_numpy()] = moves["to"].to_numpy()
            candidate = build_clustering(class_of)
            if candidate.likelihood() > best.likelihood():
                best = candidate
            else:
                turns += 1
    return best


def compute_move_gains(
    clustering: Clustering, unit: int, neighbours: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain of moving `unit` to each class, with other units fixed."""
    contexts = Contexts(
        np.array([unit]), np.array([len(neighbours)]), neighbours, counts
    )
    return compute_batch_move_gains(clustering, contexts)[0]


def compute_batch_move_gains(clustering: Clustering, contexts: Contexts) -> np.ndarray:
    """Vectorized `compute_move_gains`, returning one row per unit."""
    return _compute_gains(clustering, *contexts.sides(len(clustering.class_of)))


def _compute_gains(
    clustering: Clustering, following: Contexts, preceding: Contexts
) -> np.ndarray:
    (class_of, transitions), (units, lengths, neighbours, counts) = (
        clustering,
        following,
    )
    current_classes = class_of[units]
    unit_idx = segment_ids(lengths)
    current_idx = (np.arange(len(units)), current_classes)
    is_self_loop = neighbours == units[unit_idx]
    self_loops = np.bincount(unit_idx[is_self_loop], counts[is_self_loop], len(units))
    after, before = (
        _count_neighbours_by_class(class_of, len(transitions), side)
        for side in (following, preceding)
    )
    unit_totals = after.sum(axis=1)
    after[current_idx] -= self_loops
    before[current_idx] -= self_loops

    # Removing a unit from its class changes only that class's row and column.
    row = transitions[current_classes] - after
    column = transitions.T[current_classes] - before
    diagonal = np.tile(transitions.diagonal(), (len(units), 1))
    row[current_idx] = column[current_idx] = diagonal[current_idx] = (
        row[current_idx] - before[current_idx] - self_loops
    )
    class_totals = np.tile(transitions.sum(axis=0), (len(units), 1))
    class_totals[current_idx] -= unit_totals

    gains = _compute_side_gains(transitions, current_idx, after, row, column)
    gains += _compute_side_gains(transitions.T, current_idx, before, column, row)
    # The target class's diagonal cell receives the counts of both sides jointly, not separately.
    gains += _n_log_n_delta(
        diagonal + after, before + self_loops[:, None]
    ) - _n_log_n_delta(diagonal, before)
    gains -= 2 * _n_log_n_delta(class_totals, unit_totals[:, None])
    return gains - gains[current_idx][:, None]


def _compute_side_gains(
    transitions: np.ndarray,
    current_idx: tuple,
    added: np.ndarray,
    row: np.ndarray,
    column: np.ndarray,
) -> np.ndarray:
    """Return the gain from adding each unit's `added` counts to each row of `transitions`.

    `row` and `column` hold the counts of the unit's current class with the unit removed. Most units
    add the same small counts to a few columns, so each distinct (count, column) pair is computed
    only once.
    """
    gains = _n_log_n_delta(column, added[current_idx][:, None])
    other_counts = added.astype(np.int64)
    other_counts[current_idx] = 0
    unit_idx, class_idx = np.nonzero(other_counts)
    unique_pairs, pair_idx = np.unique(
        other_counts[unit_idx, class_idx] * len(transitions) + class_idx,
        return_inverse=True,
    )
    pair_counts, pair_classes = np.divmod(unique_pairs, len(transitions))
    pair_gains = (
        _n_log_n(transitions.T[pair_classes] + pair_counts[:, None])
        - _n_log_n(transitions).T[pair_classes]
    )
    starts = np.flatnonzero(run_start_mask(unit_idx))
    # NumPy sums segments several times faster along the rows of an array than across them.
    gains[unit_idx[starts]] += np.add.reduceat(
        pair_gains.T.take(pair_idx, axis=1), starts, axis=1
    ).T
    gains[current_idx] = _n_log_n_delta(row, added).sum(axis=1)
    return gains


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + added) - _n_log_n(counts)


def _count_neighbours_by_class(
    class_of: np.ndarray, classes: int, side: Contexts
) -> np.ndarray:
    """Count how often each class occurs on the given `side` of each unit."""
    units, lengths, neighbours, counts = side
    size = len(units) * classes
    cells = np.repeat(np.arange(0, size, classes), lengths)
    cells += class_of.take(neighbours)
    return (
        np.bincount(cells, counts, size).astype(float, copy=False).reshape(-1, classes)
    )


def _route_bigram_counts(
    batches: Iterable[pa.RecordBatch], units: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Route each bigram's total count to the buckets of both its units."""

    def key_by_both_units() -> Iterator[tallies.Tally]:
        for pairs, counts in tallies.sum_by_bucket(batches):
            left, right = np.divmod(pairs, units)
            yield left * 2 * units + right, counts
            yield right * 2 * units + units + left, counts

    for keys, counts in tallies.buffer_tallies(key_by_both_units()):
        yield tallies.pack_tally(keys, counts, keys // (2 * units) % buckets)


def _pack_contexts(
    batches: Iterable[pa.RecordBatch], units: int
) -> Iterator[pa.RecordBatch]:
    """Pack contexts into blocks without splitting a unit.

    Uses the narrowest integer types that fit, since every sweep reads the blocks.
    """
    for keys, counts in tallies.sum_by_bucket(batches):
        unit_ids, neighbours = np.divmod(keys, 2 * units)
        starts = np.flatnonzero(run_start_mask(unit_ids))
        lengths = np.diff(starts, append=len(unit_ids))
        offsets = segment_offsets(lengths)
        for block in slice_by_size(lengths + _UNIT_ENTRIES, _BLOCK_ENTRIES):
            entry_slice = slice(offsets[block.start], offsets[block.stop])
            contexts = Contexts(
                unit_ids[starts[block]],
                lengths[block],
                neighbours[entry_slice],
                counts[entry_slice],
            )
            columns = {}
            for names, side in zip(
                (_FOLLOWING_COLUMNS, _PRECEDING_COLUMNS), contexts.sides(units)
            ):
                downcast = side._replace(
                    neighbours=side.neighbours.astype(_neighbour_dtype(units)),
                    counts=side.counts.astype(np.min_scalar_type(side.counts.max())),
                )
                columns |= {
                    name: [values.tobytes()] for name, values in zip(names, downcast)
                }
            yield record_batch(_CONTEXTS_SCHEMA, **columns)


def _neighbour_dtype(units: int) -> np.dtype:
    return np.min_scalar_type(units)


def _unpack_contexts(
    batch: pa.RecordBatch, side_columns: list[str], units: int
) -> Iterator[Contexts]:
    for block in zip(*batch.select(side_columns).columns):
        unit_ids, lengths, packed_neighbours, counts = (
            value.as_buffer() for value in block
        )
        neighbours = np.frombuffer(packed_neighbours, _neighbour_dtype(units))
        yield Contexts(
            np.frombuffer(unit_ids, np.int64),
            np.frombuffer(lengths, np.int64),
            neighbours,
            np.frombuffer(counts, f"u{len(counts) // len(neighbours)}"),
        )


def _count_transitions(
    batches: Iterable[pa.RecordBatch], class_of: np.ndarray, classes: int
) -> Iterator[pa.RecordBatch]:
    transitions = np.zeros((classes, classes))
    for batch in batches:
        for side in _unpack_contexts(batch, _FOLLOWING_COLUMNS, len(class_of)):
            np.add.at(
                transitions,
                class_of[side.units],
                _count_neighbours_by_class(class_of, classes, side),
            )
    cells = np.flatnonzero(transitions)
    yield record_batch(_TRANSITIONS_SCHEMA, cell=cells, n=transitions.ravel()[cells])


def _find_best_moves(
    batches: Iterable[pa.RecordBatch], clustering: Clustering, sweep: int, turns: int
) -> Iterator[pa.RecordBatch]:
    num_units = len(clustering.class_of)
    blocks = (
        sides
        for batch in batches
        for sides in zip(
            _unpack_contexts(batch, _FOLLOWING_COLUMNS, num_units),
            _unpack_contexts(batch, _PRECEDING_COLUMNS, num_units),
        )
    )
    for following, preceding in blocks:
        units = following.units
        is_eligible = (units != BOUNDARY) & (
            (mix64(units.astype(np.uint64)) + sweep) % turns == 0
        )
        if is_eligible.any():
            gains = _compute_gains(
                clustering, following.only(is_eligible), preceding.only(is_eligible)
            )
            gains[:, BOUNDARY] = 0
            should_move = gains.max(axis=1) > 1e-6
            yield record_batch(
                _MOVES_SCHEMA,
                unit=units[is_eligible][should_move],
                to=gains.argmax(axis=1)[should_move],
            )
