"""Build a suffix array over a batch of tokenized documents and find repeated substrings.

Several documents share one array. Their token IDs must be disjoint, and each document must end in
a unique sentinel token, so that no common prefix crosses a document boundary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spokework.llm.arrays import run_start_mask, duplicate_indices


class Repeats(NamedTuple):
    """Occurrences of maximal repeats. Occurrences of the same substring share a `number`."""

    start: np.ndarray
    length: np.ndarray
    number: np.ndarray


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order, using prefix doubling on tied suffixes."""
    suffix_array = np.arange(len(tokens))
    rank = np.zeros(len(tokens), np.int64)
    tied = suffix_array.copy()
    keys = tokens
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[duplicate_indices(is_run_start)]
        keys = (
            rank[suffix_array[tied]] * len(tokens)
            + rank[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(tokens: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Only irreducible pairs, which cannot be extended to the left, are compared. Every other LCP is
    one less than the LCP at the previous text position (Kärkkäinen, Manzini and Puglisi 2009).
    """
    current, previous = suffix_array[1:], suffix_array[:-1]
    irreducible = (tokens[current] == tokens[previous]) & (
        tokens[current - 1] != tokens[previous - 1]
    )
    current, previous = current[irreducible], previous[irreducible]
    match_end = np.arange(len(tokens))
    match_length = 1
    while len(current):
        offsets = np.arange(match_length, 2 * match_length)
        left, right = (
            tokens.take(pos[:, None] + offsets, mode="clip")
            for pos in (current, previous)
        )
        mismatches = left != right
        done = mismatches.any(axis=1)
        match_end[current[done]] += match_length + mismatches[done].argmax(axis=1)
        current, previous, match_length = (
            current[~done],
            previous[~done],
            2 * match_length,
        )
    return np.maximum.accumulate(match_end)[suffix_array] - suffix_array


def find_maximal_repeats(tokens: np.ndarray, min_length: int) -> Repeats:
    """Find maximal repeats of at least `min_length` tokens.

    A repeat is maximal if extending it would lose an occurrence. Each LCP interval is a
    right-maximal repeat, and is also left-maximal if the tokens preceding its suffixes differ.
    Every maximal repeat is listed at least twice; further occurrences are omitted only where a
    longer repeat covers them.
    """
    suffix_array = build_suffix_array(tokens)
    lcp = build_lcp_array(tokens, suffix_array)
    indices = np.flatnonzero(lcp >= min_length)
    lengths = lcp[indices]
    left_bounds = _find_interval_bounds(indices, lengths)
    right_bounds = _find_interval_bounds(indices[::-1], lengths[::-1])[::-1]

    left_context_runs = np.cumsum(run_start_mask(tokens[suffix_array - 1]))
    is_maximal = left_context_runs[right_bounds] > left_context_runs[left_bounds - 1]
    indices = indices[is_maximal]
    lengths = lengths[is_maximal]
    repeat_ids = left_bounds[is_maximal] * len(tokens) + lengths
    starts = np.concatenate([suffix_array[indices - 1], suffix_array[indices]])
    return Repeats(starts, np.tile(lengths, 2), np.tile(repeat_ids, 2))


def _find_interval_bounds(indices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each index, find the start of the contiguous run whose LCPs are at least its own."""
    bounds, open_intervals, previous = [], [], -2
    for index, length in zip(indices.tolist(), lengths.tolist()):
        if abs(index - previous) > 1:
            open_intervals.clear()
        bound = previous = index
        while open_intervals and open_intervals[-1][0] >= length:
            bound = open_intervals.pop()[1]
        open_intervals.append((length, bound))
        bounds.append(bound)
    return np.array(bounds, np.int64)
