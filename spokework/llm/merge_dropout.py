"""Executor-side BPE encoding for a SentencePiece model, with seeded dropout.

A text starts as one symbol per character. A priority queue holds every adjacent pair that forms a
piece, ordered by highest score, then leftmost position. Each popped pair is merged or dropped based
on a hash of the document key, the position and the piece (BPE-dropout, Provilkov et al. 2020).

No merge can join two characters that are never adjacent in the vocabulary, so a text splits into
short independent segments. These are merged in vectorised batches; rare long segments use a heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from spokework.llm.arrays import (
    binary_array,
    byte_lengths,
    flat_bytes,
    concat_ranges,
    mix64,
    segment_offsets,
    segment_sums,
)

# A queue entry packs the score rank, column and piece id into one integer. The lowest pops first.
_PIECE_BITS, _COLUMN_BITS = 24, 8
_PIECE_MASK = (1 << _PIECE_BITS) - 1
_NO_MERGE = np.iinfo(np.int64).max
_NO_SYMBOL = -1
# Segments are batched by length, using these inclusive upper bounds.
_WIDTHS = (1, 4, 7, 10, 14, 24, 255)
_ADJACENCY_TABLE_SIZE = 1 << 18


class Vocabulary:
    """Lookup tables for encoding and decoding, whose size depends only on the model.

    `pieces` maps each mergeable string (with plain spaces) to its id. `scores` and `surfaces` are
    indexed by id, and `byte_ids` by byte value.
    """

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: Sequence[float],
        surfaces: Sequence[bytes],
        byte_ids: Sequence[int],
        unknown_id: int,
    ):
        ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
        merges = {}
        self.neighbours = np.zeros(_ADJACENCY_TABLE_SIZE, bool)
        for text, piece_id in pieces.items():
            for split_at in range(1, len(text)):
                left = pieces.get(text[:split_at])
                right = pieces.get(text[split_at:])
                if left is not None and right is not None:
                    entry = ranks[piece_id] << _COLUMN_BITS + _PIECE_BITS | piece_id
                    merges[left << _PIECE_BITS | right] = entry
            for left, right in pairwise(pieces.get(character, 0) for character in text):
                self.neighbours[_hash_symbol_pair(left, right)] = True
        self.pairs = pd.Index(merges, np.int64)
        self.entries = np.array([*merges.values(), _NO_MERGE])

        characters = {
            ord(text): piece_id for text, piece_id in pieces.items() if len(text) == 1
        }
        self.characters = np.full(max(characters) + 2, _NO_SYMBOL, np.int32)
        self.characters[list(characters)] = list(characters.values())
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.byte_ids = np.array(byte_ids)
        self.unknown_id = unknown_id

    @cached_property
    def entry_of_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.entries.tolist()))

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode texts as token ids, preserving nulls. Deterministic for a given text and key."""
        filled = texts.fill_null("").cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(filled, ""), "", pc.binary_join_element_wise("", filled, " ")
        )
        symbols, counts = self._first_symbols(prefixed)
        positions = concat_ranges(0, counts).view(np.uint64)
        seeds = np.repeat(keys.view(np.uint64), counts) + (positions << _PIECE_BITS)
        drop_threshold = int(dropout * 2**64)

        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self.neighbours[
            _hash_symbol_pair(symbols[:-1], symbols[1:])
        ]
        is_boundary[segment_offsets(counts)] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for prev_width, width in pairwise(_WIDTHS):
            batch = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._merge_side_by_side(
                symbols, seeds, drop_threshold, starts[batch], lengths[batch]
            )
        for index in np.flatnonzero(lengths > _WIDTHS[-1]):
            segment = slice(boundaries[index], boundaries[index + 1])
            symbols[segment] = self._merge_by_heap(
                symbols[segment].tolist(), seeds[segment], drop_threshold
            )

        has_symbol = symbols != _NO_SYMBOL
        offsets = segment_offsets(segment_sums(has_symbol, counts))
        ids = symbols[has_symbol].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each sequence of token ids to UTF-8 bytes, preserving nulls."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (ids >= 0) & (ids < len(self.surfaces))
        surfaces = self.surfaces.take(np.where(in_vocabulary, ids, self.unknown_id))
        counts = sequences.value_lengths().fill_null(0).to_numpy()
        texts = binary_array(
            flat_bytes(surfaces), segment_sums(byte_lengths(surfaces), counts)
        )
        unprefixed = pc.binary_replace_slice(texts, 0, 1, "")
        texts = pc.if_else(pc.starts_with(texts, " "), unprefixed, texts)
        return pc.if_else(sequences.is_valid(), texts.cast(pa.binary()), None)

    def _first_symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return initial symbols (one per character, with byte fallback) and the count per text."""
        data = flat_bytes(texts)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<i4")
        is_lead_byte = data & 0xC0 != 0x80
        symbols = self.characters.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        is_unknown = symbols == _NO_SYMBOL
        symbols[is_unknown] = self.byte_ids[data[is_unknown]]
        keep_mask = is_lead_byte | is_unknown
        return symbols[keep_mask].astype(np.int64), segment_sums(
            keep_mask, byte_lengths(texts)
        )

    def _merge_side_by_side(
        self,
        symbols: np.ndarray,
        seeds: np.ndarray,
        drop_threshold: int,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Merge a batch of segments of `symbols` in place, one queue entry per segment per step."""
        if not len(starts):
            return
        # Cell `column * len(starts) + segment` corresponds to the symbol starting in that column.
        stride = len(starts)
        columns = np.arange(lengths.max() + 1, dtype=np.int16)
        queue = np.full(len(columns) * stride, _NO_MERGE)
        prev_pos = np.repeat(columns - 1, stride)
        next_pos = np.repeat(columns + 1, stride)

        def enqueue_pairs(
            segment: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            offset = starts[segment]
            pair_index = self.pairs.get_indexer(
                symbols[offset + left] << _PIECE_BITS | symbols[offset + right]
            )
            queue[left * stride + segment] = (
                self.entries[pair_index] | left << _PIECE_BITS
            )

        column, segment = np.nonzero(columns[1:, None] < lengths)
        enqueue_pairs(segment, column, column + 1)
        while True:
            best = queue.reshape(-1, stride).min(axis=0)
            segment = np.flatnonzero(best != _NO_MERGE)
            if not len(segment):
                return
            best = best[segment]
            column = best >> _PIECE_BITS & (1 << _COLUMN_BITS) - 1
            piece_id = best & _PIECE_MASK
            queue[column * stride + segment] = _NO_MERGE
            hashes = mix64(seeds[starts[segment] + column] ^ piece_id.view(np.uint64))
            accepted = np.flatnonzero(hashes >= drop_threshold)
            segment, column, piece_id = (
                segment[accepted],
                column[accepted],
                piece_id[accepted],
            )

            offset, cell = starts[segment], column * stride + segment
            removed = next_pos[cell].astype(np.int64)
            symbols[offset + column], symbols[offset + removed] = piece_id, _NO_SYMBOL
            removed = removed * stride + segment
            queue[removed] = _NO_MERGE
            left, right = prev_pos[cell].astype(np.int64), next_pos[removed].astype(
                np.int64
            )
            next_pos[cell], prev_pos[right * stride + segment] = right, column
            in_bounds = np.flatnonzero(left >= 0)
            enqueue_pairs(segment[in_bounds], left[in_bounds], column[in_bounds])
            in_bounds = np.flatnonzero(right < lengths[segment])
            enqueue_pairs(segment[in_bounds], column[in_bounds], right[in_bounds])

    def _merge_by_heap(
        self, symbols: list[int], seeds: np.ndarray, drop_threshold: int
    ) -> list[int]:
        """Apply merges to a single segment of any length using a heap."""
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        queue = []

        def enqueue_pair(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                entry = self.entry_of_pair.get(
                    symbols[left] << _PIECE_BITS | symbols[right]
                )
                if entry is not None:
                    heapq.heappush(
                        queue, (entry >> _PIECE_BITS, left, next_pos[right], entry)
                    )

        for left in range(len(symbols)):
            enqueue_pair(left, left + 1)
        while queue:
            _, left, end, entry = heapq.heappop(queue)
            right, piece_id = next_pos[left], entry & _PIECE_MASK
            is_stale = (
                symbols[left] == _NO_SYMBOL or right >= end or next_pos[right] != end
            )
            if not is_stale and mix64(int(seeds[left]) ^ piece_id) >= drop_threshold:
                symbols[left], symbols[right] = piece_id, _NO_SYMBOL
                next_pos[left], prev_pos[end] = end, left
                enqueue_pair(prev_pos[left], left)
                enqueue_pair(left, end)
        return symbols


def _hash_symbol_pair(left, right):
    """Hash a symbol pair to its adjacency table slot. A collision only makes a segment longer."""
    return (left * 0x9E3779B1 + right * 0x85EBCA6B >> 12) & _ADJACENCY_TABLE_SIZE - 1
