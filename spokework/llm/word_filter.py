"""A Bloom filter for dropping most non-matching words before a join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from spokework.llm.arrays import (
    byte_lengths,
    flat_bytes,
    concat_ranges,
    mix64,
    record_batch,
    segment_sums,
)
from spokework.llm.frames import map_batches

_WORDS_PER_CELL = 4
_BITS_PER_WORD = 5
# Capping the size lets more false positives reach the join, but never causes false negatives.
_MAX_CELLS = 1 << 20

_CELLS = pa.schema({"cell": pa.int64(), "bits": pa.int64()})


class WordBloomFilter(NamedTuple):
    """A blocked Bloom filter in which each word sets a few bits in one of the 64-bit `cells`."""

    cells: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, expected_count: int) -> WordBloomFilter:
        """Build a filter from the `word` column, sized for about `expected_count` rows."""
        cells = np.zeros(
            min(expected_count // _WORDS_PER_CELL + 1, _MAX_CELLS), np.int64
        )
        word_masks = map_batches(
            words.select("word"), _CELLS, _hash_word_batches, len(cells)
        )
        cell_masks = (
            word_masks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, words: pa.Array) -> np.ndarray:
        """Test each word for membership. False positives are possible; false negatives are not."""
        cell_indices, masks = _hash_words(words, len(self.cells))
        return self.cells[cell_indices] & masks == masks


def _hash_words(words: pa.Array, cells: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = byte_lengths(words)
    indexed_bytes = concat_ranges(np.ones_like(lengths), lengths) << 8 | flat_bytes(
        words
    )
    hashes = segment_sums(mix64(indexed_bytes.view(np.uint64)).view(np.int64), lengths)
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> 6 * n & 63) for n in range(_BITS_PER_WORD)]
    )
    return (hashes >> 32) % cells, masks


def _hash_word_batches(
    batches: Iterable[pa.RecordBatch], cells: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_indices, masks = _hash_words(batch["word"], cells)
        yield record_batch(_CELLS, cell=cell_indices, bits=masks)
