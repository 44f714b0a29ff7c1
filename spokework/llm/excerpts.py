"""Join a word lookup table to texts without shuffling the texts.

Each task tokenizes its texts in chunks. Words it can resolve locally get a non-negative ID, and
missing words get a negative placeholder. Only an excerpt is shuffled: the placeholders and the
token on either side of each. Missing words are deduplicated per chunk and joined to the lookup
table, and the matching entries are then joined back to the excerpt.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, posexplode, struct

from spokework.llm.arrays import record_batch

EXCERPTS_SCHEMA = pa.schema(
    {
        "excerpt": pa.int64(),
        "words": pa.list_(pa.string()),
        "tokens": pa.binary(),
        "defaults": pa.binary(),
    }
)


class Excerpt(NamedTuple):
    """An excerpt's `tokens`, with the `defaults` and matched `entries` for its missing words."""

    tokens: np.ndarray
    defaults: np.ndarray
    entries: pa.RecordBatch

    def filled(self, values: np.ndarray) -> np.ndarray:
        """Return the tokens with placeholders replaced by the missing words' `values`."""
        tokens = self.tokens.copy()
        is_missing = self.tokens < 0
        tokens[is_missing] = values[~tokens[is_missing]]
        return tokens


def mark_missing_words(values: np.ndarray, is_missing: np.ndarray) -> np.ndarray:
    """Return the `values` of distinct words, with placeholders -1, -2, ... for missing words."""
    return np.where(is_missing, -np.cumsum(is_missing), values).astype(np.int32)


def unresolved_bigram_mask(tokens: np.ndarray) -> np.ndarray:
    """Flag tokens that are placeholders or follow one, wrapping from the last to the first."""
    is_missing = tokens < 0
    return is_missing | np.roll(is_missing, 1)


def excerpt_mask(tokens: np.ndarray) -> np.ndarray:
    """Flag the tokens to keep so that the excerpt has the same unresolved bigrams as `tokens`."""
    return unresolved_bigram_mask(tokens) | np.roll(tokens < 0, -1)


def numbered(items: Iterable) -> Iterator[tuple]:
    """Enumerate `items` with IDs that are unique across the stage. Must run inside a task."""
    return enumerate(items, TaskContext.get().partitionId() << 32)


def serialize_excerpt(
    schema: pa.Schema,
    excerpt_id: int,
    tokens: np.ndarray,
    words: pa.Array,
    defaults: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    """Serialize an excerpt and its missing `words` as an `EXCERPTS_SCHEMA` row.

    `extra_columns` supplies the values for any additional fields in `schema`.
    """
    return record_batch(
        schema,
        excerpt=[excerpt_id],
        words=pa.ListArray.from_arrays([0, len(words)], words),
        tokens=[_compress_ints(tokens)],
        defaults=[_compress_ints(defaults)],
        **extra_columns,
    )


def join_entries(excerpts_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join each excerpt to the `entries` in `lookup_df` that match its missing words.

    `excerpts_df` must be materialized, because a retried task may chunk its texts differently.
    """
    words = excerpts_df.select("excerpt", posexplode("words").alias("place", "word"))
    entries = collect_list(struct("place", *lookup_df.drop("word").columns)).alias(
        "entries"
    )
    matches = words.join(lookup_df, "word").groupBy("excerpt").agg(entries)
    return excerpts_df.drop("words").join(matches, "excerpt", "left")


def deserialize_excerpts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Excerpt]]:
    """Yield each `join_entries` output row with its deserialized excerpt. Runs inside a task."""
    for batch in batches:
        for row in (batch.slice(start, 1) for start in range(len(batch))):
            entries = pa.RecordBatch.from_struct_array(row["entries"].flatten())
            yield row, Excerpt(
                _decompress_ints(row["tokens"][0]),
                _decompress_ints(row["defaults"][0]),
                entries,
            )


def _compress_ints(values: np.ndarray) -> bytes:
    # Most values are small, so grouping bytes by significance improves compression.
    return zlib.compress(
        values.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(compressed.as_py()), np.uint8).reshape(
        4, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), np.int32).astype(np.int64)
