"""Split text into words on ASCII whitespace (spaces, tabs and line breaks)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

from spokework.llm.arrays import byte_lengths, segment_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column | str) -> Column:
    """Return the words of `text` in order, or an empty array if it is null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return size(extract_words(text)).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` within a task, returning a flat word array and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    return words.filter(non_empty), segment_sums(
        non_empty, word_lists.value_lengths().to_numpy()
    )
