"""Quality filters that reject short or repetitive documents.

A suffix array is built over each document's words, and its longest-common-prefix intervals give the
maximal repeated passages. The rules limit how much of the text those passages cover and the length
of the longest one. Documents are evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    regexp_count,
    size,
    split,
    try_divide,
)

from spokework.llm.arrays import byte_lengths, slice_by_size, segment_ids, segment_sums
from spokework.llm.frames import nest_rows, let, unnest_rows
from spokework.llm.suffix_array import Repeats, find_maximal_repeats
from spokework.llm.words import WORD_PATTERN, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_covered_words",
    "longest_repeat",
    "n_maximal_repeats",
)
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must satisfy. Shares are fractions of its word count."""

    min_words: int = 50
    # Short phrases recur in any prose, so only reject a text that consists mostly of them.
    phrase_words: int = 3
    max_phrase_share: float = 0.5
    passage_words: int = 5
    max_covered_share: float = 0.3
    max_longest_share: float = 0.2


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags for each row's `text`.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, word characters and markup characters.
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: words inside any occurrence of a repeated phrase.
    - `n_maximal_repeats`, `n_covered_words`, `longest_repeat`: the number of distinct maximal
      repeats of at least `passage_words` words, the words they cover, and the longest one's length.
    - `base_failed`: the text has too few words, or too many in repeated phrases.
    - `kept`: the text passes those two rules and both repeated-passage thresholds.

    Words are compared exactly and occurrences may overlap. Values equal to a threshold pass. Null
    and empty texts have no words and are rejected. Long texts are not truncated. Duplicate rows get
    the same result. Other columns, null or not, pass through unless an added column has the same name.
    """
    rows = _apply_rules(docs, rules)
    return unnest_rows(
        rows, *_METRIC_COLUMNS, "n_symbols", "n_dup_lines", "base_failed", "kept"
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_repetition`, unchanged."""
    return unnest_rows(_apply_rules(docs, rules).filter("kept"))


def _apply_rules(docs: DataFrame, rules: RepetitionRules) -> DataFrame:
    @arrow_udf(", ".join(f"{name} long" for name in _METRIC_COLUMNS))
    def measure_repetition(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(byte_lengths(texts), _CHUNK_BYTES)
        return pa.concat_arrays(
            [_compute_metrics(texts[chunk], rules) for chunk in chunks]
        )

    def exceeds_share(metric: str, max_share: float) -> Column:
        return try_divide(metric, greatest("n_words", lit(1))) > max_share

    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    with_metrics = nest_rows(
        docs,
        measures=measure_repetition("text"),
        n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=let(lines, lambda arr: size(arr) - size(array_distinct(arr))).cast(
            "long"
        ),
    ).select("*", "measures.*")
    too_short = col("n_words") < rules.min_words
    base_failed = too_short | exceeds_share("n_repeat_words", rules.max_phrase_share)
    coverage_too_high = exceeds_share("n_covered_words", rules.max_covered_share)
    repeat_too_long = exceeds_share("longest_repeat", rules.max_longest_share)
    passes_rules = ~(base_failed | coverage_too_high | repeat_too_long)
    return with_metrics.withColumns({"base_failed": base_failed, "kept": passes_rules})


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    words, n_words = split_words(texts)
    encoded = words.dictionary_encode()
    doc_index = segment_ids(n_words + 1)
    sentinel = len(encoded.dictionary)
    tokens = doc_index * (sentinel + 1) + np.insert(
        encoded.indices.to_numpy(), np.cumsum(n_words), sentinel
    )

    repeats = find_maximal_repeats(tokens, min(rules.phrase_words, rules.passage_words))
    phrases, passages = (
        Repeats(*(column[repeats.length >= min_length] for column in repeats))
        for min_length in (rules.phrase_words, rules.passage_words)
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_index[passages.start], passages.length)
    distinct_repeat_starts = passages.start[
        np.unique(passages.number, return_index=True)[1]
    ]
    metrics = [
        n_words,
        segment_sums(pc.utf8_length(words).to_numpy(), n_words),
        segment_sums(_repeat_coverage_mask(phrases, len(tokens)), n_words + 1),
        segment_sums(_repeat_coverage_mask(passages, len(tokens)), n_words + 1),
        longest_repeat,
        np.bincount(doc_index[distinct_repeat_starts], minlength=len(texts)),
    ]
    return pa.StructArray.from_arrays(metrics, _METRIC_COLUMNS)


def _repeat_coverage_mask(repeats: Repeats, n_tokens: int) -> np.ndarray:
    """Return a boolean mask of the tokens covered by any span in `repeats`."""
    max_ends = np.zeros(n_tokens, np.int64)
    np.maximum.at(max_ends, repeats.start, repeats.start + repeats.length)
    return np.maximum.accumulate(max_ends) > np.arange(n_tokens)
