"""Score texts with a class-based bigram language model (Brown et al. 1992).

    p(word | previous word) = p(class of word | class of previous word) * p(word | class of word)

Tokens are a text's ASCII-lowercased words followed by one end token. Classes are learned by
exchange clustering. Every word that reaches a minimum count is its own clustering unit, with no cap
on their number. Rarer words have too few contexts for that and are grouped by suffix, which also
assigns a class to unseen words. Every word, however rare, keeps its own count for the emission
probability. The units and counts of the most frequent words are looked up map-side. All other words
are resolved by joins, which shuffle only those words and their neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length

from spokework.llm import excerpts, tallies
from spokework.llm.arrays import (
    byte_lengths,
    flat_bytes,
    mix64,
    slice_by_size,
    record_batch,
    segment_ids,
    segment_sums,
)
from spokework.llm.exchange import BOUNDARY, Clustering, count_bigram_blocks, cluster
from spokework.llm.frames import (
    briefly_settled,
    map_batches,
    settle,
    materialize_wide,
    get_shuffle_partitions,
    with_running_totals,
)
from spokework.llm.word_filter import WordBloomFilter
from spokework.llm.words import split_words
from spokework.storage import files

_SUFFIX_BYTES = 3
# Longer words are excluded to bound the size of the lexicon sent to tasks.
_MAX_LEXICON_WORD_BYTES = 64
_CHUNK_BYTES = 1 << 22
_TOKENS_PER_BUCKET = 1 << 19
_BUCKETS_PER_TASK = 4

_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.string(), "n": pa.int64()})
_WORD_CLASSES_SCHEMA = pa.schema([*_WORD_COUNTS_SCHEMA, ("word_class", pa.int64())])
_HISTOGRAM_SCHEMA = pa.schema({"number": pa.int64(), "n": pa.int64()})
# Each row contains either a block of bigram counts or an excerpt with unresolved bigrams.
_BIGRAMS_SCHEMA = pa.schema([*tallies.BLOCKS_SCHEMA, *excerpts.EXCERPTS_SCHEMA])
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)
# A text's scores excluding unresolved words, and the number of its tokens in the excerpt.
_PARTIAL_SCORES_SCHEMA = pa.schema([*_SCORES_SCHEMA, ("n_excerpted", pa.int64())])
_SCORED_EXCERPTS_SCHEMA = pa.schema(
    [
        *excerpts.EXCERPTS_SCHEMA,
        ("texts", pa.list_(pa.struct(list(_PARTIAL_SCORES_SCHEMA)))),
    ]
)
# Single-row schema for a saved model, excluding its word tables.
_MODEL_TABLES_SCHEMA = pa.schema(
    {
        "words": pa.list_(pa.string()),
        "counts": pa.list_(pa.int64()),
        "clustered": pa.int64(),
        "ending_groups": pa.int64(),
        "joined": pa.int64(),
        "class_of": pa.list_(pa.int64()),
        "transitions": pa.list_(pa.float64()),
        "words_per_class": pa.list_(pa.float64()),
        "smoothing": pa.float64(),
    }
)


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. `smoothing` is added to every transition count and every word count.

    Every word with at least `min_count` occurrences is clustered individually. The units and counts
    of up to `resident_words` words are sent to the tasks, which only affects performance.
    """

    classes: int = 64
    min_count: int = 10
    ending_groups: int = 4096
    sweeps: int = 10
    smoothing: float = 1.0
    resident_words: int = 1 << 18


class Lexicon(NamedTuple):
    """The most frequent `words` and their `counts`. The first `clustered` have their own units.

    The next `joined` units are overflow words outside the lexicon, followed by the suffix groups.
    """

    words: pa.Array
    counts: np.ndarray
    clustered: int
    ending_groups: int
    joined: int = 0

    @property
    def units(self) -> int:
        return 1 + self.clustered + self.joined + self.ending_groups

    def only_clustered(self) -> Lexicon:
        """Return a lexicon of only the individually clustered words, preserving all unit ids."""
        indices = np.arange(self.clustered)
        return self._replace(
            words=self.words.take(indices), counts=self.counts[indices]
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count, or its suffix group and 0 if not in the lexicon."""
        encoded = words.dictionary_encode()
        units, counts = self.look_up_distinct(encoded.dictionary)
        return units[encoded.indices.to_numpy()], counts[encoded.indices.to_numpy()]

    def look_up_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `look_up`, for distinct words. They need a smaller hash table than the lexicon."""
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        lexicon_indices = np.full(len(words), len(self.words))
        matched = np.flatnonzero(input_indices >= 0)
        lexicon_indices[input_indices[matched]] = matched
        units = np.where(
            lexicon_indices < self.clustered, 1 + lexicon_indices, self.by_ending(words)
        )
        return units, np.append(self.counts, 0)[lexicon_indices]

    def by_ending(self, words: pa.Array) -> np.ndarray:
        """Return each word's suffix group unit, the fallback for words without their own unit."""
        lengths = byte_lengths(words)
        data = flat_bytes(words)
        end_offsets = np.cumsum(lengths)
        suffixes = np.zeros(len(words), np.uint64)
        for offset in range(1, _SUFFIX_BYTES + 1):
            suffixes = suffixes << 8 | data[end_offsets - np.minimum(offset, lengths)]
        suffix_groups = (mix64(suffixes) % self.ending_groups).astype(np.int64)
        return 1 + self.clustered + self.joined + suffix_groups


@dataclass(frozen=True)
class ClassModel:
    """A trained model. `vocabulary` stores every training `word` with its count `n`.

    `joined_units` stores the `unit` of every individually clustered `word` not in the lexicon.
    """

    vocabulary: DataFrame
    joined_units: DataFrame | None
    lexicon: Lexicon
    clustering: Clustering
    words_per_class: np.ndarray
    smoothing: float

    @classmethod
    def train(cls, docs: DataFrame, config: ModelConfig = ModelConfig()) -> ClassModel:
        """Train on all tokens in `text`. Nulls are treated as empty; duplicate rows are counted."""
        texts = docs.select("text")
        word_counts_df = map_batches(texts, _WORD_COUNTS_SCHEMA, _count_words)
        vocabulary = settle(
            word_counts_df.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary"
        )
        lexicon = _build_lexicon(vocabulary, config)
        clustered_lexicon = lexicon.only_clustered()
        overflow_df = _assign_overflow_units(vocabulary, lexicon, config)

        num_tokens = vocabulary.agg(F.sum("n")).first()[0] or 0
        num_partitions = get_shuffle_partitions(docs.sparkSession)
        buckets = max(
            _BUCKETS_PER_TASK * num_partitions, num_tokens // _TOKENS_PER_BUCKET
        )
        with _build_bigram_blocks(
            texts, clustered_lexicon, overflow_df, buckets
        ) as bigrams_df:
            clustering = cluster(
                bigrams_df, lexicon.units, buckets, config.classes, config.sweeps
            )

        rare_words_df = vocabulary.filter(col("n") < config.min_count)
        class_of = clustering.class_of
        type_counts_df = _sum_histogram(
            map_batches(
                rare_words_df.select("word"),
                _HISTOGRAM_SCHEMA,
                _count_word_types,
                clustered_lexicon,
                class_of,
            )
        )
        classes, counts = (
            column.to_numpy() for column in type_counts_df.toArrow().columns
        )
        frequent_per_class = np.bincount(
            class_of[1 : 1 + clustered_lexicon.clustered + clustered_lexicon.joined],
            minlength=config.classes,
        )
        words_per_class = frequent_per_class + np.bincount(
            classes, counts, config.classes
        )
        return cls(
            vocabulary,
            overflow_df,
            lexicon,
            clustering,
            words_per_class,
            config.smoothing,
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory so it can score other corpora later."""
        tables = {
            **self.lexicon._asdict(),
            "class_of": self.clustering.class_of.astype(np.int64),
            "transitions": self.clustering.transitions.ravel(),
            "words_per_class": self.words_per_class,
            "smoothing": self.smoothing,
        }
        row = pa.table(
            {name: [value] for name, value in tables.items()},
            schema=_MODEL_TABLES_SCHEMA,
        )
        self.vocabulary.write.parquet(files.join(path, "vocabulary"))
        if self.joined_units is not None:
            self.joined_units.write.parquet(files.join(path, "units"))
        spark = self.vocabulary.sparkSession
        spark.createDataFrame(row).write.parquet(files.join(path, "tables"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassModel:
        """Load a model written by `save`. Its word tables are read lazily from `path`."""
        row = spark.read.parquet(files.join(path, "tables")).first()
        words = pa.array(row.words, pa.string())
        counts = np.array(row.counts, np.int64)
        transitions = np.reshape(row.transitions, (len(row.words_per_class), -1))
        class_of = np.array(row.class_of, np.min_scalar_type(len(transitions) - 1))
        num_overflow = row.asDict().get("joined", 0)
        return cls(
            spark.read.parquet(files.join(path, "vocabulary")),
            spark.read.parquet(files.join(path, "units")) if num_overflow else None,
            Lexicon(words, counts, row.clustered, row.ending_groups, num_overflow),
            Clustering(class_of, transitions),
            np.array(row.words_per_class),
            row.smoothing,
        )

    def word_classes(self) -> DataFrame:
        """Return every training `word` with its count `n` and its `word_class`."""
        model_params = self.lexicon.only_clustered(), self.clustering.class_of
        entries_df = _join_word_units(self.vocabulary, self.joined_units)
        return map_batches(
            entries_df, _WORD_CLASSES_SCHEMA, _classify_words, *model_params
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` with likelihood scores for its `text`.

        - `n_tokens`, `n_known`, `train_tokens`: document, in-vocabulary and training token counts.
        - `score`, `perplexity`: its log10 probability, and `10 ** (-score / n_tokens)`.
        - `base_score`: its log10 probability under an add-one unigram model, as a baseline.

        Each class reserves probability mass for one unseen word. A null or empty text is just the
        end token; long texts are not truncated. Each input row yields one output row, even if its
        id is null or duplicated. A model trained on an empty corpus treats all classes as equally
        likely. Other columns are ignored.
        """
        transitions = self.clustering.transitions
        smoothing = self.smoothing
        class_counts = transitions.sum(axis=0)
        num_tokens = int(class_counts.sum())
        num_texts = int(class_counts[BOUNDARY])
        emission_totals = class_counts + smoothing * (self.words_per_class + 1)
        # Token log10 probability for each class pair, excluding the word's own smoothed count.
        steps = np.log10(
            (transitions + smoothing)
            / (class_counts[:, None] + smoothing * len(class_counts))
            / emission_totals
        )

        input_df = docs.select(col("doc_id").cast("long"), "text")
        model_params = self.clustering.class_of, steps, smoothing
        partial_scores_df = map_batches(
            input_df,
            _SCORED_EXCERPTS_SCHEMA,
            _compute_partial_scores,
            self.lexicon,
            num_texts,
            *model_params,
        )
        entries_df = _join_word_units(self.vocabulary, self.joined_units)
        resolved_df = excerpts.join_entries(
            materialize_wide(partial_scores_df, "terms"), entries_df
        )
        scores_df = map_batches(
            resolved_df, _SCORES_SCHEMA, _finalize_scores, *model_params
        )
        vocab_size = self.words_per_class.sum() + (num_texts > 0)
        base_score = col("base_score") - col("n_tokens") * math.log10(
            num_tokens + vocab_size + 1
        )
        return scores_df.select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(num_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            "score",
            F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
        )


def _sum_histogram(histogram_df: DataFrame) -> DataFrame:
    return histogram_df.groupBy("number").agg(F.sum("n").alias("n"))


def _build_lexicon(vocabulary: DataFrame, config: ModelConfig) -> Lexicon:
    """Find the count threshold that fits the lexicon size limit and collect the words meeting it."""
    short_words_df = vocabulary.filter(octet_length("word") <= _MAX_LEXICON_WORD_BYTES)
    max_words = config.resident_words
    histogram = (
        short_words_df.groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(max_words)
        .toArrow()
    )
    counts = histogram["n"].to_numpy()
    cumulative_words = np.cumsum(histogram["count"].to_numpy())
    count_threshold = counts[cumulative_words <= max_words].min(
        initial=np.iinfo(np.int64).max
    )
    frequent_words = short_words_df.filter(col("n") >= int(count_threshold)).toArrow()
    words, counts = frequent_words.sort_by(
        [("n", "descending"), ("word", "ascending")]
    ).columns
    counts = counts.to_numpy()
    num_clustered = int(np.count_nonzero(counts >= config.min_count))
    num_overflow = (
        vocabulary.filter(col("n") >= config.min_count).count() - num_clustered
    )
    return Lexicon(
        words.combine_chunks(),
        counts,
        num_clustered,
        config.ending_groups,
        num_overflow,
    )


def _assign_overflow_units(
    vocabulary: DataFrame, lexicon: Lexicon, config: ModelConfig
) -> DataFrame | None:
    """Assign overflow words the same unit ids they would have in a larger lexicon."""
    if not lexicon.joined:
        return None
    is_too_long = octet_length("word") > _MAX_LEXICON_WORD_BYTES
    count_threshold = int(lexicon.counts.min(initial=np.iinfo(np.int64).max))
    overflow_df = vocabulary.filter(
        (col("n") >= config.min_count) & (is_too_long | (col("n") < count_threshold))
    )
    ranked_df = with_running_totals(
        overflow_df, lit(0), [is_too_long, desc("n"), "word"], rank=lit(1)
    )
    return settle(
        ranked_df.select("word", (col("rank") + lexicon.clustered).alias("unit")),
        "units",
    )


def _join_word_units(vocabulary: DataFrame, units: DataFrame | None) -> DataFrame:
    """Left join each word to its `unit` in `units`, using -1 for unmatched words."""
    if units is None:
        return vocabulary.withColumn("unit", lit(-1))
    return vocabulary.join(units, "word", "left").fillna(-1, "unit")


@contextmanager
def _build_bigram_blocks(
    texts: DataFrame, lexicon: Lexicon, units: DataFrame | None, buckets: int
) -> Iterator[DataFrame]:
    """Yield bigram count blocks. Bigrams that may have a word in `units` are counted after a join."""
    bloom_filter = None if units is None else WordBloomFilter.of(units, lexicon.joined)
    bigrams_df = map_batches(
        texts, _BIGRAMS_SCHEMA, _count_bigrams, lexicon, bloom_filter, buckets
    )
    if units is None:
        yield bigrams_df.select(*tallies.BLOCKS_SCHEMA.names)
        return
    with briefly_settled(bigrams_df, "excerpts") as materialized_df:
        excerpts_df = materialized_df.filter("excerpt IS NOT NULL").select(
            *excerpts.EXCERPTS_SCHEMA.names
        )
        resolved_df = excerpts.join_entries(excerpts_df, units)
        remaining_blocks_df = map_batches(
            resolved_df,
            tallies.BLOCKS_SCHEMA,
            _count_unresolved_bigrams,
            lexicon.units,
            buckets,
        )
        yield materialized_df.filter("bucket IS NOT NULL").select(
            *tallies.BLOCKS_SCHEMA.names
        ).union(remaining_blocks_df)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield batch chunks with their distinct words, dictionary indices and per-text word counts."""
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch["text"]), _CHUNK_BYTES):
            words, words_per_text = split_words(pc.ascii_lower(batch["text"][chunk]))
            encoded = words.cast(pa.string()).dictionary_encode()
            yield batch[
                chunk
            ], encoded.dictionary, encoded.indices.to_numpy(), words_per_text


def _to_token_sequence(
    values: np.ndarray,
    word_indices: np.ndarray,
    words_per_text: np.ndarray,
    end_value: int = BOUNDARY,
) -> np.ndarray:
    """Map each word occurrence to its entry in `values`, inserting `end_value` after each text."""
    return np.insert(values.take(word_indices), np.cumsum(words_per_text), end_value)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, distinct_words, word_indices, _ in _tokenize_batches(batches):
        yield record_batch(
            _WORD_COUNTS_SCHEMA, word=distinct_words, n=np.bincount(word_indices)
        )


def _count_word_types(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon, class_of: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.bincount(class_of[lexicon.by_ending(batch["word"])])
        yield record_batch(_HISTOGRAM_SCHEMA, number=np.arange(len(counts)), n=counts)


def _classify_words(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon, class_of: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        overflow_units = batch["unit"].to_numpy()
        units = np.where(
            overflow_units < 0, lexicon.look_up(batch["word"])[0], overflow_units
        )
        classes = class_of[units].astype(np.int64)
        yield record_batch(
            _WORD_CLASSES_SCHEMA, word=batch["word"], n=batch["n"], word_class=classes
        )


def _count_bigrams(
    batches: Iterable[pa.RecordBatch],
    lexicon: Lexicon,
    joined: WordBloomFilter | None,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Extract excerpts around words that may be in the `joined` filter; count all other bigrams."""
    pending_excerpts = []

    def iter_sequences() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for excerpt_id, (
            _,
            distinct_words,
            word_indices,
            words_per_text,
        ) in excerpts.numbered(_tokenize_batches(batches)):
            units, train_counts = lexicon.look_up_distinct(distinct_words)
            is_missing = np.zeros(len(distinct_words), bool)
            if joined is not None:
                is_missing[train_counts == 0] = joined.may_hold(
                    distinct_words.filter(train_counts == 0)
                )
            tokens = _to_token_sequence(
                excerpts.mark_missing_words(units, is_missing),
                word_indices,
                words_per_text,
            )
            if is_missing.any():
                excerpt_tokens = tokens[excerpts.excerpt_mask(tokens)]
                missing_words = distinct_words.filter(is_missing)
                pending_excerpts.append(
                    excerpts.serialize_excerpt(
                        _BIGRAMS_SCHEMA,
                        excerpt_id,
                        excerpt_tokens,
                        missing_words,
                        units[is_missing],
                    )
                )
            yield tokens, ~excerpts.unresolved_bigram_mask(tokens)

    for blocks in count_bigram_blocks(iter_sequences(), lexicon.units, buckets):
        yield record_batch(
            _BIGRAMS_SCHEMA, **dict(zip(blocks.column_names, blocks.columns))
        )
        yield from pending_excerpts
        pending_excerpts.clear()


def _count_unresolved_bigrams(
    batches: Iterable[pa.RecordBatch], units: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    def iter_sequences() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, excerpt in excerpts.deserialize_excerpts(batches):
            tokens, word_units, entries = excerpt
            word_units[entries["place"].to_numpy()] = entries["unit"].to_numpy()
            yield excerpt.filled(word_units), excerpts.unresolved_bigram_mask(tokens)

    return count_bigram_blocks(iter_sequences(), units, buckets)


def _compute_partial_scores(
    batches: Iterable[pa.RecordBatch],
    lexicon: Lexicon,
    training_texts: int,
    class_of: np.ndarray,
    steps: np.ndarray,
    smoothing: float,
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores from lexicon words, and extract excerpts around all other words."""
    for excerpt_id, (
        batch,
        distinct_words,
        word_indices,
        words_per_text,
    ) in excerpts.numbered(_tokenize_batches(batches)):
        units, train_counts = lexicon.look_up_distinct(distinct_words)
        is_missing = train_counts == 0
        tokens = _to_token_sequence(
            excerpts.mark_missing_words(class_of[units], is_missing),
            word_indices,
            words_per_text,
        )
        classes = np.maximum(tokens, 0)
        train_counts = _to_token_sequence(
            train_counts, word_indices, words_per_text, training_texts
        )
        scores = np.where(
            excerpts.unresolved_bigram_mask(tokens),
            0,
            steps[np.roll(classes, 1), classes],
        )
        scores += np.log10(np.where(tokens < 0, 1, train_counts + smoothing))

        in_excerpt = excerpts.excerpt_mask(tokens)
        partial_scores = record_batch(
            _PARTIAL_SCORES_SCHEMA,
            doc_id=batch["doc_id"],
            n_tokens=words_per_text + 1,
            n_excerpted=segment_sums(in_excerpt, words_per_text + 1),
            **_aggregate_by_text(words_per_text + 1, train_counts, scores),
        )
        texts = pa.ListArray.from_arrays(
            [0, len(partial_scores)], partial_scores.to_struct_array()
        )
        missing_entries = distinct_words.filter(is_missing), class_of[units[is_missing]]
        yield excerpts.serialize_excerpt(
            _SCORED_EXCERPTS_SCHEMA,
            excerpt_id,
            tokens[in_excerpt],
            *missing_entries,
            texts=texts,
        )


def _finalize_scores(
    batches: Iterable[pa.RecordBatch],
    class_of: np.ndarray,
    steps: np.ndarray,
    smoothing: float,
) -> Iterator[pa.RecordBatch]:
    """Add the scores of unresolved words and their adjacent transitions to each partial score."""
    for row, excerpt in excerpts.deserialize_excerpts(batches):
        tokens, word_classes, entries = excerpt
        word_indices, entry_counts, units = (
            entries[name].to_numpy() for name in ("place", "n", "unit")
        )
        word_classes[word_indices[units >= 0]] = class_of[units[units >= 0]]
        word_counts = np.zeros_like(word_classes)
        word_counts[word_indices] = entry_counts
        classes = excerpt.filled(word_classes)
        train_counts = np.where(tokens < 0, excerpt.filled(word_counts), 0)
        scores = np.where(
            excerpts.unresolved_bigram_mask(tokens),
            steps[np.roll(classes, 1), classes],
            0,
        )
        scores += np.log10(np.where(tokens < 0, train_counts + smoothing, 1))

        partial_scores = pa.RecordBatch.from_struct_array(row["texts"].flatten())
        deltas = _aggregate_by_text(
            partial_scores["n_excerpted"].to_numpy(), train_counts, scores
        )
        totals = {
            name: partial_scores[name].to_numpy() + delta
            for name, delta in deltas.items()
        }
        yield record_batch(
            _SCORES_SCHEMA,
            doc_id=partial_scores["doc_id"],
            n_tokens=partial_scores["n_tokens"],
            **totals,
        )


def _aggregate_by_text(
    lengths: np.ndarray, train_counts: np.ndarray, scores: np.ndarray
) -> dict[str, np.ndarray]:
    """Aggregate per-token `train_counts` and `scores` into per-text metrics."""
    text_ids = segment_ids(lengths)
    return {
        "n_known": segment_sums(train_counts > 0, lengths),
        "base_score": np.bincount(text_ids, np.log10(train_counts + 1), len(lengths)),
        "score": np.bincount(text_ids, scores, len(lengths)),
    }
