"""Document fingerprints as threshold-scaled sketches (FracMinHash, Irber et al. 2022).

A sketch keeps every shingle hash that falls below a fixed fraction of the hash range. Its size
grows with the text, and all texts sample the same shingles. This makes it possible to find a
paragraph inside a book, and merging two sketches gives exactly the sketch of both texts. Everything
here is implemented with column expressions.

A short text may have no hash below the threshold. It then keeps its minimum hash so that it does
not match every other short text. That hash is not part of the sample, so it cannot be used to
estimate containment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    conv,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from spokework.llm.frames import nest_rows, let, unnest_rows
from spokework.llm.words import extract_words

_HASH_RANGE = 1 << 63


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches that sample `fraction` of a text's shingles of `shingle_words` words.

    Sketches are only comparable if they were built with the same settings.
    """

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs a fraction in (0, 1] and shingles of a word or more"
            )

    @property
    def threshold(self) -> int:
        """The highest hash that is always retained."""
        return int(self.fraction * _HASH_RANGE) - 1

    def sketch(self, text: Column | str) -> Column:
        """Return the sorted, distinct hashes retained from the full text.

        Case and spacing are normalized. A text with too few words for a shingle forms one shorter
        shingle. The sketch is empty only for null texts and texts with no words.
        """

        def build_sketch(words: Column) -> Column:
            starts = sequence(
                lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
            )
            hashes = transform(
                starts,
                lambda start: shiftrightunsigned(
                    xxhash64(F.slice(words, start, self.shingle_words)), 1
                ),
            )
            retained = sort_array(array_distinct(self.rescale(hashes)))
            return when(size(words) > 0, retained).otherwise(
                array().cast("array<long>")
            )

        return let(extract_words(lower(text)), build_sketch)

    def rescale(self, sketch: Column | str) -> Column:
        """Downsample a sketch built with a larger fraction to this sketcher's fraction."""

        def filter_hashes(hashes: Column) -> Column:
            max_hash = greatest(array_min(hashes), lit(self.threshold))
            return let(
                max_hash, lambda cutoff: F.filter(hashes, lambda value: value <= cutoff)
            )

        return let(sketch, filter_hashes)

    def merge(self, sketch: Column | str, other: Column | str) -> Column:
        """Merge two sketches into the sketch of both texts."""
        return self.rescale(sort_array(array_union(sketch, other)))

    def estimated_shingles(self, sketch: Column | str) -> Column:
        """Estimate the number of distinct shingles in a text, or return 0 if none were sampled."""
        return (
            size(F.filter(sketch, lambda value: value <= self.threshold))
            / self.fraction
        )

    def fingerprint_documents(self, docs: DataFrame) -> DataFrame:
        """Add each text's `sketch` and its estimated distinct shingle count, `estimated_shingles`.

        The estimate is 0 if no hash is below the threshold, in which case the text's `containment`
        is unknown. Duplicate rows get identical sketches, and empty input returns no rows. Other
        columns, including null ones, pass through unless an added column has the same name.
        """
        rows = nest_rows(docs, sketch=self.sketch("text"))
        rows = rows.withColumn("estimated_shingles", self.estimated_shingles("sketch"))
        return unnest_rows(rows, "sketch", "estimated_shingles")

    def merge_all(self, docs: DataFrame) -> DataFrame:
        """Return the union of all sketches, one `hash` per row because it grows with the corpus."""
        return docs.select(explode(self.sketch("text")).alias("hash")).distinct()

    def containment_in(self, docs: DataFrame, corpus_hashes: DataFrame) -> DataFrame:
        """Estimate the `containment` of each `doc_id`'s text in the output of `merge_all`.

        Rows with the same id, including null, count as one document. An empty sketch returns 0. As
        with `containment`, a sketch with no hash below the threshold gives no valid estimate.
        """
        hashes = docs.select("doc_id", explode_outer(self.sketch("text")).alias("own"))
        # Salt the null join keys of empty sketches to avoid skew. The salt is negative and hashes
        # never are, so it cannot match.
        salt = xxhash64("doc_id").bitwiseOR(-_HASH_RANGE)
        joined = hashes.join(
            corpus_hashes, coalesce("own", salt) == col("hash"), "left"
        )
        match_ratio = count("hash") / greatest(count("own"), lit(1))
        return joined.groupBy("doc_id").agg(match_ratio.alias("containment"))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of `query`'s shingles found in `reference`; 0 for an empty sketch.

    A `query` with no hash below the threshold gives no valid estimate. Longer texts do not retain
    its only hash, so the result is 0 even if they contain its full text. To distinguish this from a
    measured 0, check the query's `Sketcher.estimated_shingles`, which is 0 in that case.
    """
    return size(array_intersect(query, reference)) / greatest(size(query), lit(1))


def jaccard_similarity(sketch: Column | str, other: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both sketches are empty."""
    intersection = array_intersect(sketch, other)
    union = array_union(sketch, other)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch as a string of 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def from_hex(fingerprint: Column | str) -> Column:
    """Parse a sketch serialized by `to_hex`."""
    hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hashes, lambda digits: conv(digits, 16, 10).cast("long"))
