"""Deterministic uniform sampling with an exact sample size."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, sequence, xxhash64

from spokework.operators.lookup import Lookup
from spokework.operators.ordering import expand_range

DEFAULT_SIZE = 40_000
DEFAULT_SEED = 0

_FINGERPRINT = ("_high", "_low")
_FEW_COPIES = 8


@dataclass(frozen=True)
class Sample:
    """Sampled rows, with the sample and population sizes."""

    rows: DataFrame
    size: int
    population: int

    @property
    def scale(self) -> float:
        """The sampling weight: the number of population rows each sampled row represents."""
        return self.population / self.size if self.size else 1.0


def _fingerprint(columns: list[str]) -> dict[str, Column]:
    """Build a 128-bit row hash. Null flags are included because the hash function skips nulls."""
    hash_inputs = [*columns, *map(isnull, columns)]
    return {name: xxhash64(lit(name), *hash_inputs) for name in _FINGERPRINT}


def draw(rows: DataFrame, size: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED) -> Sample:
    """Sample `size` rows uniformly without replacement, or all rows if there are at most `size`.

    Each row gets a sampling key hashed from the seed, its content and its index among duplicates,
    and the smallest keys are selected. The sample is therefore independent of input order and
    partitioning, and duplicates are separate candidates. Only fingerprints are shuffled; full rows
    are fetched only for the selected keys.
    """
    if size < 0:
        raise ValueError("a sample cannot have a negative size")
    population = rows.count()
    if population <= size:
        return Sample(rows, population, population)

    fingerprinted = rows.withColumns(_fingerprint(rows.columns))
    fingerprint_counts = fingerprinted.groupBy(*_FINGERPRINT).agg(
        count("*").alias("copies")
    )
    selected = _winners(
        _assign_sampling_keys(fingerprint_counts, seed), size, population
    )
    matched = selected.attach_to(fingerprinted, _FINGERPRINT, "inner")
    deduplicated = matched.dropDuplicates(list(_FINGERPRINT))
    sampled = deduplicated.withColumn("_copy", explode(sequence(lit(1), "_drawn")))
    return Sample(sampled.select(*rows.columns), size, population)


def _assign_sampling_keys(fingerprint_counts: DataFrame, seed: int) -> DataFrame:
    """Assign a sampling key to each copy of a row, spreading large groups across tasks first."""
    copy_ranges = fingerprint_counts.withColumn("first", lit(1).cast("long"))
    is_large = col("copies") > _FEW_COPIES
    small_groups = copy_ranges.filter(~is_large).withColumn(
        "copy", explode(sequence("first", "copies"))
    )
    large_groups = expand_range(copy_ranges.filter(is_large), "first", "copies", "copy")
    sampling_key = xxhash64(lit(seed), *_FINGERPRINT, "copy")
    return small_groups.unionByName(large_groups).select(
        *_FINGERPRINT, sampling_key.alias("ticket")
    )


def _winners(sampling_keys: DataFrame, size: int, population: int) -> Lookup:
    """Count how many of the `size` smallest sampling keys belong to each fingerprint.

    Only keys up to a threshold are sorted. If too few qualify, retry with a higher threshold.
    """
    expected_count = _tickets_to_expect(size)
    while True:
        threshold = min(int(expected_count / population * 2**64) - 2**63, 2**63 - 1)
        smallest_keys = (
            sampling_keys.filter(col("ticket") <= threshold)
            .orderBy("ticket", *_FINGERPRINT)
            .limit(size)
        )
        selected = Lookup.of(
            smallest_keys.groupBy(*_FINGERPRINT).agg(count("*").alias("_drawn"))
        )
        selected_count = selected.rows.agg(F.sum("_drawn")).first()[0] or 0
        if selected_count == size or expected_count >= population:
            return selected
        expected_count *= 2


def _tickets_to_expect(size: int) -> float:
    """Return an oversampling target more than ten standard deviations above `size`."""
    return size + 10 * math.sqrt(size) + 100
