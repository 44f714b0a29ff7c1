"""Hot key detection, so that only skewed keys need special handling.

Pre-aggregating all rows before a window protects against skew from duplicates, but on unskewed
data it needlessly shuffles every row twice. A small sample distinguishes the two cases. Sampling
affects only the query plan, never the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

# Approximate row count at which a key is considered hot.
FLOOD_ROWS = 50_000

_SAMPLED_PER_FLOOD = 20
_MAX_LISTED = 500


def build_hot_key_condition(rows: DataFrame, *columns: str) -> Column | None:
    """Return a predicate matching rows whose `columns` form a hot key, or None if there are none.

    If there are too many hot keys to list, the predicate matches all rows.
    """
    key_hash = xxhash64(*columns)
    sample = rows.sample(min(1.0, _SAMPLED_PER_FLOOD / FLOOD_ROWS), seed=0)
    counts = sample.groupBy(key_hash.alias("value")).count()
    hot_keys = counts.filter(col("count") >= min(_SAMPLED_PER_FLOOD, FLOOD_ROWS))
    hot_hashes = [row.value for row in hot_keys.take(_MAX_LISTED + 1)]
    if len(hot_hashes) > _MAX_LISTED:
        return lit(True)
    return key_hash.isin(hot_hashes) if hot_hashes else None


def collapse_hot_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate heavily repeated rows, storing their count in `copies`; other rows get 1."""
    with_copies = rows.withColumn("copies", lit(1).cast("long"))
    is_hot_key = build_hot_key_condition(rows, *rows.columns)
    if is_hot_key is None:
        return with_copies
    deduplicated = (
        rows.filter(is_hot_key).groupBy(*rows.columns).agg(count("*").alias("copies"))
    )
    return with_copies.filter(~is_hot_key).unionByName(deduplicated)
