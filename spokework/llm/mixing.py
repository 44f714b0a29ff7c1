"""Resampling corpus sources to target weights with Pareto order sampling (Rosén 1997).

A source's target is first filled with whole copies of all its documents. For the remainder, each
document gets an inclusion probability proportional to its preference (sampling weight). Documents
with probability 1 always get an extra copy. The rest are ranked by the ratio of their random odds
to their inclusion odds, and are selected in rank order until the remainder is filled.

Only sizes are shuffled. They are aggregated into one row of sampling parameters per source, which
determines each document's copy count without moving its text. The exception is rows with duplicate
ids, which are shuffled once to be numbered.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    rint,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spokework.llm.frames import (
    nest_rows,
    constant_array,
    with_duplicate_number,
    unnest_rows,
    with_running_totals,
)
from spokework.operators.lookup import Lookup
from spokework.storage.scratch import materialize

WeightFunction = Callable[[DataFrame], DataFrame]

# Quantise preferences to this many steps per doubling to keep their cardinality low per source.
_PREFERENCE_STEPS = 16


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a corpus mix.

    `weigh` adds a `weight` column to a DataFrame with one row per `source`. A budget of `volume`
    times the corpus size is allocated to the sources by weight. Each source is capped at
    `max_copies` times its own size, and any shortfall is redistributed to the others by weight.
    """

    weigh: WeightFunction
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get a weight of 0."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = [asc_nulls_last("source")]
        numbered = with_running_totals(sources, lit(0), order, place=lit(1))
        index = ((col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", constant_array(weights, "double")[index]
        ).drop("place")

    return assign_weights


def count_copies(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    preference: Callable[[Column], Column] = sqrt,
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its `copies` in the mix.

    `inclusion` is the row's probability of being sampled in addition to the source's whole copies.
    It scales with `preference`, an expression over the size and any column of `docs`. The sample
    size is fixed in units of `size`, so a source misses its target by at most half a document; a
    size of 1 samples a fixed number of documents. Sampling depends only on the seed and row contents.

    Null is treated as a separate source. Null and negative sizes count as 0, and rows without a
    positive preference get whole copies only. Each row is sampled separately, even if it is a
    duplicate or its `doc_id` is null or non-unique. Empty input returns no rows. Other columns pass
    through unless an added column has the same name.
    """
    copy_counts = _compute_copy_counts(docs, config, size, preference)
    return unnest_rows(
        copy_counts, "size", "source_size", "target", "inclusion", "copies"
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    preference: Callable[[Column], Column] = sqrt,
) -> DataFrame:
    """Return each row of `docs` unchanged, once per copy assigned by `count_copies`."""
    copy_counts = _compute_copy_counts(docs, config, size, preference)
    return unnest_rows(
        copy_counts.select("row", explode(array_repeat(lit(0), "copies")))
    )


def _compute_copy_counts(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    preference: Callable[[Column], Column],
) -> DataFrame:
    size = greatest(size.cast("long"), lit(0))
    steps = rint(log2(preference(size)) * _PREFERENCE_STEPS)
    rows = nest_rows(
        docs,
        key=struct(col("source").alias("source")),
        size=size,
        preference=F.pow(2.0, steps / _PREFERENCE_STEPS),
        draw=xxhash64(lit(config.seed), "doc_id", size),
    )
    rows, sizes = _redraw_duplicates(rows)
    sources = _compute_sampling_rates(_compute_source_targets(sizes, config), sizes)
    sampling_params = Lookup.of(
        sources.rows.join(_find_cutoff_ranks(sources, sizes), "key", "left")
    )
    is_sampled = coalesce(_sampling_rank() <= col("last_rank"), lit(False))
    return sampling_params.attach_to(rows, ["key"]).withColumns(
        {
            "inclusion": _inclusion_probability(),
            "copies": col("whole_copies") + is_sampled.cast("int"),
        }
    )


def _redraw_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rehash duplicate `draw` values; return the rows and a materialized copy without `row`."""
    key_cols = ["size", "draw"]
    sizes = materialize(rows.drop("row"), "sizes")
    duplicate_keys = Lookup.of(
        sizes.groupBy(key_cols).count().filter("count > 1").select(key_cols)
    )
    if not duplicate_keys.row_count:
        return rows, sizes
    duplicates = with_duplicate_number(
        duplicate_keys.attach_to(rows, key_cols, "semi"), struct(key_cols)
    )
    rehashed = duplicates.withColumn("draw", xxhash64("draw", "repeat"))

    def replace_duplicates(df: DataFrame) -> DataFrame:
        return duplicate_keys.attach_to(df, key_cols, "anti").unionByName(
            rehashed.select(df.columns)
        )

    return replace_duplicates(rows), materialize(replace_duplicates(sizes), "sizes")


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target size, split into whole copies and a remainder.

    Sources reach their cap in order of size-to-weight ratio. For each source, assuming all earlier
    ones are capped, the remaining budget gives a candidate allocation per unit of weight. The
    actual allocation is the largest candidate.
    """
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = config.weigh(materialize(totals.select("*", "key.source"), "sources"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = materialize(
        sources.select("key", "source_size", weight.alias("weight")), "weights"
    )
    corpus_size, eligible_size = sources.selectExpr(
        "sum(source_size)", "sum(source_size) FILTER (WHERE weight > 0)"
    ).first()

    uncapped_totals = with_running_totals(
        sources.filter("weight > 0"),
        lit(0),
        [try_divide("source_size", "weight").desc(), "key"],
        lasting_size=col("source_size"),
        lasting_weight=col("weight"),
    )
    capped_size = config.max_copies * ((eligible_size or 0) - col("lasting_size"))
    allocations = (config.volume * (corpus_size or 0) - capped_size) / col(
        "lasting_weight"
    )
    size_per_weight = uncapped_totals.agg(F.max(allocations)).first()[0] or 0.0

    target = least(
        size_per_weight * col("weight"), config.max_copies * col("source_size")
    )
    whole_copies = floor(target / greatest("source_size", lit(1))).cast("int")
    return sources.select(
        "key",
        "source_size",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        (target - whole_copies * col("source_size")).alias("remainder"),
    )


def _compute_sampling_rates(sources: DataFrame, sizes: DataFrame) -> Lookup:
    """Add the `rate` at which each source's expected sample size equals its remainder.

    The rate is the inclusion probability per unit of preference. Documents with the highest
    preference reach probability 1 first; this cap is handled as in `_compute_source_targets`.
    """
    eligible = sizes.filter("preference > 0")
    levels = eligible.groupBy("key", "preference").agg(F.sum("size").alias("size"))
    window = Window.partitionBy("key").orderBy("preference")
    capped_size = F.sum("size").over(Window.partitionBy("key")) - F.sum("size").over(
        window
    )
    uncapped_weighted_size = F.sum(col("size") * col("preference")).over(window)
    rates = sources.join(levels, "key", "left").withColumn(
        "rate", try_divide(col("remainder") - capped_size, uncapped_weighted_size)
    )
    return Lookup.of(rates.groupBy(*sources.columns).agg(F.max("rate").alias("rate")))


def _find_cutoff_ranks(sources: Lookup, sizes: DataFrame) -> DataFrame:
    """Find the rank at which each source's cumulative size is closest to its remainder."""
    ranked = (
        sources.attach_to(sizes, ["key"])
        .groupBy("key", "remainder", _sampling_rank().alias("rank"))
        .agg(F.sum("size").alias("size"))
        .filter("rank IS NOT NULL")
    )
    cumulative = with_running_totals(ranked, col("key"), ["rank"], so_far=col("size"))
    selected = cumulative.filter("so_far - size / 2 <= remainder")
    return selected.groupBy("key").agg(F.max("rank").alias("last_rank"))


def _inclusion_probability() -> Column:
    return least(greatest(col("rate") * col("preference"), lit(0.0)), lit(1.0))


def _sampling_rank() -> Column:
    """Return random odds divided by inclusion odds: 0 at probability 1, null at probability 0."""
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / float(1 << 52)
    return try_divide(
        uniform * (1 - _inclusion_probability()),
        (1 - uniform) * _inclusion_probability(),
    )
