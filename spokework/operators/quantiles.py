"""Exact quantiles per group, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from spokework.storage.scratch import checkpoint


def get_values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: Mapping[str, Column],
    bin_width: float,
) -> DataFrame:
    """Return each group's `size` and its values at the given positions in ascending order.

    Each position is a 0-based expression over `size`. Values are first counted in bins of
    `bin_width`. A cumulative sum over each group's bins identifies those containing the requested
    positions, and only those bins are sorted by value.
    """
    counts = checkpoint(df.groupBy(*keys, value).agg(count("*").alias("copies")))
    counts = counts.withColumn("bin", floor(col(value) / bin_width)).filter(
        "bin IS NOT NULL"
    )

    def contains(position: Column) -> Column:
        return (col("before") <= position) & (position < col("before") + col("copies"))

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("copies").over(window) - col("copies")

    group = Window.partitionBy(*keys)
    target_bins = (
        counts.groupBy(*keys, "bin")
        .agg(F.sum("copies").alias("copies"))
        .withColumns(
            {
                "size": F.sum("copies").over(group),
                "before": count_preceding(group.orderBy("bin")),
            }
        )
        .filter(reduce(or_, map(contains, positions.values())))
        .drop("copies")
    )
    offset_in_bin = count_preceding(Window.partitionBy(*keys, "bin").orderBy(value))
    aggs = [
        F.max(when(contains(p), col(value))).alias(name)
        for name, p in positions.items()
    ]
    return (
        counts.join(target_bins, [*keys, "bin"])
        .withColumn("before", col("before") + offset_in_bin)
        .groupBy(*keys, "size")
        .agg(*aggs)
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    bin_width: float,
) -> DataFrame:
    """Compute each group's `size` and the named quantiles using linear interpolation."""
    positions = {
        name: (col("size") - 1) * quantile for name, quantile in quantiles.items()
    }
    bounds = {
        f"{name}_{side}": round_func(position)
        for name, position in positions.items()
        for side, round_func in (("below", floor), ("above", ceil))
    }

    def interpolate(name: str) -> Column:
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        return (
            lower + (upper - lower) * (positions[name] - floor(positions[name]))
        ).alias(name)

    bound_values = get_values_at_positions(df, keys, value, bounds, bin_width)
    return bound_values.select(*keys, "size", *map(interpolate, quantiles))
