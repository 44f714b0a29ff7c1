"""Split a table into shards of nearly equal size using sample-based range partitioning.

Records are ordered by a hash of their group, then a hash of their identity. A size-weighted sample
of those keys gives quantile boundaries for many more ranges than shards. Range sizes are computed
exactly, oversized ranges are resampled and split again, and consecutive ranges are packed into
shards. Slots are numbered per range, so no task ever holds a whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    get,
    greatest,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from spokework.llm.frames import (
    nest_rows,
    constant_array,
    range_index,
    get_shuffle_partitions,
    with_duplicate_number,
    unnest_rows,
)
from spokework.storage.scratch import materialize

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 24
# A range is oversized when it exceeds this multiple of the target size.
OVERFULL = 2

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_KEY_TYPE = "struct<group:long,member:long>"


class _ShardKey(NamedTuple):
    group: int
    member: int


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    size: Column,
    group: Column | str = "text",
    identity: Column | str = "doc_id",
    max_group_share: float = 0.5,
) -> DataFrame:
    """Add `size`, a zero-based `shard`, and a contiguous zero-based `slot` within that shard.

    Rows with the same `group` go to the same shard, unless their total size exceeds
    `max_group_share` of a shard, in which case the group is split by `identity`. The result does
    not depend on how `rows` is partitioned.

    Null is treated as a regular group or identity value. Sizes that are null or below 1 count as 1.
    Rows with the same group and identity get adjacent slots, unless they also exceed that share and
    are split. A single row is never split, so a very large row inflates its shard, and the last
    shards stay empty if there are too few rows. Empty input returns no rows. Other columns pass
    through unless an added column has the same name.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key = struct(xxhash64(group).alias("group"), xxhash64(identity).alias("member"))
    keyed = nest_rows(rows, key=key, size=greatest(size.cast("long"), lit(1)))
    bounds, ranges = _compute_balanced_ranges(keyed, n_shards, max_group_share)
    max_group_size = max_group_share * sum(stats.size for stats in ranges) / n_shards
    hot_keys = [
        r.low
        for r in ranges
        if r.low == r.high and r.rows > 1 and r.size > max_group_size
    ]
    if hot_keys:
        keyed = _salt_hot_keys(keyed, hot_keys)
        bounds, ranges = _compute_balanced_ranges(keyed, n_shards, max_group_share)

    assignments = constant_array(
        _assign_ranges_to_shards(ranges, n_shards, len(bounds) + 1),
        "struct<shard:int,slot:long>",
    )
    assignment = get(assignments, col("range"))
    offset_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    assigned = keyed.withColumn("range", _key_range_index(bounds)).withColumns(
        {"shard": assignment["shard"], "slot": assignment["slot"] + offset_in_range}
    )
    return unnest_rows(assigned, "size", "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write `assign_shards` output as Parquet, with one new directory per shard, in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _key_range_index(bounds: Sequence[_ShardKey]) -> Column:
    bound_dicts = [bound._asdict() for bound in bounds]
    return range_index(col("key"), bound_dicts, _KEY_TYPE)


def _salt_hot_keys(keyed: DataFrame, hot_keys: Sequence[Row]) -> DataFrame:
    """Salt `hot_keys` so that each matching row gets a distinct key within the same group."""
    key = col("key")
    is_hot = array_contains(
        constant_array([row.asDict() for row in hot_keys], _KEY_TYPE), key
    )
    salted_key = key.withField("member", xxhash64("key.member", "repeat"))
    salted = with_duplicate_number(keyed.filter(is_hot), key).withColumn(
        "key", salted_key
    )
    return keyed.filter(~is_hot).unionByName(salted.drop("repeat"))


def _compute_balanced_ranges(
    keyed: DataFrame, n_shards: int, max_group_share: float
) -> tuple[list[_ShardKey], list[Row]]:
    """Return boundaries that leave no splittable range oversized, along with per-range statistics.

    The data collected to the driver scales with the target number of ranges, not the row count.
    """
    keys = materialize(keyed.drop("row"), "keys")
    n_ranges = max(
        n_shards * RANGES_PER_SHARD, 4 * get_shuffle_partitions(keys.sparkSession)
    )
    agg_exprs = [
        "count(*) AS rows",
        "sum(size) AS size",
        "min(key) AS low",
        "max(key) AS high",
    ]
    bounds: list[_ShardKey] = []
    for attempt in count():
        with_range = keys.withColumn("range", _key_range_index(bounds))
        ranges = sorted(
            with_range.groupBy("range").agg(*map(expr, agg_exprs)).collect()
        )
        total_size = sum(stats.size for stats in ranges)
        target_size, max_group_size = (
            total_size / n_ranges,
            max_group_share * total_size / n_shards,
        )
        overfull = {
            stats.range: stats
            for stats in ranges
            if stats.size > OVERFULL * target_size
            and stats.low != stats.high
            and (stats.low.group != stats.high.group or stats.size > max_group_size)
        }
        if not overfull:
            return bounds, ranges

        stride = target_size / SAMPLES_PER_RANGE
        uniform = shiftrightunsigned(xxhash64(lit(attempt), "key"), 11) / float(1 << 53)
        sample = (
            with_range.filter(uniform * stride < col("size"))
            .filter(array_contains(constant_array(overfull, "int"), col("range")))
            .groupBy("range", "key")
            .agg(F.sum(greatest("size", lit(stride))).alias("weight"))
        )
        samples_by_range = {
            i: list(rows)
            for i, rows in groupby(sorted(sample.collect()), lambda row: row.range)
        }
        new_bounds = [
            _choose_split_points(stats, samples_by_range.get(i, []), target_size)
            for i, stats in overfull.items()
        ]
        bounds = sorted(set(bounds).union(*new_bounds))


def _choose_split_points(
    overfull: Row, sample: Sequence[Row], target_size: float
) -> Iterator[_ShardKey]:
    """Yield a split point for every `target_size` of sampled weight.

    A range that spans multiple groups is only split between groups.
    """
    is_multi_group = overfull.low.group != overfull.high.group

    def to_boundary(key: Row) -> _ShardKey:
        return _ShardKey(key.group, _LOWEST if is_multi_group else key.member)

    # This boundary always splits the range, which guarantees progress regardless of the sample.
    yield to_boundary(overfull.high)
    running_weight = 0.0
    for bound, members in groupby(sample, lambda row: to_boundary(row.key)):
        weight = sum(member.weight for member in members)
        if running_weight + weight > target_size:
            yield bound
            running_weight = 0.0
        if is_multi_group and weight > target_size and bound.group < _HIGHEST:
            yield _ShardKey(bound.group + 1, _LOWEST)
        running_weight += weight


def _assign_ranges_to_shards(
    ranges: Sequence[Row], n_shards: int, n_ranges: int
) -> list[dict | None]:
    """Return the shard and first slot of each range.

    Each shard targets an equal share of the remaining size.
    """
    assignments: list[dict | None] = [None] * n_ranges
    remaining = sum(stats.size for stats in ranges)
    shard = 0
    shard_size = 0
    slot = 0
    for stats in ranges:
        if shard_size and shard_size + stats.size / 2 > remaining / (n_shards - shard):
            remaining = remaining - shard_size
            shard = shard + 1
            shard_size = 0
            slot = 0
        assignments[stats.range] = {"shard": shard, "slot": slot}
        shard_size = shard_size + stats.size
        slot = slot + stats.rows
    return assignments
