"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokework.session import use_default_settings, scan_wide_rows
from spokework.storage import files
from spokework.storage.scratch import new_scratch_path, materialize


def nest_rows(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest each row in a `row` struct alongside `columns` to avoid column name collisions."""
    return rows.select(
        struct("*").alias("row"), *[c.alias(name) for name, c in columns.items()]
    )


def unnest_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the `nest_rows` struct and append `extra_columns`, replacing same-named fields."""
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *[col("row")[name].alias(name) for name in fields], *extra_columns
    )


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the `conditions` that are true, in order."""
    labels = array(*[when(condition, name) for name, condition in conditions.items()])
    return array_compact(labels.cast("array<string>"))


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length, sent to the JVM as a single JSON string."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def range_index(key: Column, bounds: Sequence, key_type: str) -> Column:
    """Count the sorted `bounds` that are <= `key` using binary search. A null key gives 0."""
    bounds_array = constant_array(bounds, key_type)
    steps = constant_array(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_batches(
    rows: DataFrame,
    schema: pa.Schema,
    func: Callable[..., Iterator[pa.RecordBatch]],
    *args,
) -> DataFrame:
    """Apply `func(batches, *args)` to each partition and return a DataFrame with `schema`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches, *args)
        # Python workers are reused, and Arrow's pool would otherwise retain this task's memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, from_arrow_schema(schema))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes each write's shuffle files as soon as it finishes."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return use_default_settings(spark, settings)


def settle(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` in shared scratch storage and clean up the upstream shuffle files."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, purpose)


def materialize_wide(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize wide rows like `settle`, reading them back in small batches."""
    return _save_wide(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def briefly_settled(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize wide rows for use only within a `with` block, deleting the files on exit."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    materialized = _save_wide(rows, path)
    try:
        yield materialized
    finally:
        files.delete_path(spark, path)


def _save_wide(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with eager_shuffle_cleanup(spark):
        rows.write.parquet(path)
    return scan_wide_rows(
        spark, lambda session: session.read.schema(rows.schema).parquet(path)
    )


def with_running_totals(
    rows: DataFrame,
    group_key: Column,
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add a running total per `group_key` for each of `amounts`, including the current row.

    A plain window would sort an entire group in one task. Instead, the data is range-partitioned
    and each partition is windowed separately. Only a partition's first group can start in an
    earlier partition, so the carried-over totals need at most one row per partition.
    """
    partitioned = rows.withColumn("_group", group_key).repartitionByRange(
        "_group", *order_by
    )
    partitioned = materialize(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    )
    join_key = struct("_range", "_group").alias("_piece")

    subtotals = partitioned.groupBy("_range", "_group").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = subtotals.select(
        join_key,
        struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in amounts]
        ).alias("_carried"),
        count("*").over(preceding_window).alias("_earlier"),
    ).where("_earlier > 0")

    local_window = Window.partitionBy("_range", "_group").orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = [
        (
            F.sum(amount).over(running_window) + coalesce(col("_carried")[name], lit(0))
        ).alias(name)
        for name, amount in amounts.items()
    ]
    joined = partitioned.select("*", join_key).join(
        broadcast(offsets), "_piece", "left"
    )
    return joined.select(*rows.columns, *running_totals)


def with_duplicate_number(rows: DataFrame, key: Column) -> DataFrame:
    """Add a 1-based row number `repeat` per `key` to `nest_rows` output, for groups of any size.

    Rows are ordered by content hash, and arrival order only breaks ties between identical rows, so
    the result does not depend on partitioning. The arrival order is materialized first, because a
    retried task may see its rows in a different order.
    """
    sort_columns = {
        "_content": xxhash64(col("row").cast("string")),
        "_arrival": monotonically_increasing_id(),
    }
    materialized = materialize(rows.withColumns(sort_columns), "ties")
    return with_running_totals(
        materialized, key, list(sort_columns), repeat=lit(1)
    ).drop(*sort_columns)
