"""Global window functions and integer range expansion without a single-task bottleneck."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from spokework.storage.scratch import checkpoint

_RANGE_COLUMN = "_range"


class GlobalWindow:
    """Window functions over a whole table.

    An unpartitioned window moves every row to one task. This class range-partitions the rows,
    evaluates the window within each partition, and combines the results using one aggregate per
    partition. The returned columns must be selected from `self.rows`.
    """

    def __init__(self, rows: DataFrame, *order: Column | str):
        ranged = rows.repartitionByRange(*order).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
        self.rows = checkpoint(ranged)
        self._window = Window.partitionBy(_RANGE_COLUMN).orderBy(*order)

    def running_total(self, amount: Column | str) -> Column:
        """Return the cumulative sum of the integer column `amount`, including the current row."""
        totals = [total or 0 for total in self._per_range(F.sum(amount))]
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._pick([0, *accumulate(totals)]) + F.sum(amount).over(running_window)

    def row_number(self) -> Column:
        """Return the 1-based global row number."""
        return self.running_total(lit(1))

    def following(self, key: str) -> Column:
        """Return the next row's `key`, which must be the ascending integer sort column."""
        minimums = self._per_range(F.min(key))
        backfilled = accumulate(
            reversed(minimums), lambda acc, x: acc if x is None else x
        )
        next_minimums = [*reversed(list(backfilled)), None][1:]
        return coalesce(lead(key).over(self._window), self._pick(next_minimums))

    def _per_range(self, agg_expr: Column) -> list[int | None]:
        results = dict(self.rows.groupBy(_RANGE_COLUMN).agg(agg_expr).collect())
        return [
            results.get(partition_id)
            for partition_id in range(max(results, default=0) + 1)
        ]

    @staticmethod
    def _pick(partition_values: list[int | None]) -> Column:
        return get(lit(partition_values).cast("array<long>"), col(_RANGE_COLUMN))


def expand_range(
    rows: DataFrame, start: str, end: str, name: str, piece: int = 4096
) -> DataFrame:
    """Explode each row into one row per integer `name` between columns `start` and `end` inclusive.

    Ranges are split into chunks of size `piece` and shuffled before being exploded, so a very large
    range neither builds a huge array nor runs in a single task.
    """
    # Chunks are tiny until exploded, so set the partition count to stop AQE from coalescing them.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = explode(sequence(start, end, lit(piece).cast("long")))
    chunks = rows.withColumn("_piece", starts).repartition(
        num_partitions, *rows.columns, "_piece"
    )
    values = sequence("_piece", least(end, col("_piece") + (piece - 1)))
    return chunks.select(*rows.columns, explode(values).alias(name))
