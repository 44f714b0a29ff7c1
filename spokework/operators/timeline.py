"""As-of joins that look up the snapshot in effect at a given time, and its state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    expr,
    lit,
    max_by,
    row_number,
    when,
)

from spokework.functions.clock import to_microseconds
from spokework.operators.lookup import Lookup
from spokework.operators.ordering import GlobalWindow

# A key's states are merged and searched within pages of this many snapshots.
_SNAPSHOTS_PER_PAGE = 2048


@dataclass(frozen=True)
class Timeline:
    """An index of snapshots, each valid from its timestamp until the next; the last is open-ended.

    Each period is indexed in a grid of time buckets whose width is the next power of 16 above its
    length, and a row probes its bucket in each grid in use. A row is therefore compared with at
    most 17 periods per grid, however unevenly the snapshots are spaced.
    """

    id_column: str
    filed: Lookup
    grids: list[int]
    first: int | None
    last: int | None

    @classmethod
    def of(cls, snapshots: DataFrame, time_column: str, id_column: str) -> Timeline:
        """Index `snapshots` by `time_column`, keeping the greatest id when timestamps tie."""
        by_timestamp = snapshots.groupBy(to_microseconds(time_column).alias("_from"))
        window = GlobalWindow(
            by_timestamp.agg(F.max(id_column).alias(id_column)), "_from"
        )
        periods = window.rows.withColumns(
            {"_until": window.following("_from"), "_position": window.row_number()}
        ).withColumn("_bits", expr("4 * length(hex(_until - _from))"))
        first, last, grids = periods.selectExpr(
            "min(_from)", "max(_from)", "collect_set(_bits)"
        ).first()
        grids = sorted(grids) or [0]
        # The last period is open-ended, so index it in its start bucket, which later rows probe.
        buckets = expr("sequence(_from >> _bits, coalesce(_until - 1, _from) >> _bits)")
        bucketed_periods = periods.fillna(grids[0], "_bits").withColumn(
            "_bucket", explode(buckets)
        )
        return cls(id_column, Lookup.of(bucketed_periods), grids, first, last)

    def attach_to(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add the id of the snapshot in effect at each row's timestamp; null if there is none."""
        return self._locate(df, time_column).select(*df.columns, self.id_column)

    def states(self, entries: DataFrame, key: str, state: Column) -> Lookup:
        """Build each `key`'s history of `state`, an aggregate of its `entries` in one snapshot.

        Consecutive snapshots with the same state merge into one row, valid from `held_from` until
        `held_until` in microseconds. The table grows with the number of changes, not snapshots.
        """
        periods = self.filed.rows.filter("_bucket = _from >> _bits")
        period_entries = entries.filter(col(key).isNotNull()).join(
            periods, self.id_column
        )
        snapshot_states = (
            period_entries.withColumn("_page", _page())
            .repartition(key, "_page")
            .groupBy(key, "_page", "_position", "_from", "_until")
            .agg(state.alias("state"))
        )
        # Gaps and islands: position minus row number is constant within a run of the same state.
        state_window = Window.partitionBy(key, "_page", "state").orderBy("_position")
        runs = snapshot_states.withColumn(
            "_run", col("_position") - row_number().over(state_window)
        )
        merged = runs.groupBy(key, "_page", "state", "_run").agg(
            F.min("_from").alias("held_from"),
            max_by("_until", "_from").alias("held_until"),
        )
        return Lookup.of(merged.drop("_run"))

    def attach_state(
        self, df: DataFrame, time_column: str, states: Lookup, key: str
    ) -> DataFrame:
        """Add the id of the snapshot in effect and its `state` for each `key`; null if none."""
        in_effect = expr(
            "held_from <= _at AND (held_until IS NULL OR _at < held_until)"
        )
        with_snapshot = self._locate(df, time_column).withColumn("_page", _page())
        with_state = states.attach_to(with_snapshot, [key, "_page"], where=in_effect)
        return with_state.select(*df.columns, self.id_column, "state")

    def _locate(self, df: DataFrame, time_column: str) -> DataFrame:
        grids = when(col("_at") >= self.first, lit(self.grids))
        probes = (
            df.withColumns(
                {"_at": to_microseconds(time_column), "_last": lit(self.last)}
            )
            .withColumn("_bits", explode_outer(grids))
            .withColumn("_bucket", expr("least(_at, _last) >> _bits"))
        )
        in_effect = expr("_from <= _at AND (_until IS NULL OR _at < _until)")
        return (
            self.filed.attach_to(probes, ["_bits", "_bucket"], where=in_effect)
            .filter("_position IS NOT NULL OR _bits IS NULL")
            .select(*df.columns, self.id_column, "_at", "_position")
        )


def _page() -> Column:
    return expr(f"_position DIV {_SNAPSHOTS_PER_PAGE}")
