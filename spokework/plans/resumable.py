"""The ranking job, split into checkpointed stages so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spokework.operators.matching import match_stations
from spokework.operators.prepare import prepare_rides
from spokework.operators.ranking import rank_in_zones, count_rides_per_station
from spokework.operators.spatial import locate_stations
from spokework.storage.store import Change, Store

_MATCHED_COLUMNS = ("ride_id", "start_time", "start_station_id", "stop_station_id")


class StagedRanking:
    """A resumable job with stages `prepared_rides`, `station_zones`, `matched_rides` and `ranking`.

    `inputs` holds the tables `rides`, `stations` and `zones`. Only the first two stages read them,
    so `inputs` can be omitted once those stages are complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inputs: Mapping[str, DataFrame] | None = None,
    ):
        self._store = Store(spark, root)
        self._inputs = inputs or {}

    def stage(self, name: str) -> DataFrame:
        """Return a stage's saved table, first computing it and its upstream stages if needed."""
        if not self._store.find(name):
            self.draft(name).commit()
        return self._store.read_saved(name, name)

    def draft(self, name: str) -> Change:
        """Write a stage's files. The stage is not complete until the change is committed."""
        df = self._compute(name)
        change = self._store.begin(name)
        change.write(name, df)
        return change

    def _compute(self, name: str) -> DataFrame:
        match name:
            case "prepared_rides":
                return prepare_rides(self._inputs["rides"])
            case "station_zones":
                return locate_stations(self._inputs["stations"], self._inputs["zones"])
            case "matched_rides":
                rides = self.stage("prepared_rides").select(*_MATCHED_COLUMNS)
                return match_stations(rides, self.stage("station_zones"))
            case "ranking":
                counts = count_rides_per_station(
                    self.stage("matched_rides"), "start_short_name"
                )
                return rank_in_zones(counts, self.stage("station_zones"))
        raise ValueError(f"unknown stage {name!r}")
