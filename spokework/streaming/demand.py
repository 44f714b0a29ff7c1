"""Live demand metrics computed from a stream of rides.

State is keyed by station or zone and time window, never by ride, and rides are partially
aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, when, window
from pyspark.sql.streaming import DataStreamWriter

from spokework.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    MINUTE,
    slot_number,
    slot_start,
)
from spokework.functions.geo import is_valid_point
from spokework.operators.matching import filter_known_stations, get_station_events
from spokework.operators.profiles import PROFILE_SCHEMA, explode_spanned_hours
from spokework.operators.ranking import (
    RANKING_SCHEMA,
    rank_in_zones,
    count_rides_per_station,
)
from spokework.operators.spatial import ZoneIndex
from spokework.schemas import LONG, TEXT, TIMESTAMP_NTZ, record
from spokework.storage.scratch import materialize
from spokework.storage.store import Store
from spokework.streaming.live import LiveAggregate, LiveTable


class _StationAggregate(LiveAggregate):
    """An aggregation by start station ID that stores results only for known stations."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stations: DataFrame,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, root, state_partitions)
        self._stations = stations

    def _rows(self, updates_df: DataFrame) -> DataFrame:
        return filter_known_stations(updates_df, self._stations)


class HourlyCounts(_StationAggregate):
    """Departure counts per station and clock hour."""

    schema = record(short_name=TEXT, hour_start=TIMESTAMP_NTZ, counts=LONG)
    keys = ("short_name", "hour_start")
    state_grows = True

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        hour_start = slot_start(slot_number("time", HOUR), HOUR).alias("hour_start")
        hourly_groups = get_station_events(stream_df).groupBy("short_name", hour_start)
        return hourly_groups.agg(count("*").alias("counts"))


class LiveProfile(_StationAggregate):
    """The hourly profile served by lookups. One state row holds a station's 24 hourly counts."""

    schema = PROFILE_SCHEMA
    keys = ("short_name", "start_hour")

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        hourly_counts_sql = ", ".join(
            f"count_if(hour = {hour})" for hour in range(HOURS_PER_DAY)
        )
        return (
            get_station_events(stream_df)
            .withColumn("hour", F.hour("time"))
            .groupBy("short_name")
            .agg(
                expr(f"array({hourly_counts_sql}) AS by_hour"),
                slot_number(F.min("time"), HOUR).alias("first_hour"),
                slot_number(F.max("time"), HOUR).alias("last_hour"),
            )
        )

    def _rows(self, updates_df: DataFrame) -> DataFrame:
        hourly_df = (
            super()._rows(updates_df).withColumn("start_hour", explode_spanned_hours())
        )
        return hourly_df.withColumn("counts", expr("by_hour[start_hour]"))


class BusySessions(_StationAggregate):
    """Sessions of departures per station, with at most 15 minutes between consecutive rides.

    Spark's session windows do not support update mode and need a watermark to close. However, rides
    in the same 15-minute bucket always share a session, so the stream keeps one aggregate per
    bucket and sessionizes on read. This lets a late-arriving ride merge two sessions.
    """

    schema = record(
        short_name=TEXT,
        quarter=LONG,
        first_start=TIMESTAMP_NTZ,
        last_start=TIMESTAMP_NTZ,
        rides=LONG,
    )
    keys = ("short_name", "quarter")
    state_grows = True

    _GAP_SECONDS = 15 * MINUTE

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return (
            get_station_events(stream_df)
            .groupBy(
                "short_name", slot_number("time", self._GAP_SECONDS).alias("quarter")
            )
            .agg(
                F.min("time").alias("first_start"),
                F.max("time").alias("last_start"),
                count("*").alias("rides"),
            )
        )

    def read(self) -> DataFrame:
        """Return the sessions with at least two rides."""
        station_window = Window.partitionBy("short_name").orderBy("quarter")
        gap = col("first_start") - lag("last_start").over(station_window)
        is_same_session = gap <= expr(f"INTERVAL '{self._GAP_SECONDS}' SECOND")
        return (
            super()
            .read()
            .withColumn("opens", when(is_same_session, 0).otherwise(1))
            .withColumn("spell", F.sum("opens").over(station_window))
            .groupBy("short_name", "spell")
            .agg(
                F.min("first_start").alias("first_start"),
                F.max("last_start").alias("last_start"),
                F.sum("rides").alias("rides"),
            )
            .filter("rides >= 2")
            .drop("spell")
        )


class ZoneDemand(LiveAggregate):
    """Ride counts per zone, by start coordinates, in one-hour windows sliding every 15 minutes."""

    schema = record(ntacode=TEXT, period_start=TIMESTAMP_NTZ, rides=LONG)
    keys = ("ntacode", "period_start")
    state_grows = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zones: DataFrame,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, root, state_partitions)
        self._zones = zones

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(is_valid_point("start_lng", "start_lat"))
        return (
            ZoneIndex.of(self._zones.select("ntacode", "geometry"))
            .locate(valid_df, "start_lng", "start_lat", "inner")
            .groupBy("ntacode", window("started_at", "1 hour", "15 minutes"))
            .agg(count("*").alias("rides"))
            .withColumn("period_start", col("window.start"))
        )


class LiveRanking(LiveTable):
    """Station ranks per zone. One ride can change many ranks, so each batch writes a snapshot."""

    _VERSIONS_KEPT = 16

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        station_zones: DataFrame,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, root, state_partitions)
        self._station_zones = station_zones
        self._store = Store(spark, self.table_path, keep=self._VERSIONS_KEPT)

    def read(self) -> DataFrame:
        return self._store.read_latest("ranking", RANKING_SCHEMA)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        station_zones = materialize(self._station_zones, "station-zones")

        def write_ranking(counts_df: DataFrame, batch_id: int) -> None:
            with self._store.transaction(f"batch{batch_id}") as change:
                change.write("ranking", rank_in_zones(counts_df, station_zones))

        return (
            count_rides_per_station(stream_df)
            .writeStream.outputMode("complete")
            .foreachBatch(write_ranking)
        )
