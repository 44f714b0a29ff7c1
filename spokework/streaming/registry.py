"""A registry of every station the feed has ever listed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    max_by,
    sort_array,
    struct,
    when,
)

from spokework.operators.spatial import ZoneIndex
from spokework.schemas import DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, record
from spokework.sources.station_feed import parse_feed_entries, fetch_sort_key
from spokework.streaming.live import LiveAggregate

_DETAILS_SCHEMA = record(short_name=TEXT, name=TEXT, lon=DOUBLE, lat=DOUBLE)


class StationRegistry(LiveAggregate):
    """The latest record for each station, even when fetches arrive out of order."""

    schema = record(
        record(station_id=TEXT),
        _DETAILS_SCHEMA,
        ntacodes=TEXT,
        first_seen=TIMESTAMP_NTZ,
        last_seen=TIMESTAMP_NTZ,
        fetch_id=LONG,
    )
    keys = ("station_id",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zones: DataFrame,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, root, state_partitions)
        self._zone_index = ZoneIndex.of(zones.select("ntacode", "geometry"))

    def read(self) -> DataFrame:
        """Read the registry, with `listed_now` flagging stations in the latest parseable fetch."""
        stations_df = super().read()
        station_last_fetch = struct("last_seen", "fetch_id")
        latest_fetch = stations_df.select(F.max(station_last_fetch)).scalar()
        return stations_df.withColumn(
            "listed_now", station_last_fetch == latest_fetch
        ).drop("fetch_id")

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_feed_entries(stream_df, ["station_id", *_DETAILS_SCHEMA.names])
            .groupBy("station_id")
            .agg(
                max_by(
                    struct("fetch_id", *_DETAILS_SCHEMA.names), fetch_sort_key()
                ).alias("newest"),
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
            )
            .select("station_id", "newest.*", "first_seen", "last_seen")
        )

    def _rows(self, updates_df: DataFrame) -> DataFrame:
        zone_codes = array_join(sort_array(collect_list("ntacode")), ",")
        station_groups = self._zone_index.locate(updates_df).groupBy(
            *updates_df.columns
        )
        return station_groups.agg(
            when(count("ntacode") > 0, zone_codes).alias("ntacodes")
        )
