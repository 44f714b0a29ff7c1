"""Streaming queries that populate live tables by replaying a stored table in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokework.operators.spatial import locate_stations
from spokework.queries import terms
from spokework.schemas import RIDE_COLUMNS
from spokework.sources.tables import read_table, read_tables
from spokework.storage.scratch import new_scratch_path
from spokework.streaming import demand
from spokework.streaming.ingest import DistinctRides
from spokework.streaming.registry import StationRegistry
from spokework.streaming.replay import replay_table


def _stream_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "rides", "start_station_id", "started_at")


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming departures per station and clock hour, including late-arriving records."""
    stations = read_table(spark, data_dir, "stations")
    table = demand.HourlyCounts(
        spark, new_scratch_path(spark, "hourly-counts"), stations
    )
    return table.catch_up(_stream_departures(spark, data_dir))


STREAM_HOURLY_COUNTS_SQL = f"""
WITH {terms.DEPARTURES_CTE}, {terms.HOURLY_SERIES_CTE} SELECT * FROM busy_hours"""


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored hourly profile after each micro-batch of rides."""
    stations = read_table(spark, data_dir, "stations")
    table = demand.LiveProfile(spark, new_scratch_path(spark, "live-profile"), stations)
    return table.catch_up(_stream_departures(spark, data_dir))


STREAM_PROFILE_UPSERT_SQL = f"WITH {terms.PROFILE_CTE} SELECT * FROM profile"


def stream_zone_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the per-zone station ranking after each micro-batch of rides."""
    station_zones = locate_stations(*read_tables(spark, data_dir, "stations", "zones"))
    table = demand.LiveRanking(
        spark, new_scratch_path(spark, "live-ranking"), station_zones
    )
    return table.catch_up(replay_table(spark, data_dir, "rides", "start_station_id"))


STREAM_ZONE_RANKING_SQL = f"WITH {terms.RANKING_CTE} SELECT * FROM ranking"


def stream_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's departures with a maximum gap of 15 minutes."""
    stations = read_table(spark, data_dir, "stations")
    table = demand.BusySessions(spark, new_scratch_path(spark, "busy-spells"), stations)
    return table.catch_up(_stream_departures(spark, data_dir))


STREAM_BUSY_SPELLS_SQL = f"""
WITH {terms.DEPARTURES_CTE},
pauses AS (
    SELECT *, time > lag(time) OVER (PARTITION BY short_name ORDER BY time) + INTERVAL 15 MINUTE
                  AS after_pause
    FROM departures)
SELECT short_name, min(time) AS first_start, max(time) AS last_start, count(*) AS rides
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY short_name ORDER BY time) AS spell
      FROM pauses)
GROUP BY short_name, spell HAVING count(*) >= 2"""


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ride starts per zone over a one-hour window that slides every 15 minutes."""
    zones = read_table(spark, data_dir, "zones")
    starts = replay_table(
        spark, data_dir, "rides", "started_at", "start_lng", "start_lat"
    )
    return demand.ZoneDemand(
        spark, new_scratch_path(spark, "zone-demand"), zones
    ).catch_up(starts)


STREAM_ZONE_DEMAND_SQL = f"""
WITH starts AS (
    SELECT started_at, start_lng AS lon, start_lat AS lat FROM rides
    WHERE started_at IS NOT NULL AND {terms.valid_point_sql("start_lng", "start_lat")}),
{terms.covering_zones_cte("starts")}
SELECT ntacode, time_bucket(INTERVAL 15 MINUTE, started_at) - to_minutes(back) AS period_start,
       count(*) AS rides
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM starts JOIN covering USING (lon, lat))
GROUP BY ALL"""


def stream_ride_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the ride stream, keeping corrected versions as separate rows."""
    rides = replay_table(spark, data_dir, "rides", *RIDE_COLUMNS)
    return DistinctRides(spark, new_scratch_path(spark, "distinct-rides")).catch_up(
        rides
    )


STREAM_RIDE_DEDUP_SQL = "SELECT DISTINCT * EXCLUDE (source_file) FROM rides"


def stream_station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station seen in the feed stream, with its latest attributes and zones."""
    zones = read_table(spark, data_dir, "zones")
    registry = StationRegistry(
        spark, new_scratch_path(spark, "station-registry"), zones
    )
    return registry.catch_up(replay_table(spark, data_dir, "station_feeds"))


STREAM_STATION_REGISTRY_SQL = f"""
WITH {terms.FEED_ENTRIES_CTE},
newest AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY station_id) AS first_seen FROM entries
    QUALIFY position = max(position) OVER (PARTITION BY station_id)),
{terms.covering_zones_cte("newest")}
SELECT station_id, short_name, name, lon, lat, ntacodes, first_seen, fetched_at AS last_seen,
       position = (SELECT max(position) FROM readable) AS listed_now
FROM newest LEFT JOIN (
    SELECT lon, lat, string_agg(ntacode, ',' ORDER BY ntacode) AS ntacodes
    FROM covering GROUP BY lon, lat) USING (lon, lat)"""
