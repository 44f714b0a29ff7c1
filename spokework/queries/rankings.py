"""Queries that rank and compare stations within their zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import ranking
from spokework.operators.spatial import ZoneIndex, locate_stations
from spokework.plans.resumable import StagedRanking
from spokework.queries import terms
from spokework.sources.tables import read_table, read_tables
from spokework.sources.zone_geojson import read_zones
from spokework.storage.scratch import checkpoint, new_scratch_path


def load_rides_and_station_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the rides and the station-to-zone mapping used by zone-level reports."""
    rides, stations, zones = read_tables(spark, data_dir, "rides", "stations", "zones")
    return rides, locate_stations(stations, zones)


def stations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's stations and its distinct short names with at least one departure."""
    rides, station_zones = load_rides_and_station_zones(spark, data_dir)
    return ranking.summarize_zone_activity(
        ranking.count_rides_per_station(rides), station_zones
    )


STATIONS_PER_ZONE_SQL = f"""
WITH {terms.STATION_ZONES_CTE}
SELECT ntacode, count(*) AS stations_count,
       count(DISTINCT short_name) FILTER (short_name IN (SELECT start_station_id FROM rides))
           AS active_stations
FROM station_zones WHERE ntacode IS NOT NULL GROUP BY ntacode"""


def rank_stations_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by ride count within each zone and add their sort position in the report."""
    rides, station_zones = load_rides_and_station_zones(spark, data_dir)
    ranked_df = ranking.rank_in_zones(
        ranking.count_rides_per_station(rides), station_zones
    )
    return ranking.with_sort_position(ranked_df)


RANK_STATIONS_IN_ZONE_SQL = f"""
WITH {terms.RANKING_CTE}
SELECT *, row_number() OVER (ORDER BY ntacode DESC, rides DESC, short_name) AS sort_position
FROM ranking"""


def resume_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the ranking from checkpoints after a first run leaves its third stage incomplete."""
    checkpoint_dir = new_scratch_path(spark, "ranking-stages")
    inputs = {
        name: read_table(spark, data_dir, name)
        for name in ("rides", "stations", "zones")
    }
    StagedRanking(spark, checkpoint_dir, inputs).draft("matched_rides")
    return StagedRanking(spark, checkpoint_dir).stage("ranking")


RESUME_FROM_CHECKPOINT_SQL = f"WITH {terms.RANKING_CTE} SELECT * FROM ranking"


def monthly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly rank within its zone and its month-over-month rank gain."""
    return ranking.compute_monthly_ranks(*load_rides_and_station_zones(spark, data_dir))


MONTHLY_RANK_CHANGES_SQL = f"""
WITH {terms.DEPARTURES_CTE}, {terms.STATION_ZONES_CTE},
monthly AS (
    SELECT *, dense_rank() OVER (PARTITION BY ntacode, ride_month ORDER BY rides DESC)::INT
                  AS station_rank
    FROM (SELECT ntacode, short_name, date_trunc('month', time)::DATE AS ride_month,
                 count(*) AS rides
          FROM departures JOIN members USING (short_name) GROUP BY ALL))
SELECT m.*, p.station_rank AS previous_rank, p.station_rank - m.station_rank AS rank_gain
FROM monthly m LEFT JOIN monthly p
    ON p.ntacode = m.ntacode AND p.short_name = m.short_name
   AND p.ride_month + INTERVAL 1 MONTH = m.ride_month"""


def zone_edition_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations for each zone map edition to show the effect of boundary changes."""
    rides, stations, zone_files = read_tables(
        spark, data_dir, "rides", "stations", "zone_files"
    )
    zone_keys = ("edition", "ntacode")
    zone_index = ZoneIndex.of(
        checkpoint(read_zones(zone_files).select(*zone_keys, "geometry"))
    )
    station_zones = zone_index.locate(stations, how="inner")
    return ranking.rank_in_zones(
        ranking.count_rides_per_station(rides), station_zones, zone_keys
    )


ZONE_EDITION_RANKINGS_SQL = f"""
WITH {terms.EDITION_ZONES_CTE}, {terms.covering_zones_cte("stations", "edition_zones", "edition, ntacode")},
members AS (
    SELECT DISTINCT edition, ntacode, short_name,
           count(*) OVER (PARTITION BY edition, ntacode) AS stations_count
    FROM stations JOIN covering USING (lon, lat))
SELECT edition, ntacode, short_name, count(*) AS rides,
       dense_rank() OVER (PARTITION BY edition, ntacode ORDER BY count(*) DESC)::INT
           AS station_rank,
       stations_count
FROM rides JOIN members ON start_station_id = short_name
GROUP BY edition, ntacode, short_name, stations_count"""


def ridership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ride counts by rider type at the station, zone, borough and overall levels.

    Each ride is counted at most once per group.
    """
    return ranking.compute_ridership_rollup(
        *load_rides_and_station_zones(spark, data_dir)
    )


RIDERSHIP_ROLLUP_SQL = f"""
WITH {terms.STATION_ZONES_CTE}
SELECT CASE grouping(boroname, ntacode, short_name)
           WHEN 0 THEN 'station' WHEN 1 THEN 'zone' WHEN 3 THEN 'borough' ELSE 'all' END AS grain,
       boroname, ntacode, short_name, count(DISTINCT ride) AS rides,
       count(DISTINCT ride) FILTER (lower(member_casual) = 'member') AS member_rides,
       count(DISTINCT ride) FILTER (lower(member_casual) = 'casual') AS casual_rides,
       count(DISTINCT short_name) AS active_stations
FROM (SELECT *, row_number() OVER () AS ride FROM rides)
JOIN members ON start_station_id = short_name
GROUP BY ROLLUP (boroname, ntacode, short_name) HAVING count(*) > 0"""
