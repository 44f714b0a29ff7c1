"""Queries for hourly departure and arrival profiles by station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import profiles
from spokework.operators.spatial import locate_stations
from spokework.queries import terms
from spokework.sources.tables import read_table, read_tables
from spokework.storage.scratch import materialize

BUSIEST_STATION = "1500.10"


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and hour of day, zero-filled from first to last departure."""
    return profiles.build_hourly_profile(
        *read_tables(spark, data_dir, "rides", "stations")
    )


HOUR_OF_DAY_PROFILE_SQL = f"WITH {terms.PROFILE_CTE} SELECT * FROM profile"


def stop_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per station and hour of day, zero-filled from first to last arrival."""
    return profiles.build_hourly_profile(
        *read_tables(spark, data_dir, "rides", "stations"), side="stop"
    )


STOP_HOUR_PROFILE_SQL = f"""
WITH departures AS (
    SELECT end_station_id AS short_name, ended_at AS time FROM rides
    WHERE ended_at IS NOT NULL AND end_station_id IN (SELECT short_name FROM stations)),
{terms.HOURLY_SERIES_CTE}
SELECT short_name, hour(hour_start)::INT AS stop_hour, sum(counts)::BIGINT AS counts
FROM hourly_series GROUP BY ALL"""


def filter_station_profile(
    spark: SparkSession, data_dir: str, station: str = BUSIEST_STATION
) -> DataFrame:
    """Return the hourly profile for one station, scanning only that station's rides."""
    rides, stations = read_tables(spark, data_dir, "rides", "stations")
    return profiles.build_hourly_profile(rides, stations, station=station)


FILTER_STATION_PROFILE_SQL = (
    f"{HOUR_OF_DAY_PROFILE_SQL} WHERE short_name = '{BUSIEST_STATION}'"
)


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample departures to a gap-free hourly series from each station's first to last ride."""
    return profiles.resample_hourly(*read_tables(spark, data_dir, "rides", "stations"))


RESAMPLE_HOURLY_SQL = f"WITH {terms.DEPARTURES_CTE}, {terms.HOURLY_SERIES_CTE} SELECT * FROM hourly_series"


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station, day of week and hour."""
    return profiles.build_weekly_profile(
        *read_tables(spark, data_dir, "rides", "stations")
    )


WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {terms.DEPARTURES_CTE}, {terms.HOURLY_SERIES_CTE}, {terms.HOURLY_MEANS_CTE} SELECT * FROM weekly"""


def mean_rides_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each hour's day-of-week totals and collect them into one array per start station.

    Includes station IDs that are missing from the stations table.
    """
    key = "start_station_id"
    means_df = profiles.mean_by_hour(
        profiles.build_weekly_profile(read_table(spark, data_dir, "rides"))
    )
    keyed_df = means_df.withColumnRenamed("short_name", key)
    return profiles.nest_by_station(keyed_df, key, [key, "start_hour", "mean_rides"])


MEAN_RIDES_BY_HOUR_SQL = f"""
WITH departures AS (
    SELECT start_station_id AS short_name, started_at AS time FROM rides
    WHERE started_at IS NOT NULL AND start_station_id IS NOT NULL),
{terms.HOURLY_SERIES_CTE}, {terms.HOURLY_MEANS_CTE}
SELECT short_name AS start_station_id,
       list(struct_pack(start_station_id := short_name, start_hour, mean_rides)
            ORDER BY start_hour) AS records
FROM means GROUP BY short_name"""


def all_layouts_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one hourly profile across legacy and current schemas, using current station names."""
    tables = read_tables(spark, data_dir, "rides", "legacy_rides", "stations")
    return profiles.build_profile_across_layouts(*tables)


ALL_LAYOUTS_PROFILE_SQL = f"""
WITH older AS (
    SELECT (SELECT min(short_name) FROM stations WHERE legacy_id = start_station_id) AS short_name,
           starttime AS time
    FROM legacy_rides),
departures AS (
    SELECT * FROM (SELECT * FROM older UNION ALL SELECT start_station_id, started_at FROM rides)
    WHERE time IS NOT NULL AND short_name IN (SELECT short_name FROM stations)),
{terms.HOURLY_SERIES_CTE}
SELECT short_name, start_hour, coalesce(legacy, 0) AS legacy_counts,
       counts - coalesce(legacy, 0) AS current_counts, counts
FROM (SELECT short_name, hour(hour_start)::INT AS start_hour, sum(counts)::BIGINT AS counts
      FROM hourly_series GROUP BY ALL)
LEFT JOIN (SELECT short_name, hour(time)::INT AS start_hour, count(*) AS legacy
           FROM older GROUP BY ALL) USING (short_name, start_hour)"""


def zone_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per zone and hour of day, split into weekdays and weekends."""
    rides, stations, zones = read_tables(spark, data_dir, "rides", "stations", "zones")
    return profiles.build_zone_profile(rides, locate_stations(stations, zones))


ZONE_HOURLY_PROFILE_SQL = f"""
WITH {terms.DEPARTURES_CTE}, {terms.STATION_ZONES_CTE}
SELECT ntacode, start_hour,
       count(*) FILTER (hour(time) = start_hour AND isodow(time) <= 5) AS weekday_rides,
       count(*) FILTER (hour(time) = start_hour AND isodow(time) > 5) AS weekend_rides,
       count(*) FILTER (hour(time) = start_hour) / count(*) AS share
FROM (SELECT ntacode, time, unnest(range(24))::INT AS start_hour
      FROM departures JOIN members USING (short_name))
GROUP BY ntacode, start_hour"""


def hourly_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the hourly profile and use it to respond to each logged station lookup."""
    profile_df = materialize(hour_of_day_profile(spark, data_dir), "profile")
    return profiles.build_lookup_responses(
        read_table(spark, data_dir, "lookup_requests"), profile_df
    )


HOURLY_LOOKUP_SQL = f"""
WITH {terms.PROFILE_CTE},
answers AS (
    SELECT short_name, list(struct_pack(start_hour, counts) ORDER BY start_hour) AS hours
    FROM profile GROUP BY short_name)
SELECT DISTINCT request_id, short_name, if(short_name IS NULL, 204, 200) AS status,
       CASE WHEN short_name IS NOT NULL THEN coalesce(hours, []) END AS data
FROM lookup_requests LEFT JOIN answers USING (short_name)"""
