"""Geospatial queries: zone assignment and proximity analysis for stations and rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import hotspots, nearest, spatial, tiles
from spokework.operators.matching import attach_start_zones
from spokework.plans.publish import Publication
from spokework.queries import terms
from spokework.sinks.documents import write_part_files
from spokework.sources.tables import read_table, read_tables
from spokework.storage import files
from spokework.storage.scratch import new_scratch_path, save_table


def spatial_join_zones(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Join each station to every zone that covers it, optionally saving Parquet and GeoJSON."""
    station_zones = spatial.locate_stations(
        *read_tables(spark, data_dir, "stations", "zones")
    )
    if save_to:
        station_zones = save_table(
            station_zones, files.join(save_to, "station_zones.parquet")
        )
        Publication(spark, save_to).write_station_zones(station_zones)
    return station_zones


SPATIAL_JOIN_ZONES_SQL = f"WITH {terms.STATION_ZONES_CTE} SELECT * FROM station_zones"


def join_rides_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each ride to every zone that covers its start station."""
    rides = read_table(spark, data_dir, "rides").select(
        "ride_id", "started_at", "start_station_id"
    )
    return attach_start_zones(rides, spatial_join_zones(spark, data_dir))


JOIN_RIDES_ZONES_SQL = f"""
WITH {terms.STATION_ZONES_CTE}
SELECT ride_id, started_at, start_station_id, ntacode, ntaname, boroname
FROM rides LEFT JOIN members ON start_station_id = short_name"""


def ride_point_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zones to each ride's start and stop coordinates, whether or not it used a station."""
    return spatial.locate_ride_points(*read_tables(spark, data_dir, "rides", "zones"))


RIDE_POINT_ZONES_SQL = f"""
WITH points AS (
    SELECT ride_id, 'start' AS side, start_lng AS lon, start_lat AS lat FROM rides
    UNION ALL SELECT ride_id, 'stop', end_lng, end_lat FROM rides),
usable AS (SELECT * FROM points WHERE {terms.valid_point_sql("lon", "lat")}),
{terms.covering_zones_cte("usable")}
SELECT ride_id, side, lon, lat, ntacode FROM points LEFT JOIN covering USING (lon, lat)"""


def nearest_station_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ride without a known end station to the nearest station, at any distance."""
    return nearest.match_off_dock_ends(
        *read_tables(spark, data_dir, "rides", "stations")
    )


NEAREST_STATION_MATCH_SQL = f"""
WITH strays AS (
    SELECT ride_id, end_station_id, end_lat, end_lng
    FROM rides ANTI JOIN stations ON end_station_id = short_name
    WHERE {terms.valid_point_sql("end_lng", "end_lat")})
SELECT strays.*, station_id, short_name, distance_m
FROM strays LEFT JOIN LATERAL (
    SELECT station_id, short_name,
           {terms.distance("end_lng", "end_lat", "lon", "lat")} AS distance_m
    FROM stations WHERE {terms.valid_point_sql("lon", "lat")}
    ORDER BY distance_m, station_id LIMIT 1) ON true"""


def quieter_nearby_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest less busy station within 500 metres for each station and hour of day."""
    return nearest.find_quieter_alternatives(
        *read_tables(spark, data_dir, "rides", "stations")
    )


QUIETER_NEARBY_STATIONS_SQL = f"""
WITH {terms.DEPARTURES_CTE},
loads AS (
    SELECT station_id, lon, lat, start_hour, count(*) FILTER (hour(time) = start_hour) AS counts
    FROM (SELECT *, unnest(range(24))::INT AS start_hour
          FROM departures JOIN stations USING (short_name))
    WHERE {terms.valid_point_sql("lon", "lat")} GROUP BY station_id, lon, lat, start_hour)
SELECT a.station_id, a.start_hour, a.counts, b.station_id AS other_station_id,
       b.counts AS other_counts, {terms.distance("a.lon", "a.lat", "b.lon", "b.lat")} AS distance_m
FROM loads a JOIN loads b ON a.start_hour = b.start_hour AND b.counts < a.counts
WHERE distance_m <= 500
QUALIFY row_number() OVER (PARTITION BY a.station_id, a.start_hour
                           ORDER BY distance_m, b.station_id) = 1"""


def off_dock_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with a high density of rides ending away from a station."""
    return hotspots.find_hotspots(
        hotspots.get_off_dock_points(read_table(spark, data_dir, "rides"))
    )


OFF_DOCK_HOTSPOTS_SQL = f"""
WITH RECURSIVE cells AS (
    SELECT floor(end_lng * 2048)::BIGINT AS x, floor(end_lat * 2048)::BIGINT AS y,
           count(*) AS n, sum(end_lng) AS lons, sum(end_lat) AS lats
    FROM rides WHERE end_station_id IS NULL AND {terms.valid_point_sql("end_lng", "end_lat")}
    GROUP BY ALL),
dense AS (SELECT * FROM cells WHERE n > (SELECT avg(n) FROM cells)),
reached(x, y, from_x, from_y) AS (
    SELECT x, y, x, y FROM dense
    UNION
    SELECT d.x, d.y, from_x, from_y
    FROM reached r JOIN dense d ON abs(d.x - r.x) <= 1 AND abs(d.y - r.y) <= 1)
SELECT corner[1] AS cell_x, corner[2] AS cell_y, count(*) AS cells, sum(n)::BIGINT AS rides,
       sum(lons) / sum(n) AS lon, sum(lats) / sum(n) AS lat
FROM (SELECT x, y, min([from_x, from_y]) AS corner FROM reached GROUP BY x, y)
JOIN dense USING (x, y) GROUP BY corner"""


def ride_map_tiles(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Write ride start and stop counts per web map tile to a table partitioned by zoom level."""
    path = table_path or new_scratch_path(spark, "map-tiles")
    counts = tiles.count_rides_per_tile(read_table(spark, data_dir, "rides"))
    write_part_files(counts, path, "parquet", "zoom")
    return spark.read.schema(counts.schema).parquet(path).select(counts.columns)


RIDE_MAP_TILES_SQL = f"""
WITH points AS (
    SELECT start_lng AS lon, start_lat AS lat, true AS is_start FROM rides
    UNION ALL SELECT end_lng, end_lat, false FROM rides)
SELECT zoom::INT AS zoom, least(floor(n * (lon + 180) / 360), n - 1)::INT AS tile_x,
       floor(n * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y,
       count(*) FILTER (is_start) AS starts, count(*) FILTER (NOT is_start) AS stops
FROM points, (SELECT range AS zoom, pow(2, range) AS n FROM range(19))
WHERE {terms.valid_point_sql("lon", "lat")} AND abs(lat) <= 85.0511 GROUP BY 1, 2, 3"""
