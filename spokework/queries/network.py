"""Route and graph queries on ride flows between stations and zones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokework.operators import centrality, communities, graph, routes
from spokework.operators.spatial import locate_stations
from spokework.queries import terms
from spokework.queries.profiles import BUSIEST_STATION
from spokework.queries.rankings import load_rides_and_station_zones
from spokework.sources.tables import read_tables
from spokework.storage.scratch import checkpoint, materialize

log = logging.getLogger(__name__)


def _build_ride_network(rides: DataFrame, stations: DataFrame) -> DataFrame:
    counts = routes.exclude_round_trips(routes.route_counts(rides, stations))
    return materialize(counts.toDF("source", "target", "weight"), "ride-network")


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent destinations from each station."""
    return routes.find_top_destinations(
        *read_tables(spark, data_dir, "rides", "stations")
    )


TOP_DESTINATIONS_SQL = f"""
WITH {terms.TRIPS_CTE}
SELECT start_short_name,
       row_number() OVER (PARTITION BY start_short_name
                          ORDER BY count(*) DESC, stop_short_name)::INT AS place,
       stop_short_name, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY start_short_name) AS share
FROM trips GROUP BY start_short_name, stop_short_name QUALIFY place <= 5"""


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides for each origin-destination zone pair."""
    return routes.compute_zone_flows(*load_rides_and_station_zones(spark, data_dir))


ZONE_FLOW_MATRIX_SQL = f"""
WITH {terms.STATION_ZONES_CTE}
SELECT a.ntacode AS start_ntacode, b.ntacode AS stop_ntacode, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY a.ntacode) AS share
FROM rides JOIN members a ON start_station_id = a.short_name
           JOIN members b ON end_station_id = b.short_name
GROUP BY a.ntacode, b.ntacode"""


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median and 90th percentile travel time for each station pair."""
    return routes.compute_travel_times(
        *read_tables(spark, data_dir, "rides", "stations")
    )


ROUTE_TRAVEL_TIMES_SQL = f"""
WITH {terms.TRIPS_CTE}
SELECT start_short_name, stop_short_name, count(*) AS rides, min(seconds) AS fastest_seconds,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM trips WHERE start_short_name <> stop_short_name AND seconds > 0 GROUP BY ALL"""


def fastest_relay_times(
    spark: SparkSession, data_dir: str, origin: str = BUSIEST_STATION
) -> DataFrame:
    """Compute shortest paths from `origin` over observed routes, weighted by median travel time."""
    legs = routes.compute_median_leg_times(
        *read_tables(spark, data_dir, "rides", "stations")
    )
    paths = graph.shortest_paths(
        checkpoint(legs.toDF("source", "target", "cost")), origin
    )
    return paths.filter(col("node") != origin).toDF("short_name", "seconds", "legs")


FASTEST_RELAY_TIMES_SQL = f"""
WITH RECURSIVE {terms.TRIPS_CTE},
ridden AS (
    SELECT start_short_name, stop_short_name,
           list_sort(list(floor(seconds)::BIGINT))[(count(*) + 1) // 2] AS leg_seconds
    FROM trips WHERE start_short_name <> stop_short_name AND seconds >= 60
    GROUP BY start_short_name, stop_short_name),
best(short_name, cost) USING KEY (short_name) AS (
    SELECT '{BUSIEST_STATION}', [0, 0]::BIGINT[]
    UNION ALL
    SELECT stop_short_name, min([best.cost[1] + leg_seconds, best.cost[2] + 1]) AS offer
    FROM best JOIN ridden ON best.short_name = start_short_name
    LEFT JOIN recurring.best known ON known.short_name = stop_short_name
    GROUP BY stop_short_name, known.cost HAVING known.cost IS NULL OR offer < known.cost)
SELECT short_name, cost[1] AS seconds, cost[2]::INT AS legs
FROM best WHERE short_name <> '{BUSIEST_STATION}'"""


def station_flow_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank centrality, with edges weighted by ride count."""
    edges = _build_ride_network(*read_tables(spark, data_dir, "rides", "stations"))
    scores = centrality.pagerank(edges).join(
        centrality.compute_weighted_degrees(edges), "node"
    )
    return scores.toDF("short_name", "score", "rides_in", "rides_out")


def station_communities(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Detect station communities in the ride graph and report their overlap with official zones."""
    rides, stations, zones = read_tables(spark, data_dir, "rides", "stations", "zones")
    edges = _build_ride_network(rides, stations)
    result = communities.find_communities(edges, seed)
    log.info("the riding districts have a modularity of %.3f", result.modularity)
    return communities.describe_districts(
        result, edges, locate_stations(stations, zones)
    )
