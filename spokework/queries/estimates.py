"""Approximate queries that use samples and sketches to reduce cost, with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import fleet, routes
from spokework.operators.sampling import DEFAULT_SEED, DEFAULT_SIZE, draw
from spokework.plans import exploration
from spokework.queries.rankings import load_rides_and_station_zones
from spokework.sources.tables import read_table, read_tables
from spokework.storage.scratch import materialize


def sample_rides(
    spark: SparkSession,
    data_dir: str,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible uniform sample of exactly `size` rides."""
    return draw(read_table(spark, data_dir, "rides"), size, seed).rows


def sampled_hourly_profile(
    spark: SparkSession,
    data_dir: str,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each station's hourly profile from a sample of `size` rides."""
    rides, stations = read_tables(spark, data_dir, "rides", "stations")
    return exploration.build_sampled_profile(rides, stations, size, seed)


def sampled_ranking_job(
    spark: SparkSession,
    data_dir: str,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank stations from a sample of `size` stored rides, joined to materialized station zones."""
    rides, station_zones = load_rides_and_station_zones(spark, data_dir)
    saved_station_zones = materialize(station_zones, "station-zones")
    return exploration.build_sampled_ranking(rides, saved_station_zones, size, seed)


def approx_distinct_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bikes per station and month, with all totals, by merging stored sketches."""
    sketches = fleet.bike_sketches(read_table(spark, data_dir, "legacy_rides"))
    return fleet.estimate_distinct_bikes(materialize(sketches, "bike-sketches"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ride duration quantiles for each start station."""
    return routes.estimate_duration_quantiles(
        *read_tables(spark, data_dir, "rides", "stations")
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes: station ID pairs that account for at least 0.1% of all rides."""
    heavy_routes = routes.find_heavy_routes(read_table(spark, data_dir, "rides"))
    return heavy_routes.toDF("start_station_id", "end_station_id", "approx_rides")


APPROX_HEAVY_ROUTES_SQL = """
SELECT start_station_id, end_station_id, count(*) AS approx_rides FROM rides
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()"""
