"""Approximate results from a random sample of rides, for interactive analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count

from spokework.operators.matching import attach_start_zones
from spokework.operators.prepare import rename_ride_columns
from spokework.operators.profiles import build_hourly_profile
from spokework.operators.ranking import dense_rank_by_rides
from spokework.operators.sampling import DEFAULT_SEED, DEFAULT_SIZE, draw


def build_sampled_profile(
    rides: DataFrame,
    stations: DataFrame,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the hourly profile from a sample, scaling its counts to the full population."""
    sample = draw(
        rename_ride_columns(rides).select("start_station_id", "start_time"), size, seed
    )
    return build_hourly_profile(sample.rows, stations).select(
        "short_name",
        "start_hour",
        col("counts").alias("sampled_counts"),
        (col("counts") * sample.scale).alias("estimated_counts"),
    )


def build_sampled_ranking(
    rides: DataFrame,
    station_zones: DataFrame,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample rides joined to zones, then rank the stations in the sample within each zone."""
    rides_with_zones = attach_start_zones(
        rides.select("start_station_id"), station_zones
    )
    return (
        draw(rides_with_zones.select("ntacode", "start_station_id"), size, seed)
        .rows.filter("ntacode IS NOT NULL")
        .groupBy("ntacode", "start_station_id")
        .agg(count("*").alias("sampled_rides"))
        .withColumns(
            {
                "station_rank": dense_rank_by_rides("ntacode", rides="sampled_rides"),
                "stations_count": count("*").over(Window.partitionBy("ntacode")),
            }
        )
    )
