"""Ride counts and travel time statistics by route.

A route is an ordered pair of stations. Rides are aggregated per route before any join, so even a
route with a third of all rides causes no skew downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    percentile_approx,
    row_number,
)

from spokework.functions.clock import seconds_between
from spokework.operators.matching import filter_known_stations
from spokework.operators.quantiles import exact_quantiles, get_values_at_positions
from spokework.operators.ranking import get_zone_members
from spokework.storage.scratch import new_scratch_path, save_and_measure

ROUTE_KEYS = ("start_short_name", "stop_short_name")

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def trips(rides: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `ROUTE_KEYS`, duration in `seconds` and extra columns for rides with both stations."""
    return rides.select(
        col("start_station_id").alias(ROUTE_KEYS[0]),
        col("end_station_id").alias(ROUTE_KEYS[1]),
        seconds_between("started_at", "ended_at").alias("seconds"),
        *extra_columns,
    ).filter("start_short_name IS NOT NULL AND stop_short_name IS NOT NULL")


def exclude_round_trips(routes: DataFrame) -> DataFrame:
    """Filter out trips that start and end at the same station."""
    return routes.filter("start_short_name != stop_short_name")


def route_counts(rides: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Count `rides` per route, restricted to known stations if `stations` is given."""
    counts = trips(rides).groupBy(*ROUTE_KEYS).agg(count("*").alias("rides"))
    return (
        counts
        if stations is None
        else filter_known_stations(counts, stations, *ROUTE_KEYS)
    )


def find_top_destinations(
    rides: DataFrame, stations: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` destinations from each station, with their share of all its rides."""
    origin_window = Window.partitionBy("start_short_name")
    return (
        route_counts(rides, stations)
        .select(
            "start_short_name",
            row_number()
            .over(origin_window.orderBy(desc("rides"), "stop_short_name"))
            .alias("place"),
            "stop_short_name",
            "rides",
            (col("rides") / F.sum("rides").over(origin_window)).alias("share"),
        )
        .filter(col("place") <= top_n)
    )


def find_heavy_routes(rides: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the routes with at least `1 / share_denominator` of all rides, by raw station ids.

    There are far fewer routes than rides, so counting them all costs no more than a sketch would,
    and the counts are exact.
    """
    scratch_path = new_scratch_path(rides.sparkSession, "route-counts")
    counts, metrics = save_and_measure(
        route_counts(rides), scratch_path, total=F.sum("rides")
    )
    return counts.filter(col("rides") * share_denominator >= (metrics["total"] or 0))


def compute_zone_flows(rides: DataFrame, station_zones: DataFrame) -> DataFrame:
    """Count rides per pair of zones, with their share of all rides from the start zone."""
    zone_members = get_zone_members(station_zones)
    flows = (
        route_counts(rides)
        .join(
            zone_members.toDF("start_ntacode", "start_short_name"), "start_short_name"
        )
        .join(zone_members.toDF("stop_ntacode", "stop_short_name"), "stop_short_name")
        .groupBy("start_ntacode", "stop_ntacode")
        .agg(F.sum("rides").alias("rides"))
    )
    origin_total = F.sum("rides").over(Window.partitionBy("start_ntacode"))
    return flows.withColumn("share", col("rides") / origin_total)


def compute_travel_times(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the exact minimum, median and 90th-percentile duration of every one-way route."""
    durations = exclude_round_trips(trips(rides)).filter("seconds > 0")
    probabilities = {"fastest_seconds": 0.0, "median_seconds": 0.5, "p90_seconds": 0.9}
    quantiles = exact_quantiles(
        durations, ROUTE_KEYS, "seconds", probabilities, bin_width=4
    )
    return filter_known_stations(
        quantiles.withColumnRenamed("size", "rides"), stations, *ROUTE_KEYS
    )


def compute_median_leg_times(
    rides: DataFrame, stations: DataFrame, min_seconds: int = 60
) -> DataFrame:
    """Compute each one-way route's lower median in whole `seconds`, ignoring too-short rides."""
    durations = exclude_round_trips(trips(rides)).filter(col("seconds") >= min_seconds)
    floored_durations = durations.withColumn("whole", floor("seconds"))
    lower_median = {"seconds": expr("(size - 1) div 2")}
    medians = get_values_at_positions(
        floored_durations, ROUTE_KEYS, "whole", lower_median, bin_width=256
    )
    return filter_known_stations(medians.drop("size"), stations, *ROUTE_KEYS)


def estimate_duration_quantiles(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate duration quantiles per start station, using mergeable sketches of bounded size."""
    probabilities = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    estimates = percentile_approx(
        seconds_between("started_at", "ended_at"),
        list(probabilities.values()),
        _QUANTILE_ACCURACY,
    )
    summaries = (
        rides.filter("ended_at > started_at")
        .groupBy(col("start_station_id").alias("short_name"))
        .agg(count("*").alias("rides"), estimates.alias("estimates"))
    )
    quantile_columns = [
        col("estimates")[i].alias(name) for i, name in enumerate(probabilities)
    ]
    return filter_known_stations(summaries, stations).select(
        "short_name", "rides", *quantile_columns
    )
