"""Per-bike analysis. Bike IDs are only available in the legacy schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lead,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from spokework.functions.clock import HOUR, slot_number
from spokework.operators.floods import build_hot_key_condition, collapse_hot_duplicates

# 2^15 registers give a standard error of 0.6%; low cardinalities are almost exact.
_SKETCH_PRECISION = 15

_TRIP_ORDER = ("starttime", "stoptime", "start_station_id", "end_station_id")


def find_relocations(legacy_rides: DataFrame) -> DataFrame:
    """Count relocations, where a bike's trip ends at one station and its next starts at another.

    Each bike's trips are shuffled once. To limit skew, a hot key such as a placeholder ID is
    partitioned by clock hour, and the first trip of each hour is then linked to the preceding trip.
    """
    trips = legacy_rides.filter("starttime IS NOT NULL").select("bikeid", *_TRIP_ORDER)
    is_hot_key = build_hot_key_condition(trips, "bikeid")
    if is_hot_key is None:
        trips = trips.withColumn("hour", lit(0))
    else:
        hour = when(is_hot_key, slot_number("starttime", HOUR))
        trips = collapse_hot_duplicates(trips).select(
            *trips.columns, hour.alias("hour")
        )

    sort_keys = [asc_nulls_last(name) for name in _TRIP_ORDER]
    hour_window = Window.partitionBy("bikeid", "hour").orderBy(*sort_keys)
    trip = struct(*_TRIP_ORDER)
    prev_trip = col("previous")
    linked_trips = trips.withColumns(
        {
            "previous": lag(trip).over(hour_window),
            "closes": isnull(lead("starttime").over(hour_window)),
        }
    ).withColumn("left_at", when(prev_trip != trip, prev_trip["end_station_id"]))
    if is_hot_key is not None:
        is_boundary = prev_trip.isNull() | col("closes")
        # The first and last trips of all hours share a partition; the rest stay split by hour.
        boundary_window = Window.partitionBy(
            "bikeid", when(~is_boundary, struct("hour"))
        )
        prev_end_station = lag("end_station_id").over(
            boundary_window.orderBy(*sort_keys, "closes")
        )
        prev_hour_station = when(prev_trip.isNull(), prev_end_station)
        linked_trips = linked_trips.filter(
            is_boundary | expr("left_at != start_station_id")
        ).withColumn("left_at", coalesce("left_at", prev_hour_station))
    return (
        linked_trips.filter("left_at != start_station_id")
        .groupBy(
            col("left_at").alias("from_station_id"),
            col("start_station_id").alias("to_station_id"),
        )
        .agg(count("*").alias("moves"), count_distinct("bikeid").alias("bikes"))
    )


def bike_sketches(legacy_rides: DataFrame) -> DataFrame:
    """Return the ride count and a HyperLogLog sketch of bike IDs per start station and month."""
    month = trunc(to_date("starttime"), "month").alias("ride_month")
    return (
        legacy_rides.filter("start_station_id IS NOT NULL AND starttime IS NOT NULL")
        .groupBy("start_station_id", month)
        .agg(
            count("*").alias("rides"),
            hll_sketch_agg("bikeid", _SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_bikes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bikes by merging `bike_sketches` over a cube of station and month."""
    return sketches.cube("start_station_id", "ride_month").agg(
        F.sum("rides").alias("rides"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_bikes"),
    )
