"""Running balances of bikes at each station and of rides in progress.

A cumulative sum is sequential, so it is computed in two stages. Short time segments are aggregated
in parallel to their net change, minimum and maximum, and only those aggregates are merged in
order. The events themselves are shuffled once, by segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    to_date,
    when,
)

from spokework.functions.clock import HOUR, MINUTE, slot_number, slot_start
from spokework.operators.floods import collapse_hot_duplicates
from spokework.operators.matching import filter_known_stations
from spokework.operators.ordering import GlobalWindow, expand_range
from spokework.operators.profiles import fill_day_hours


def dock_events(rides: DataFrame) -> DataFrame:
    """Unpivot each ride into a `change` of -1 at its start station and +1 at its end station."""
    return rides.selectExpr(
        "stack(2, start_station_id, started_at, -1, end_station_id, ended_at, 1)"
        " AS (short_name, time, change)"
    ).filter("short_name IS NOT NULL AND time IS NOT NULL")


def compute_net_flow(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute arrivals, departures and net flow per station for all 24 hours of the day."""
    counts = (
        dock_events(rides)
        .groupBy("short_name", F.hour("time").alias("hour"))
        .agg(
            count_if(col("change") < 0).alias("departures"),
            count_if(col("change") > 0).alias("arrivals"),
        )
    )
    net = col("arrivals") - col("departures")
    return fill_day_hours(
        filter_known_stations(counts, stations),
        "short_name",
        ("departures", "arrivals"),
    ).select(
        "short_name",
        col("hour").alias("hour_of_day"),
        "departures",
        "arrivals",
        net.alias("net"),
        F.sum(net)
        .over(Window.partitionBy("short_name").orderBy("hour"))
        .alias("running_net"),
    )


def _collapse_to_weighted_events(events: DataFrame) -> DataFrame:
    return collapse_hot_duplicates(events).withColumn("change", expr("change * copies"))


def _summarize_segments(
    events: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate one segment per `keys`. The range frame applies simultaneous events together."""
    balance = F.sum("change").over(Window.partitionBy(*keys).orderBy("time"))
    min_max_aggs = F.min("level").alias("low"), F.max("level").alias("high")
    grouped = events.withColumn("level", balance).groupBy(*keys)
    return grouped.agg(F.sum("change").alias("net"), *min_max_aggs, *extra_aggs)


def _merge_segments(
    segments: DataFrame, keys: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Merge consecutive segments into one per `keys`.

    `net` is a segment's total change. `low` and `high` are the minimum and maximum balance after
    any of its events, relative to its opening balance.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_opening = segments.withColumn(
        "opening", F.sum("net").over(window) - col("net")
    )
    return with_opening.groupBy(*keys).agg(
        F.sum("net").alias("net"),
        F.min(col("opening") + col("low")).alias("low"),
        F.max(col("opening") + col("high")).alias("high"),
        *extra_aggs,
    )


def compute_dock_swing(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each station's daily balance range, starting at 0 at midnight, with its capacity."""
    events = _collapse_to_weighted_events(dock_events(rides))
    hour_segments = _summarize_segments(
        events.withColumns({"ride_date": to_date("time"), "hour": F.hour("time")}),
        ["short_name", "ride_date", "hour"],
    )
    capacities = stations.groupBy("short_name").agg(F.sum("capacity").alias("capacity"))
    return (
        _merge_segments(hour_segments, ["short_name", "ride_date"], "hour")
        .join(capacities, "short_name")
        .select(
            "short_name",
            "ride_date",
            least("low", lit(0)).alias("lowest"),
            greatest("high", lit(0)).alias("highest"),
            col("net").alias("closing"),
            "capacity",
        )
        .withColumn("over_capacity", expr("highest - lowest > capacity"))
    )


def count_rides_in_progress(rides: DataFrame) -> DataFrame:
    """Count the rides overlapping each clock hour and the peak number of concurrent rides."""
    events = rides.filter("ended_at > started_at").selectExpr(
        "stack(2, started_at, 1, ended_at, -1) AS (time, change)"
    )
    hour = slot_number("time", HOUR)
    is_hour_start = col("time") == slot_start("hour", HOUR)
    # A ride that ends exactly on the hour does not overlap that hour.
    overlap_delta = when(is_hour_start | (col("change") > 0), col("change")).otherwise(
        0
    )
    minute_segments = _summarize_segments(
        _collapse_to_weighted_events(events).withColumns(
            {"hour": hour, "minute": slot_number("time", MINUTE)}
        ),
        ["hour", "minute"],
        F.sum(overlap_delta).alias("joining"),
        F.max(is_hour_start).alias("on_the_hour"),
    )
    extra_aggs = (
        F.sum("joining").alias("joining"),
        F.max("on_the_hour").alias("on_the_hour"),
    )
    window = GlobalWindow(
        _merge_segments(minute_segments, ["hour"], "minute", *extra_aggs), "hour"
    )

    hours_with_events = window.rows.withColumns(
        {
            "closing": window.running_total("net"),
            "next_hour": window.following("hour"),
        }
    ).selectExpr(
        "hour",
        "closing",
        "if(closing > 0, next_hour - 1, hour) AS through",
        "closing - net + joining AS rides_out",
        "closing - net + if(on_the_hour, high, greatest(high, 0)) AS peak_rides",
    )
    return (
        expand_range(hours_with_events, "hour", "through", "each_hour")
        .select(
            slot_start("each_hour", HOUR).alias("hour_start"),
            expr("if(each_hour = hour, rides_out, closing) AS rides_out"),
            expr("if(each_hour = hour, peak_rides, closing) AS peak_rides"),
        )
        .filter("rides_out > 0")
    )
