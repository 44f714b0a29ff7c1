"""Station activity analysis: peak hours, idle periods and anomalous days.

Rides are first aggregated by station and hour or day, so a window partition holds at most one row
per calendar hour, regardless of the station's ride volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lead,
    least,
    sequence,
    sqrt,
    struct,
    to_date,
)

from spokework.functions.clock import DAY, HOUR, HOURS_PER_DAY, slot_number, slot_start
from spokework.operators.matching import filter_known_stations, get_station_events
from spokework.operators.profiles import count_by_clock_hour, with_next_active_hour


def find_peak_hours(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Find each station's busiest hour of day and busiest single hour; ties go to the earliest."""
    hour_of_day = (col("clock_hour") % HOURS_PER_DAY).cast("int").alias("hour")
    hourly_counts = (
        count_by_clock_hour(rides, stations)
        .groupBy("short_name", hour_of_day)
        .agg(
            F.sum("counts").alias("rides"),
            F.max(struct("counts", -col("clock_hour"), "clock_hour")).alias("record"),
        )
    )
    peaks = hourly_counts.groupBy("short_name").agg(
        F.sum("rides").alias("rides"),
        F.max(struct("rides", -col("hour"), "hour")).alias("peak"),
        F.max("record").alias("record"),
    )
    return peaks.select(
        "short_name",
        "rides",
        col("peak.hour").alias("peak_hour"),
        (col("peak.rides") / col("rides")).alias("peak_share"),
        slot_start("record.clock_hour", HOUR).alias("record_hour_start"),
        col("record.counts").alias("record_rides"),
    )


def find_idle_periods(
    rides: DataFrame, stations: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Find gaps of at least `min_hours` whole clock hours between a station's departures."""
    return (
        with_next_active_hour(count_by_clock_hour(rides, stations))
        .select(
            "short_name",
            slot_start(col("clock_hour") + 1, HOUR).alias("idle_from"),
            slot_start("next_hour", HOUR).alias("idle_until"),
            (col("next_hour") - col("clock_hour") - 1).alias("idle_hours"),
        )
        .filter(col("idle_hours") >= min_hours)
    )


def find_anomalous_days(
    rides: DataFrame, stations: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Find days whose ride count is over `z_threshold` standard deviations from the trailing mean."""
    daily_counts = (
        get_station_events(rides)
        .groupBy("short_name", slot_number("time", DAY).alias("busy_day"))
        .agg(count("*").alias("rides"))
    )
    # A zero-ride day can only be an outlier if its baseline has an active day; skip later ones.
    next_active_day = lead("busy_day").over(
        Window.partitionBy("short_name").orderBy("busy_day")
    )
    fill_end = least(
        coalesce(next_active_day - 1, "busy_day"), col("busy_day") + baseline_days
    )
    filled_days = (
        filter_known_stations(daily_counts, stations)
        .withColumn("through", fill_end)
        .withColumn("day", explode(sequence("busy_day", "through")))
        .withColumn("rides", expr("if(day = busy_day, rides, 0)"))
    )

    station_window = Window.partitionBy("short_name").orderBy("day")
    baseline_window = station_window.rangeBetween(-baseline_days, -1)
    ride_count = col("rides").cast("decimal(14,0)")
    total = F.sum(ride_count).over(baseline_window)
    # Deviation and variance are scaled using the day count, so the comparison stays in integers.
    stats = filled_days.withColumns(
        {
            "age": col("day") - first("day").over(station_window),
            "total": total,
            "excess": ride_count * baseline_days - total,
            "spread": F.sum(ride_count * ride_count).over(baseline_window)
            * baseline_days
            - total * total,
        }
    )
    deviation = col("excess")
    variance = col("spread")
    is_outlier = (variance > 0) & (deviation * deviation > variance * z_threshold**2)
    return stats.filter((col("age") >= baseline_days) & is_outlier).select(
        "short_name",
        to_date(slot_start("day", DAY)).alias("ride_date"),
        "rides",
        (col("total").cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(variance) / baseline_days).alias("baseline_sd"),
        (deviation.cast("double") / sqrt(variance)).alias("z_score"),
    )
