"""Ranking stations by ride count within their zones.

Rides are aggregated per station before joining to zones, so the joins and per-zone windows scale
with the number of stations rather than the number of rides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    lag,
    lit,
    lower,
    struct,
    to_date,
    trunc,
    when,
)

from spokework.operators.matching import get_station_events
from spokework.operators.ordering import GlobalWindow
from spokework.schemas import INT, LONG, TEXT, record

ZONE_KEYS = ("ntacode",)
RANKING_SCHEMA = record(
    ntacode=TEXT, short_name=TEXT, rides=LONG, station_rank=INT, stations_count=LONG
)


def count_rides_per_station(
    rides: DataFrame, id_column: str = "start_station_id"
) -> DataFrame:
    """Count `rides` per `short_name`, including rides with null timestamps."""
    station_ids = rides.select(col(id_column).alias("short_name")).filter(
        "short_name IS NOT NULL"
    )
    return station_ids.groupBy("short_name").agg(count("*").alias("rides"))


def get_zone_members(station_zones: DataFrame) -> DataFrame:
    """Return the distinct non-null (`ntacode`, `short_name`) pairs."""
    members = station_zones.filter("ntacode IS NOT NULL AND short_name IS NOT NULL")
    return members.select("ntacode", "short_name").distinct()


def join_counts_to_zones(
    counts: DataFrame, station_zones: DataFrame, zone_keys: Sequence[str] = ZONE_KEYS
) -> DataFrame:
    """Return `rides` (null if none) and the number of `stations` per zone and `short_name`.

    The result is partitioned by zone, so ranking and aggregating it needs no further shuffle.
    """
    return (
        station_zones.filter("ntacode IS NOT NULL")
        .join(counts, "short_name", "left")
        .repartition(*zone_keys)
        .groupBy(*zone_keys, "short_name", "rides")
        .agg(count("station_id").alias("stations"))
    )


def summarize_zone_activity(counts: DataFrame, station_zones: DataFrame) -> DataFrame:
    """Compute `stations_count` and `active_stations` (distinct short names with rides) per zone."""
    return (
        join_counts_to_zones(counts, station_zones)
        .groupBy("ntacode")
        .agg(
            F.sum("stations").alias("stations_count"),
            count("rides").alias("active_stations"),
        )
    )


def dense_rank_by_rides(*partition_cols: str, rides: str = "rides") -> Column:
    """Return the dense rank by descending `rides` within `partition_cols`. Ties share a rank."""
    return dense_rank().over(Window.partitionBy(*partition_cols).orderBy(desc(rides)))


def rank_in_zones(
    counts: DataFrame, station_zones: DataFrame, zone_keys: Sequence[str] = ZONE_KEYS
) -> DataFrame:
    """Rank the output of `count_rides_per_station` per zone and add each zone's station count.

    A station on a zone boundary is ranked in each of its zones.
    """
    ranked = join_counts_to_zones(counts, station_zones, zone_keys).select(
        *zone_keys,
        "short_name",
        "rides",
        dense_rank_by_rides(*zone_keys).alias("station_rank"),
        F.sum("stations").over(Window.partitionBy(*zone_keys)).alias("stations_count"),
    )
    return ranked.filter("rides IS NOT NULL")


def ranking_sort_order() -> list[Column]:
    """Return the sort expressions for the published ranking."""
    return [desc("ntacode"), asc("station_rank"), asc("short_name")]


def with_sort_position(ranking: DataFrame) -> DataFrame:
    """Add `sort_position`, the 1-based row number in the published sort order."""
    ordered = GlobalWindow(ranking, *ranking_sort_order())
    return ordered.rows.select(
        *ranking.columns, ordered.row_number().alias("sort_position")
    )


def attach_ranks(station_zones: DataFrame, ranking: DataFrame) -> DataFrame:
    """Left join `station_rank` and `stations_count` to station zones; both are null if unranked."""
    ranks = ranking.select("short_name", "ntacode", "station_rank", "stations_count")
    return station_zones.join(ranks, ["short_name", "ntacode"], "left").select(
        *station_zones.columns, "station_rank", "stations_count"
    )


def compute_monthly_ranks(rides: DataFrame, station_zones: DataFrame) -> DataFrame:
    """Rank stations per zone and calendar month, with the month-over-month rank change."""
    monthly_counts = (
        get_station_events(rides)
        .groupBy("short_name", trunc(to_date("time"), "month").alias("ride_month"))
        .agg(count("*").alias("rides"))
    )
    ranked = monthly_counts.join(
        get_zone_members(station_zones), "short_name"
    ).withColumn("station_rank", dense_rank_by_rides("ntacode", "ride_month"))
    window = Window.partitionBy("ntacode", "short_name").orderBy("ride_month")
    is_consecutive = lag("ride_month").over(window) == add_months("ride_month", -1)
    return ranked.select(
        "ntacode",
        "short_name",
        "ride_month",
        "rides",
        "station_rank",
        when(is_consecutive, lag("station_rank").over(window)).alias("previous_rank"),
    ).withColumn("rank_gain", col("previous_rank") - col("station_rank"))


# Grouping columns for each grain of the ridership rollup.
_GRAINS = {
    "station": ("boroname", "ntacode", "short_name"),
    "zone": ("boroname", "ntacode"),
    "borough": ("boroname",),
    "all": (),
}


def _grouping_key(grain: str) -> Column:
    group_cols = _GRAINS[grain]
    columns = [
        (col(name) if name in group_cols else lit(None).cast("string")).alias(name)
        for name in _GRAINS["station"]
    ]
    return struct(lit(grain).alias("grain"), *columns)


def compute_ridership_rollup(rides: DataFrame, station_zones: DataFrame) -> DataFrame:
    """Aggregate rides by rider type at every grain from station to grand total.

    A plain `rollup` would double-count a station on a zone boundary in its borough, so group
    memberships are deduplicated per `short_name` before the join.
    """
    rider_type = lower("member_casual")
    counts = rides.groupBy(col("start_station_id").alias("short_name")).agg(
        count("*").alias("rides"),
        count_if(rider_type == "member").alias("member_rides"),
        count_if(rider_type == "casual").alias("casual_rides"),
    )
    memberships = (
        station_zones.filter("ntacode IS NOT NULL")
        .select(
            "short_name", explode(array(*map(_grouping_key, _GRAINS))).alias("group")
        )
        .distinct()
    )
    measures = ("rides", "member_rides", "casual_rides")
    return (
        counts.join(memberships, "short_name")
        .groupBy("group")
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            count("*").alias("active_stations"),
        )
        .select("group.*", *measures, "active_stations")
    )
