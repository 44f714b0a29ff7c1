"""Data quality audits of the three assumptions that the reports depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    months_between,
    to_date,
    trunc,
    try_to_date,
)

from spokework.functions.geo import is_valid_point
from spokework.functions.naming import feed_from_path, file_month
from spokework.operators.lookup import Lookup
from spokework.operators.ranking import get_zone_members
from spokework.operators.spatial import ZoneIndex


def audit_filing_delays(rides: DataFrame) -> DataFrame:
    """Count rides by feed, ride month and file month to measure late-arriving data.

    Reports filter by file month, so they miss the `share` of a month that was published later.
    """
    ride_month = trunc(to_date("started_at"), "month").alias("ride_month")
    file_counts = (
        rides.filter("started_at IS NOT NULL")
        .groupBy("source_file", ride_month)
        .count()
    )
    feed = feed_from_path("source_file")
    source_month = file_month("source_file")
    counts = file_counts.groupBy(
        feed.alias("feed"), "ride_month", source_month.alias("file_month")
    ).agg(F.sum("count").alias("rides"))
    file_month_start = try_to_date("file_month", "yyyyMM")
    monthly_total = F.sum("rides").over(Window.partitionBy("feed", "ride_month"))
    return counts.withColumns(
        {
            "months_late": months_between(file_month_start, "ride_month").cast("int"),
            "share": col("rides") / monthly_total,
        }
    )


def audit_zone_attribution(
    rides: DataFrame, stations: DataFrame, zones: DataFrame
) -> DataFrame:
    """Count rides per zone by start coordinates, broken down by how the ranking attributes them.

    The ranking uses the start station. It attributes a ride to the same zone, only to other zones,
    or to none if the station is missing, unknown or outside every zone.
    """
    index = ZoneIndex.of(zones.select("ntacode", "geometry"))
    station_zones = Lookup.of(
        get_zone_members(index.locate(stations, how="inner"))
        .groupBy(col("short_name").alias("start_station_id"))
        .agg(collect_list("ntacode").alias("credited"))
    )
    start_points = rides.selectExpr(
        "start_station_id", "start_lng AS lon", "start_lat AS lat"
    )
    points_in_zones = index.locate(
        start_points.filter(is_valid_point("lon", "lat")), how="inner"
    )
    counts = points_in_zones.groupBy("ntacode", "start_station_id").count()
    return (
        station_zones.attach_to(counts, ["start_station_id"])
        .withColumn("here", expr("array_contains(credited, ntacode)"))
        .groupBy("ntacode")
        .agg(
            F.sum("count").alias("rides"),
            expr("sum(if(here, count, 0)) AS ranked_here"),
            expr("sum(if(NOT here, count, 0)) AS ranked_elsewhere"),
            expr("sum(if(here IS NULL, count, 0)) AS unranked"),
        )
    )


def summarize_feed_health(parsed_fetches: DataFrame) -> DataFrame:
    """Return the station feed's daily total and failed fetches, and min and max station counts."""
    station_count = array_size("stations")
    return parsed_fetches.groupBy(to_date("fetched_at").alias("fetch_date")).agg(
        count("*").alias("fetches"),
        count_if(isnull("stations")).alias("unreadable"),
        F.min(station_count).alias("fewest_stations"),
        F.max(station_count).alias("most_stations"),
    )
