"""Matching rides to stations.

A ride's station ids join to `short_name`, not to `station_id`. Only exact matches count, and a
`short_name` shared by several stations never duplicates a ride.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from spokework.operators.lookup import Lookup
from spokework.operators.prepare import SIDES, prepare_rides, rename_ride_columns

# The columns of the analysis table, in order.
ANALYSIS_COLUMNS = (
    "ride_id",
    "rideable_type",
    "start_time",
    "stop_time",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
    "uuid",
    "start_hour",
    "start_day",
    "start_weekday",
    "stop_hour",
    "stop_day",
    "stop_weekday",
    "start_station_name",
    "start_short_name",
    "stop_short_name",
    "start_station_id",
    "stop_station_name",
)


def filter_known_stations(
    df: DataFrame, stations: DataFrame, *id_columns: str
) -> DataFrame:
    """Keep rows whose `id_columns` (by default `short_name`) all match a known station.

    Apply this after aggregating by station, so busy stations cannot skew the join regardless of
    the strategy Spark picks.
    """
    for column in id_columns or ("short_name",):
        known_ids = stations.select(col("short_name").alias("_listed"))
        df = df.join(known_ids, col(column) == col("_listed"), "left_semi")
    return df


def get_station_events(
    rides: DataFrame, side: str = "start", *extra_cols: str
) -> DataFrame:
    """Return departures or arrivals as (`short_name`, `time`), from raw or analysis columns.

    Events with a null station id or time are dropped. Ids are not checked against the station list.
    """
    if side not in SIDES:
        raise ValueError(f"side is one of {SIDES}, not {side!r}")
    events = rename_ride_columns(rides).select(
        col(f"{side}_station_id").alias("short_name"),
        col(f"{side}_time").alias("time"),
        *extra_cols,
    )
    return events.filter("short_name IS NOT NULL AND time IS NOT NULL")


def get_legacy_departures(legacy_rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Return legacy departure events, mapping each legacy id to its minimum `short_name`."""
    id_map = (
        stations.filter("short_name IS NOT NULL AND legacy_id IS NOT NULL")
        .groupBy("legacy_id")
        .agg(F.min("short_name").alias("short_name"))
    )
    events = get_station_events(legacy_rides).withColumnRenamed(
        "short_name", "legacy_id"
    )
    return (
        Lookup.of(id_map)
        .attach_to(events, ["legacy_id"], "inner")
        .select("short_name", "time")
    )


def match_stations(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `start_short_name` and `stop_short_name`: the station id if known, otherwise null."""
    lookup = Lookup.of(stations.select("short_name").distinct())
    stop_id = (
        "stop_station_id" if "stop_station_id" in rides.columns else "end_station_id"
    )
    for side, id_column in zip(SIDES, ("start_station_id", stop_id)):
        name = col("short_name")
        side_lookup = lookup.select(
            name.alias(id_column), name.alias(f"{side}_short_name")
        )
        rides = side_lookup.attach_to(rides, [id_column])
    return rides


def enrich_rides(
    rides: DataFrame, stations: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Build the analysis table: one prepared row per ride, with start and stop stations matched."""
    return match_stations(prepare_rides(rides, batch_id), stations).select(
        *ANALYSIS_COLUMNS
    )


def attach_start_zones(rides: DataFrame, station_zones: DataFrame) -> DataFrame:
    """Left join rides to their start station's zones, producing one row per ride and zone."""
    start_zones = (
        station_zones.filter("short_name IS NOT NULL AND ntacode IS NOT NULL")
        .select(
            col("short_name").alias("start_station_id"),
            "ntacode",
            "ntaname",
            "boroname",
        )
        .distinct()
    )
    return Lookup.of(start_zones).attach_to(rides, ["start_station_id"])


def find_unknown_stations(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Find unknown start station ids and suggest a match based on each id's most frequent name."""
    name_counts = (
        rides.filter("start_station_id IS NOT NULL")
        .groupBy("start_station_id", "start_station_name")
        .agg(
            count("*").alias("rides"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
        .join(stations, col("start_station_id") == col("short_name"), "left_anti")
    )
    sort_key = struct(-col("rides"), "start_station_name")
    most_frequent = F.min(when(isnotnull("start_station_name"), sort_key))
    unknown = name_counts.groupBy("start_station_id").agg(
        F.sum("rides").alias("rides"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        most_frequent["start_station_name"].alias("usual_name"),
    )
    replacements = stations.groupBy(col("name").alias("usual_name")).agg(
        F.min("short_name").alias("likely_short_name")
    )
    return unknown.join(replacements, "usual_name", "left").select(
        *unknown.columns, "likely_short_name"
    )
