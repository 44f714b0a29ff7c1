"""Demand profiles: rides per station by clock hour, hour of day and hour of week.

A station's profile covers the period from its first ride through its last, and hours without rides
in that period are zero-filled. Rides are aggregated map-side, so shuffle size depends on the number
of stations and hours, not on any station's ride volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from spokework.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    explode_hours,
    is_weekend,
    slot_number,
    slot_start,
)
from spokework.functions.values import round_to_one_decimal
from spokework.operators.lookup import Lookup
from spokework.operators.matching import (
    get_legacy_departures,
    filter_known_stations,
    get_station_events,
)
from spokework.operators.ordering import expand_range
from spokework.operators.ranking import get_zone_members
from spokework.schemas import INT, LONG, TEXT, record

PROFILE_SCHEMA = record(short_name=TEXT, start_hour=INT, counts=LONG)

# HTTP status codes for profile lookups: 200 if the request specifies a station, otherwise 204.
ANSWERED, NO_CONTENT = 200, 204


def count_events_by_hour(
    events: DataFrame, period: int = HOURS_PER_DAY, **measures: Column
) -> DataFrame:
    """Count events per station and `hour` of a repeating period, with any additional `measures`.

    `first_hour` and `last_hour` are the indices of the earliest and latest clock hour counted,
    which is all `fill_profile_gaps` needs to fill the hours in between.
    """
    bucketed = events.withColumn("clock_hour", slot_number("time", HOUR))
    hour = (col("clock_hour") % period).cast("int").alias("hour")
    return bucketed.groupBy("short_name", hour).agg(
        count("*").alias("counts"),
        F.min("clock_hour").alias("first_hour"),
        F.max("clock_hour").alias("last_hour"),
        *[measure.alias(name) for name, measure in measures.items()],
    )


def explode_spanned_hours(period: int = HOURS_PER_DAY) -> Column:
    """Generate one row per hour of the period that occurs from `first_hour` through `last_hour`."""
    clock_hours = sequence(
        "first_hour", least("last_hour", col("first_hour") + (period - 1))
    )
    return explode(
        transform(clock_hours, lambda clock_hour: (clock_hour % period).cast("int"))
    )


def _collect_hour_map(measures: Sequence[str]) -> Column:
    return map_from_entries(collect_list(struct("hour", struct(*measures))))


def _expand_hour_map(
    hour_maps: DataFrame,
    key: str,
    hours: Column,
    counts: Sequence[str],
    others: Sequence[str] = (),
) -> DataFrame:
    entry = try_element_at("by_hour", col("hour"))
    return hour_maps.select(key, "by_hour", hours.alias("hour")).select(
        key,
        "hour",
        *[coalesce(entry[name], lit(0)).alias(name) for name in counts],
        *[entry[name].alias(name) for name in others],
    )


def fill_profile_gaps(
    hourly: DataFrame,
    period: int = HOURS_PER_DAY,
    counts: Sequence[str] = ("counts",),
    others: Sequence[str] = (),
) -> DataFrame:
    """Fill missing hours in each station's active range with 0 for `counts` and null for `others`.

    This is equivalent to aggregating a gap-free hourly series, without materializing one.
    """
    hour_maps = hourly.groupBy("short_name").agg(
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        _collect_hour_map([*counts, *others]).alias("by_hour"),
    )
    return _expand_hour_map(
        hour_maps, "short_name", explode_spanned_hours(period), counts, others
    )


def fill_day_hours(hourly: DataFrame, key: str, counts: Sequence[str]) -> DataFrame:
    """Return all 24 values of `hour` for each `key`, zero-filling `counts` for missing hours."""
    hour_maps = hourly.groupBy(key).agg(_collect_hour_map(counts).alias("by_hour"))
    return _expand_hour_map(hour_maps, key, explode_hours(), counts)


def build_hourly_profile(
    rides: DataFrame,
    stations: DataFrame,
    side: str = "start",
    station: str | None = None,
) -> DataFrame:
    """Count rides per known station and hour of day as (`short_name`, `<side>_hour`, `counts`).

    The optional `station` filter is pushed down to the scan.
    """
    events = get_station_events(rides, side)
    if station is not None:
        events = events.filter(col("short_name") == station)
    profile = fill_profile_gaps(
        filter_known_stations(count_events_by_hour(events), stations)
    )
    return profile.withColumnRenamed("hour", f"{side}_hour")


def build_weekly_profile(
    rides: DataFrame, stations: DataFrame | None = None
) -> DataFrame:
    """Count departures per station, weekday and hour, restricted to `stations` if given."""
    hourly = count_events_by_hour(get_station_events(rides), HOURS_PER_WEEK)
    if stations is not None:
        hourly = filter_known_stations(hourly, stations)
    return fill_profile_gaps(hourly, HOURS_PER_WEEK).select(
        "short_name",
        floor(col("hour") / HOURS_PER_DAY).cast("int").alias("start_weekday"),
        (col("hour") % HOURS_PER_DAY).alias("start_hour"),
        "counts",
    )


def mean_by_hour(weekly_profile: DataFrame) -> DataFrame:
    """Average a weekly profile over its weekdays. This is not a mean per calendar day."""
    return weekly_profile.groupBy("short_name", "start_hour").agg(
        round_to_one_decimal(avg("start_weekday")).alias("start_weekday"),
        round_to_one_decimal(avg("counts")).alias("mean_rides"),
    )


def nest_by_station(
    df: DataFrame, key: str, fields: Sequence[str], sort_col: str = "start_hour"
) -> DataFrame:
    """Collect up to 24 hourly rows per `key` into `records`, a sorted array of `fields` structs."""
    ordered = sort_array(
        collect_list(struct(sort_col, struct(*fields).alias("record")))
    )
    return df.groupBy(key).agg(ordered["record"].alias("records"))


def count_by_clock_hour(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Count departures per known station and `clock_hour` index, omitting empty hours."""
    hour = slot_number("time", HOUR).alias("clock_hour")
    counts = (
        get_station_events(rides)
        .groupBy("short_name", hour)
        .agg(count("*").alias("counts"))
    )
    return filter_known_stations(counts, stations)


def with_next_active_hour(counts: DataFrame) -> DataFrame:
    """Add `next_hour`, the station's next clock hour with a departure, or null if there is none."""
    window = Window.partitionBy("short_name").orderBy("clock_hour")
    return counts.withColumn("next_hour", lead("clock_hour").over(window))


def resample_hourly(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Resample departures to an hourly series per station, zero-filling between active hours."""
    hour_ranges = with_next_active_hour(count_by_clock_hour(rides, stations)).select(
        "short_name",
        "clock_hour",
        "counts",
        coalesce(col("next_hour") - 1, "clock_hour").alias("through"),
    )
    return expand_range(hour_ranges, "clock_hour", "through", "hour").select(
        "short_name",
        slot_start("hour", HOUR).alias("hour_start"),
        when(col("hour") == col("clock_hour"), col("counts"))
        .otherwise(0)
        .alias("counts"),
    )


def build_profile_across_layouts(
    rides: DataFrame, legacy_rides: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build one hourly profile from both file layouts, with per-layout and total counts."""
    legacy = get_legacy_departures(legacy_rides, stations).withColumn(
        "is_legacy", lit(True)
    )
    events = (
        get_station_events(rides)
        .withColumn("is_legacy", lit(False))
        .unionByName(legacy)
    )
    hourly = filter_known_stations(
        count_events_by_hour(events, legacy_counts=count_if("is_legacy")), stations
    )
    return fill_profile_gaps(hourly, counts=("legacy_counts", "counts")).select(
        "short_name",
        col("hour").alias("start_hour"),
        "legacy_counts",
        (col("counts") - col("legacy_counts")).alias("current_counts"),
        "counts",
    )


def build_zone_profile(rides: DataFrame, station_zones: DataFrame) -> DataFrame:
    """Count weekday and weekend departures per zone and hour of day."""
    count_cols = ("weekday_rides", "weekend_rides")
    weekend = is_weekend("time")
    per_station = (
        get_station_events(rides)
        .groupBy("short_name", F.hour("time").alias("hour"))
        .agg(
            count_if(~weekend).alias(count_cols[0]),
            count_if(weekend).alias(count_cols[1]),
        )
    )
    per_zone = (
        per_station.join(get_zone_members(station_zones), "short_name")
        .groupBy("ntacode", "hour")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    total_rides = col("weekday_rides") + col("weekend_rides")
    return fill_day_hours(per_zone, "ntacode", count_cols).select(
        "ntacode",
        col("hour").alias("start_hour"),
        *count_cols,
        (total_rides / F.sum(total_rides).over(Window.partitionBy("ntacode"))).alias(
            "share"
        ),
    )


def look_up_station(profile: DataFrame, short_name: str | None) -> DataFrame:
    """Return one row with a `data` array of the station's hourly counts, empty if it has none."""
    if short_name is None:
        raise ValueError("name the station to look up")
    hourly_counts = sort_array(collect_list(struct("start_hour", "counts")))
    return profile.filter(col("short_name") == short_name).agg(
        hourly_counts.alias("data")
    )


def build_lookup_responses(requests: DataFrame, profile: DataFrame) -> DataFrame:
    """Build a response with a `status` and the station's `data` for each distinct request."""
    lookup = Lookup.of(nest_by_station(profile, "short_name", ["start_hour", "counts"]))
    distinct_requests = requests.select("request_id", "short_name").distinct()
    has_short_name = isnotnull("short_name")
    return lookup.attach_to(distinct_requests, ["short_name"]).select(
        "request_id",
        "short_name",
        when(has_short_name, ANSWERED).otherwise(NO_CONTENT).alias("status"),
        when(has_short_name, coalesce("records", array())).alias("data"),
    )
