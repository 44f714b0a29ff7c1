"""Dock turnover and station opening impact, from rides joined to the station feed history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    to_date,
    trunc,
)

from spokework.functions.clock import DAY, to_microseconds, slot_start
from spokework.functions.geo import is_valid_point
from spokework.operators.matching import get_station_events
from spokework.operators.nearest import find_neighbours_within
from spokework.operators.timeline import Timeline
from spokework.sources.station_feed import explode_stations, fetch_sort_key
from spokework.storage.scratch import materialize

_MICROSECONDS_PER_DAY = DAY * 1_000_000


def compute_dock_turnover(rides: DataFrame, readable_fetches: DataFrame) -> DataFrame:
    """Compute service days, dock days and rides started while in service, per station and month.

    A fetch is valid until the next readable one, and the latest has zero duration. A station is in
    service while the fetch lists it with positive capacity.
    """
    timeline = Timeline.of(readable_fetches, "fetched_at", "fetch_id")
    with_docks = explode_stations(readable_fetches).filter("capacity > 0")
    capacity_history = timeline.states(with_docks, "short_name", F.sum("capacity"))

    def micros_to_month(micros: Column) -> Column:
        day = call_function("div", micros, lit(_MICROSECONDS_PER_DAY))
        return trunc(to_date(slot_start(day, DAY)), "month")

    def month_to_micros(month: Column) -> Column:
        return to_microseconds(month.cast("timestamp_ntz"))

    start = col("held_from")
    end = coalesce("held_until", lit(timeline.last))
    month = col("service_month")
    months = sequence(
        micros_to_month(start), micros_to_month(end - 1), expr("INTERVAL 1 MONTH")
    )
    overlap = least(end, month_to_micros(add_months(month, 1))) - greatest(
        start, month_to_micros(month)
    )
    days = overlap / _MICROSECONDS_PER_DAY
    monthly_service = (
        capacity_history.rows.filter(start < end)
        .withColumn("service_month", explode(months))
        .groupBy("short_name", month)
        .agg(
            F.sum(days).alias("service_days"),
            F.sum(days * col("state")).alias("dock_days"),
        )
    )

    ride_starts = get_station_events(rides).filter(
        to_microseconds("time") < timeline.last
    )
    monthly_rides = (
        timeline.attach_state(ride_starts, "time", capacity_history, "short_name")
        .filter("state IS NOT NULL")
        .groupBy("short_name", trunc(to_date("time"), "month").alias("service_month"))
        .agg(count("*").alias("rides"))
    )
    return (
        monthly_service.join(monthly_rides, ["short_name", "service_month"], "left")
        .fillna(0, "rides")
        .withColumn("rides_per_dock_day", col("rides") / col("dock_days"))
    )


def compute_opening_impact(
    rides: DataFrame,
    readable_fetches: DataFrame,
    days: int = 14,
    radius_m: float = 500.0,
) -> DataFrame:
    """Count rides in the `days` around the opening of each station absent from the first fetch.

    Rides are counted for the station itself, for other station names within `radius_m`, and for the
    rest as a control group. `near_expected` is the neighbours' count under the control trend.
    """
    first_listing = F.min(struct("fetched_at", "fetch_id", "short_name", "lon", "lat"))
    openings = materialize(
        explode_stations(readable_fetches)
        .groupBy("station_id")
        .agg(first_listing.alias("first"))
        .select("station_id", "first.*")
        .filter(
            fetch_sort_key() > readable_fetches.select(F.min(fetch_sort_key())).scalar()
        ),
        "openings",
    )
    listings = materialize(
        explode_stations(readable_fetches.join(openings, "fetch_id", "semi")), "listed"
    )
    counts = materialize(
        _count_rides_before_and_after(rides, listings, days), "rides-around"
    )

    has_valid_point = is_valid_point("lon", "lat")
    neighbour_counts = (
        find_neighbours_within(
            listings.filter(has_valid_point),
            radius_m,
            openings.filter(has_valid_point),
            ["fetch_id"],
        )
        .filter("NOT here.short_name <=> there.short_name")
        .select("here.station_id", "here.fetch_id", "there.short_name")
        .distinct()
        .join(counts, ["fetch_id", "short_name"])
        .groupBy("station_id")
        .agg(count("*"), F.sum("before"), F.sum("after"))
        .toDF("station_id", "near_names", "near_before", "near_after")
    )
    totals = counts.groupBy("fetch_id").sum("before", "after")
    expected_rides = expr(
        "try_divide(double(near_before) * control_after, control_before)"
    )
    return (
        openings.join(counts, ["fetch_id", "short_name"], "left")
        .join(totals.toDF("fetch_id", "all_before", "all_after"), "fetch_id", "left")
        .join(neighbour_counts, "station_id", "left")
        .fillna(0)
        .selectExpr(
            "station_id",
            "short_name",
            "fetched_at AS opened_at",
            "near_names",
            "after AS own_after",
            "near_before",
            "near_after",
            "all_before - near_before - before AS control_before",
            "all_after - near_after - after AS control_after",
        )
        .withColumn("near_expected", expected_rides)
    )


def _count_rides_before_and_after(
    rides: DataFrame, listings: DataFrame, days: int
) -> DataFrame:
    """Count rides in the `days` `before` and `after` each fetch, per station name in `listings`.

    The periods overlap, so rides are counted once between consecutive period boundaries, and each
    period's count is the difference of two running totals.
    """
    boundaries = (
        listings.filter("short_name IS NOT NULL")
        .select("fetch_id", "fetched_at", "short_name")
        .distinct()
        .withColumn("side", explode(lit([-1, 0, 1])))
        .withColumn("time", expr(f"fetched_at + side * INTERVAL '{days}' DAY"))
        .withColumn("mark", to_microseconds("time"))
    )
    interval_counts = (
        Timeline.of(boundaries, "time", "mark")
        .attach_to(get_station_events(rides), "time")
        .filter("mark IS NOT NULL")
        .groupBy("short_name", "mark")
        .agg(count("*").alias("rides"))
    )
    station_window = Window.partitionBy("short_name").orderBy("mark")
    running_total = F.sum("rides").over(
        station_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    start_total, opening_total, end_total = (
        expr(f"coalesce(max(so_far) FILTER (WHERE side = {side}), 0)")
        for side in (-1, 0, 1)
    )
    return (
        boundaries.unionByName(interval_counts, allowMissingColumns=True)
        .withColumn("so_far", running_total)
        .filter("side IS NOT NULL")
        .groupBy("fetch_id", "short_name")
        .agg(
            (opening_total - start_total).alias("before"),
            (end_total - opening_total).alias("after"),
        )
    )
