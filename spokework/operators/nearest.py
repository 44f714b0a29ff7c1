"""Exact nearest-neighbour and radius joins that use a spatial grid to avoid a cross join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    hour,
    lit,
    map_from_entries,
    shiftright,
    struct,
    transform,
    try_element_at,
)

from spokework.functions.clock import HOURS_PER_DAY, explode_hours
from spokework.functions.geo import (
    METRES_PER_DEGREE,
    to_cartesian_metres,
    haversine_metres,
    is_valid_point,
    make_point,
)
from spokework.operators.lookup import Lookup
from spokework.operators.matching import get_station_events
from spokework.storage.scratch import checkpoint

# The finest cell is 1/1024 degree, about 100 m. A cell of level k spans 2^k of those per axis, so
# the first level is the whole globe and the second has fewer than 300 cells.
_CELLS_PER_DEGREE = 1024
_LEVELS = (19, 14, 9, 4, 0)
_CELL_COLUMNS = ["_cell_x", "_cell_y"]
_ROUNDING_TOLERANCE_M = 1.0


def _cell_coordinates(lon: str, lat: str) -> dict[str, Column]:
    return {
        "_cell_x": floor((col(lon) + 180) * _CELLS_PER_DEGREE),
        "_cell_y": floor((col(lat) + 90) * _CELLS_PER_DEGREE),
    }


def _parent_cell_coordinates(levels: int, names: list[str]) -> list[Column]:
    return [
        shiftright(axis, levels).alias(name) for axis, name in zip(_CELL_COLUMNS, names)
    ]


def _find_candidate_sites(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """For each non-empty cell, find every site that could be the nearest to a point in it.

    Cells inherit their parent's candidates from coarse to fine. A site is pruned when its distance
    from the cell centre exceeds the minimum distance plus the cell diameter, because the closest
    site is then nearer to every point in the cell.
    """
    parent_cols = ["_parent_x", "_parent_y"]
    indexed = sites.withColumns(_cell_coordinates("site.lon", "site.lat"))
    candidates = indexed.select(
        "site", *_parent_cell_coordinates(_LEVELS[0], _CELL_COLUMNS)
    )
    for parent_level, level in zip(_LEVELS, _LEVELS[1:]):
        degrees = 2**level / _CELLS_PER_DEGREE
        centre = make_point(
            (col("_cell_x") + 0.5) * degrees - 180,
            (col("_cell_y") + 0.5) * degrees - 90,
        )
        diameter = math.sqrt(2) * degrees * METRES_PER_DEGREE + _ROUNDING_TOLERANCE_M
        min_distance = F.min("away").over(Window.partitionBy(*_CELL_COLUMNS))
        candidates = (
            cells.select(*_parent_cell_coordinates(level, _CELL_COLUMNS))
            .distinct()
            .select(
                *_CELL_COLUMNS,
                *_parent_cell_coordinates(parent_level - level, parent_cols),
            )
            .join(
                candidates.withColumnsRenamed(dict(zip(_CELL_COLUMNS, parent_cols))),
                parent_cols,
            )
            .withColumn("away", haversine_metres(centre, col("site")))
            .withColumn("closest", min_distance)
            .filter(col("away") <= col("closest") + diameter)
            .select(*_CELL_COLUMNS, "site")
        )
    return candidates.groupBy(*_CELL_COLUMNS).agg(collect_list("site").alias("_sites"))


def attach_nearest_station(
    points: DataFrame, stations: DataFrame, lon: str, lat: str
) -> DataFrame:
    """Add the `station_id`, `short_name` and `distance_m` of the station nearest each valid point.

    There is no distance limit. Ties are broken by the smallest `station_id`.
    """
    sites = (
        stations.filter(is_valid_point("lon", "lat"))
        .groupBy("lon", "lat")
        .agg(F.min(struct("station_id", "short_name", "lon", "lat")).alias("site"))
        .select("site")
    )
    indexed = points.withColumns(_cell_coordinates(lon, lat))
    candidates = Lookup.of(
        _find_candidate_sites(
            checkpoint(indexed.select(*_CELL_COLUMNS).distinct()), sites
        )
    )

    def with_distance(site: Column) -> Column:
        distance = haversine_metres(make_point(lon, lat), site).alias("distance_m")
        return struct(distance, site.alias("site"))

    return (
        candidates.attach_to(indexed, _CELL_COLUMNS)
        .withColumn("_nearest", array_min(transform("_sites", with_distance)))
        .select(
            *points.columns,
            "_nearest.site.station_id",
            "_nearest.site.short_name",
            "_nearest.distance_m",
        )
    )


def match_off_dock_ends(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Find the nearest station for rides with valid end coordinates but no known end station."""
    ride_ends = rides.select("ride_id", "end_station_id", "end_lat", "end_lng")
    known_ids = Lookup.of(stations.select(col("short_name").alias("end_station_id")))
    unmatched = known_ids.attach_to(
        ride_ends.filter(is_valid_point("end_lng", "end_lat")),
        ["end_station_id"],
        "left_anti",
    )
    return attach_nearest_station(unmatched, stations, "end_lng", "end_lat")


def find_neighbours_within(
    points: DataFrame,
    radius_m: float,
    origins: DataFrame | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Find the `points` within `radius_m` of each row of `origins` (by default, a self-join).

    Returns the structs `here` and `there`, which match on the join `keys`, and the `distance_m`
    between their `lon` and `lat`. Points are bucketed into cubes twice the radius wide, and each
    origin is only compared with points in the eight cubes that cover its search radius.
    """
    cube_size = 2.0 * radius_m
    axes = ["_cube_x", "_cube_y", "_cube_z"]
    targets, probes = (
        df.select(*keys, struct("*").alias("here"))
        for df in (points, points if origins is None else origins)
    )
    position = dict(zip(axes, to_cartesian_metres(col("here"))))
    cube_coords = [floor(position[axis] / cube_size).alias(axis) for axis in axes]
    indexed = targets.select(*keys, col("here").alias("there"), *cube_coords)
    for axis in axes:
        min_cube = floor((position[axis] - radius_m) / cube_size)
        probes = probes.withColumn(axis, explode(array(min_cube, min_cube + 1)))
    distance = haversine_metres(col("here"), col("there")).alias("distance_m")
    pairs = probes.join(indexed, [*keys, *axes]).select("here", "there", distance)
    return pairs.filter(col("distance_m") <= radius_m)


def find_quieter_alternatives(
    rides: DataFrame, stations: DataFrame, radius_m: float = 500.0
) -> DataFrame:
    """Find the nearest active station with fewer departures, per active station and hour of day."""
    hourly_counts = (
        get_station_events(rides)
        .groupBy("short_name", hour("time").alias("hour"))
        .count()
        .groupBy("short_name")
        .agg(map_from_entries(collect_list(struct("hour", "count"))).alias("load"))
    )
    active_stations = stations.filter(is_valid_point("lon", "lat")).join(
        hourly_counts, "short_name"
    )
    points = checkpoint(active_stations.select("station_id", "lon", "lat", "load"))
    pairs = find_neighbours_within(points, radius_m)

    def get_departure_count(side: str) -> Column:
        return coalesce(try_element_at(f"{side}.load", col("start_hour")), lit(0))

    candidates = pairs.withColumn("start_hour", explode_hours(HOURS_PER_DAY)).select(
        "here.station_id",
        "start_hour",
        get_departure_count("here").alias("counts"),
        "distance_m",
        col("there.station_id").alias("other_station_id"),
        get_departure_count("there").alias("other_counts"),
    )
    return (
        candidates.filter("other_counts < counts")
        .groupBy("station_id", "start_hour", "counts")
        .agg(
            F.min(struct("distance_m", "other_station_id", "other_counts")).alias(
                "best"
            )
        )
        .select(
            "station_id",
            "start_hour",
            "counts",
            "best.other_station_id",
            "best.other_counts",
            "best.distance_m",
        )
    )
