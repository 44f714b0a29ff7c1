"""Geospatial point validation and distances. Coordinates are EPSG:4326 degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    lit,
    named_struct,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


def make_point(lon: Column | str, lat: Column | str) -> Column:
    """Build a `struct<lon, lat>` point."""
    return named_struct(lit("lon"), lon, lit("lat"), lat)


def is_valid_point(lon: str, lat: str) -> Column:
    """Return whether the coordinates are non-null, in range and not (0, 0), a missing GPS fix."""
    in_range = col(lon).between(-180, 180) & col(lat).between(-90, 90)
    return (
        col(lon).isNotNull()
        & col(lat).isNotNull()
        & in_range
        & ((col(lon) != 0) | (col(lat) != 0))
    )


def haversine_metres(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two points in metres."""
    sin_half_dlat = sin(radians(point_b["lat"] - point_a["lat"]) / 2)
    sin_half_dlon = sin(radians(point_b["lon"] - point_a["lon"]) / 2)
    cos_lat_product = cos(radians(point_a["lat"])) * cos(radians(point_b["lat"]))
    half_chord = sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    return 2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def to_cartesian_metres(point: Column) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred (x, y, z), which is continuous at the poles and date line."""
    lon = radians(point["lon"])
    lat = radians(point["lat"])
    return (
        EARTH_RADIUS_M * cos(lat) * cos(lon),
        EARTH_RADIUS_M * cos(lat) * sin(lon),
        EARTH_RADIUS_M * sin(lat),
    )
