"""Ride starts and stops per web map tile, for a heat map."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    radians,
    sequence,
    tan,
)

from spokework.functions.geo import is_valid_point

MAX_ZOOM = 18
# Latitude limit of the Web Mercator projection.
_MAX_LATITUDE = 85.0511


def count_rides_per_tile(rides: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Count the `starts` and `stops` in every non-empty tile at each `zoom` up to `max_zoom`.

    Points are counted at `max_zoom` only, then rolled up by right-shifting the tile coordinates.
    """
    points = rides.selectExpr(
        "stack(2, start_lng, start_lat, true, end_lng, end_lat, false) AS (lon, lat, is_start)"
    ).filter(is_valid_point("lon", "lat") & (F.abs("lat") <= _MAX_LATITUDE))
    tiles_per_axis = 2**max_zoom
    lat_rad = radians("lat")
    x = least(floor(tiles_per_axis * (col("lon") + 180) / 360), lit(tiles_per_axis - 1))
    y = floor(tiles_per_axis * (1 - log(tan(lat_rad) + 1 / cos(lat_rad)) / math.pi) / 2)
    max_zoom_counts = points.groupBy(
        x.cast("int").alias("x"), y.cast("int").alias("y")
    ).agg(
        count_if("is_start").alias("starts"), count_if(~col("is_start")).alias("stops")
    )
    tile_columns = [
        expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}") for axis in "xy"
    ]
    return (
        max_zoom_counts.withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
        .groupBy("zoom", *tile_columns)
        .agg(F.sum("starts").alias("starts"), F.sum("stops").alias("stops"))
    )
