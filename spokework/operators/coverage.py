"""The fraction of each zone's area within walking distance of a station.

A zone is split into thin west-east slabs, at every vertex and at regular intervals in between.
Along a scanline through the middle of each slab, the intervals inside the zone and those near a
station are measured exactly, from the line's intersections with polygon edges and with the circle
around each station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    when,
)

from spokework.functions.geo import METRES_PER_DEGREE, is_valid_point
from spokework.operators.spatial import RINGS_PER_POLYGON, zone_edges
from spokework.storage.scratch import materialize

_SLABS_PER_POLYGON = 256
_SLABS_PER_RADIUS = 32
# An area below this fraction of the zone's bounding box is rounding error on a zero-area zone.
_EPSILON = 1e-10

_SCANLINE_KEYS = ("ntacode", "slab")


def compute_walk_coverage(
    stations: DataFrame, zones: DataFrame, radius_m: float = 500.0
) -> DataFrame:
    """Compute each zone's `area_km2` and the `covered_share` within `radius_m` of any station.

    Islands are included and holes are excluded. Each zone uses a local planar projection, true to
    scale at its middle latitude. A zero-area zone has a null share.
    """
    radius_deg = radius_m / METRES_PER_DEGREE
    edges = materialize(zones.select("ntacode", inline(zone_edges())), "edges")
    edges = edges.withColumn("polygon", expr(f"ring DIV {RINGS_PER_POLYGON}"))
    zone_bounds = edges.groupBy("ntacode").agg(
        *[
            expr(f"{agg}({axis}1) AS {agg}_{axis}")
            for agg in ("min", "max")
            for axis in "xy"
        ],
        expr("cos(radians((min(y1) + max(y1)) / 2)) AS narrowing"),
    )
    slabs = materialize(_build_slabs(edges, radius_deg), "slabs")
    crossings = _find_edge_crossings(edges, slabs).unionByName(
        _find_circle_crossings(stations, zone_bounds, slabs, radius_deg),
        allowMissingColumns=True,
    )

    window = Window.partitionBy(*_SCANLINE_KEYS).orderBy("x")
    is_in_zone, is_covered = (
        _running_sum(column, *_SCANLINE_KEYS) > 0 for column in ("ground", "circles")
    )
    interval_area = when(
        is_in_zone, (lead("x").over(window) - col("x")) * col("height")
    )
    zone_areas = (
        crossings.select(
            "ntacode", interval_area.alias("piece"), is_covered.alias("is_near")
        )
        .groupBy("ntacode")
        .agg(
            F.sum("piece").alias("area"), expr("sum(if(is_near, piece, 0)) AS covered")
        )
        .join(zone_bounds, "ntacode")
        .filter(f"area > {_EPSILON} * (max_x - min_x) * (max_y - min_y)")
    )
    area_km2 = col("area") * col("narrowing") * (METRES_PER_DEGREE / 1000) ** 2
    return zones.join(zone_areas, "ntacode", "left").select(
        "ntacode",
        coalesce(area_km2, lit(0.0)).alias("area_km2"),
        (least("covered", "area") / col("area")).alias("covered_share"),
    )


def _running_sum(column: str, *keys: str) -> Column:
    window = Window.partitionBy(*keys).orderBy("x")
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _build_slabs(edges: DataFrame, radius_deg: float) -> DataFrame:
    """Split zones into slabs, numbered from the south, with `south` edge, `height` and `middle`."""
    num_steps = greatest(
        ceil(col("span") / radius_deg * _SLABS_PER_RADIUS), lit(_SLABS_PER_POLYGON)
    )
    grid_lines = (
        edges.groupBy("ntacode", "polygon")
        .agg(F.min("y1").alias("lowest"), (F.max("y1") - F.min("y1")).alias("span"))
        .withColumn("step", explode(sequence(lit(1), num_steps - 1)))
        .select("ntacode", col("lowest") + col("span") * col("step") / num_steps)
    )
    boundaries = (
        edges.selectExpr("ntacode", "y1 AS south")
        .union(grid_lines)
        .repartition("ntacode")
        .distinct()
    )
    window = Window.partitionBy("ntacode").orderBy("south")
    height = lead("south").over(window) - col("south")
    slabs = boundaries.withColumns(
        {"slab": row_number().over(window), "height": height}
    )
    return slabs.withColumn("middle", expr("south + height / 2"))


def _find_edge_crossings(edges: DataFrame, slabs: DataFrame) -> DataFrame:
    """Find each `x` where a scanline enters (`ground` 1) or exits (-1) a polygon of its zone."""
    for endpoint in "12":
        slab_ids = slabs.selectExpr(
            "ntacode", f"south AS y{endpoint}", f"slab AS slab{endpoint}"
        )
        edges = edges.join(slab_ids, ["ntacode", f"y{endpoint}"])
    slab_range = sequence(least("slab1", "slab2"), greatest("slab1", "slab2") - 1)
    crossings = (
        edges.filter("slab1 != slab2")
        .withColumn("slab", explode(slab_range))
        .join(slabs, list(_SCANLINE_KEYS))
        .withColumn("x", expr("x1 + (x2 - x1) * (middle - y1) / (y2 - y1)"))
        .repartition(*_SCANLINE_KEYS)
    )
    # Entering an exterior ring or exiting a hole raises the level; level 1 is inside the polygon.
    is_entry = (
        row_number().over(Window.partitionBy(*_SCANLINE_KEYS, "ring").orderBy("x")) % 2
        == 1
    )
    is_exterior = col("ring") % RINGS_PER_POLYGON == 0
    return (
        crossings.withColumn("rise", when(is_entry == is_exterior, 1).otherwise(-1))
        .withColumn("level", _running_sum("rise", *_SCANLINE_KEYS, "polygon"))
        .selectExpr(
            *_SCANLINE_KEYS,
            "height",
            "x",
            "int(level = 1) - int(level - rise = 1) AS ground",
        )
    )


def _find_circle_crossings(
    stations: DataFrame, zone_bounds: DataFrame, slabs: DataFrame, radius_deg: float
) -> DataFrame:
    """Find each `x` where a scanline enters (`circles` 1) or exits (-1) a station's radius."""

    def explode_bands(south: Column, north: Column) -> Column:
        return explode(
            sequence(floor(south / radius_deg), floor(north / radius_deg))
        ).alias("band")

    lon = col("lon")
    lat = col("lat")
    lon_scale = col("narrowing")
    valid_stations = stations.filter(is_valid_point("lon", "lat"))
    is_near_bounds = (
        greatest(col("min_x") - lon, lon - col("max_x")) * lon_scale <= radius_deg
    )
    half_chord = sqrt(radius_deg**2 - F.pow(col("middle") - lat, 2)) / lon_scale
    return (
        zone_bounds.select("*", explode_bands(col("min_y"), col("max_y")))
        .join(
            valid_stations.select(
                lon, lat, explode_bands(lat - radius_deg, lat + radius_deg)
            ),
            "band",
        )
        .filter(is_near_bounds)
        .join(
            slabs.withColumn("band", floor(col("middle") / radius_deg)),
            ["ntacode", "band"],
        )
        .filter(F.abs(col("middle") - lat) < radius_deg)
        .withColumn("circles", explode(lit([1, -1])))
        .select(
            *_SCANLINE_KEYS,
            "height",
            (lon - col("circles") * half_chord).alias("x"),
            "circles",
        )
    )
