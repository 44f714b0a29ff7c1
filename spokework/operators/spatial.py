"""Point-in-polygon as an equi-join.

The map is split into thin horizontal bands, and the bands into tiles. Whether a zone covers a point
depends only on the zone's edges that intersect the point's band, usually a handful even for a
coastline of thousands of vertices. Each point therefore joins to a single tile and is tested by ray
casting against that tile's edges. Points are never grouped or replicated, and the join also works
on streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    floor,
    sequence,
    when,
)

from spokework.functions.geo import is_valid_point
from spokework.operators.lookup import Lookup

# The columns of the station zones table, in order.
STATION_ZONE_COLUMNS = (
    "station_id",
    "short_name",
    "name",
    "lon",
    "lat",
    "boroname",
    "ntaname",
    "ntacode",
)

_MIN_TILE_DEGREES = 1e-9
_TILE_KEYS = ("_band", "_column")
# Ring ids reserved per polygon: the exterior ring's id is a multiple of this, and its holes follow.
RINGS_PER_POLYGON = 1 << 31
_ON_BOUNDARY = -1


@dataclass(frozen=True)
class ZoneIndex:
    """A reusable spatial index of zones for point-in-polygon lookups."""

    tiles: Lookup
    band_height: float
    column_width: float

    @classmethod
    def of(cls, zones: DataFrame) -> ZoneIndex:
        """Index `zones.geometry`. The other columns identify a zone and label its points."""
        label_columns = [name for name in zones.columns if name != "geometry"]
        zones_with_edges = zones.select(*label_columns, zone_edges().alias("_edges"))
        band_height, column_width = _choose_tile_size(zones_with_edges)
        tiles = _build_tiles(zones_with_edges, label_columns, band_height, column_width)
        return cls(Lookup.of(tiles), band_height, column_width)

    def locate(
        self,
        points: DataFrame,
        lon: str = "lon",
        lat: str = "lat",
        how: str = "left",
        usable: Column | None = None,
    ) -> DataFrame:
        """Return one row per point and covering zone, treating lon/lat as planar coordinates.

        Boundaries count as covered and the interior of a hole does not. With `how="left"`, a point
        that no zone covers, or that fails the `usable` condition, yields one row with null labels.
        """
        band = floor(col(lat) / self.band_height)
        tiled_points = points.withColumns(
            {
                "_band": band if usable is None else when(usable, band),
                "_column": floor(col(lon) / self.column_width),
            }
        )
        x, y = f"`{lon}`", f"`{lat}`"
        is_covered = expr(
            f"_west <= {x} AND {x} <= _east"
            f" AND ((_solid_west < {x} AND {x} < _solid_east) OR {_covers_point_sql(x, y)})"
        )
        located = self.tiles.attach_to(tiled_points, _TILE_KEYS, how, is_covered)
        return located.drop(
            *_TILE_KEYS, "_west", "_east", "_solid_west", "_solid_east", "_edges"
        )


def zone_edges() -> Column:
    """Return all edges of `geometry`, each from (x1, y1) to (x2, y2) and with its `ring` id."""
    return expr(
        f"""flatten(flatten(transform(geometry, (rings, p) -> transform(rings, (vertices, r) ->
            zip_with(slice(vertices, 1, greatest(size(vertices) - 1, 0)),
                     slice(vertices, 2, size(vertices)),
                     (a, b) -> named_struct('x1', a[0], 'y1', a[1], 'x2', b[0], 'y2', b[1],
                                            'ring', p * {RINGS_PER_POLYGON}L + r))))))"""
    )


def _choose_tile_size(zones_with_edges: DataFrame) -> tuple[float, float]:
    """Return the band height (mean edge height) and column width (mean zone width).

    With widths weighted by each zone's share of the edges, the index stays within a small multiple
    of the number of edges, at any map scale and any mix of zone sizes.
    """
    zone_stats = zones_with_edges.selectExpr(
        "array_size(_edges) AS edges",
        "aggregate(_edges, 0D, (total, e) -> total + abs(e.y2 - e.y1)) AS rise",
        "array_max(_edges.x1) - array_min(_edges.x1) AS width",
    )
    sizes = zone_stats.selectExpr(
        "try_divide(sum(rise), sum(edges))",
        """greatest(try_divide(sum(width * rise), sum(rise)),
                    try_divide(sum(width * edges), sum(edges)))""",
    ).first()
    band_height, column_width = (max(size or 0.0, _MIN_TILE_DEGREES) for size in sizes)
    return band_height, column_width


def _explode_grid_indices(start_column: str, end_column: str, step: float) -> Column:
    return explode(
        sequence(floor(col(start_column) / step), floor(col(end_column) / step))
    )


def _build_tiles(
    zones_with_edges: DataFrame,
    label_columns: list[str],
    band_height: float,
    column_width: float,
) -> DataFrame:
    """Build one row per zone and tile, with the zone's edges in that band.

    The middle of a band usually has a wide interval with no edges. Testing one point determines
    whether the whole interval is covered, which lets most points skip ray casting.
    """
    bands = (
        zones_with_edges.select(*label_columns, explode_outer("_edges").alias("e"))
        .withColumn("_band", _explode_grid_indices("e.y1", "e.y2", band_height))
        .groupBy(*label_columns, "_band")
        .agg(
            collect_list("e").alias("_edges"),
            expr("min(least(e.x1, e.x2)) AS _west"),
            expr("max(greatest(e.x1, e.x2)) AS _east"),
        )
    )
    x = "((_west + _east) / 2)"
    y = f"((_band + 0.5D) * {band_height!r}D)"
    min_x = "least(e.x1, e.x2)"
    max_x = "greatest(e.x1, e.x2)"
    gap_start = f"array_max(transform(_edges, e -> if({min_x} <= {x}, {max_x}, NULL)))"
    gap_end = f"array_min(transform(_edges, e -> if({max_x} >= {x}, {min_x}, NULL)))"
    return bands.selectExpr(
        "*",
        f"if({_covers_point_sql(x, y)}, {gap_start}, NULL) AS _solid_west",
        f"{gap_end} AS _solid_east",
    ).withColumn("_column", _explode_grid_indices("_west", "_east", column_width))


def _covers_point_sql(x: str, y: str) -> str:
    """Build SQL that tests if a point is on one of `_edges` or inside a polygon, excluding holes.

    Cast a ray east from the point and record the ring of each edge it crosses. A ring encloses the
    point if it is crossed an odd number of times (the even-odd rule).
    """
    # Zero when the point is collinear with the edge; otherwise the sign gives the side it lies on.
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"

    def encloses(ring: str) -> str:
        return f"(size(crossed) - size(array_remove(crossed, {ring}))) % 2 = 1"

    return f"""aggregate(_edges, CAST(array() AS ARRAY<BIGINT>),
        (crossed, e) -> CASE
            WHEN if({y} < e.y1, {y} < e.y2, {y} > e.y1 AND {y} > e.y2) THEN crossed
            WHEN {x} > e.x1 AND {x} > e.x2 THEN crossed
            WHEN ({x} >= e.x1 OR {x} >= e.x2) AND {cross_product} = 0
                THEN array_append(crossed, {_ON_BOUNDARY}L)
            WHEN (e.y1 > {y}) != (e.y2 > {y}) AND ({cross_product} > 0) = (e.y2 > e.y1)
                THEN array_append(crossed, e.ring)
            ELSE crossed END,
        crossed -> exists(crossed, ring -> ring = {_ON_BOUNDARY} OR (
            ring % {RINGS_PER_POLYGON} = 0 AND {encloses("ring")} AND NOT exists(crossed, hole ->
                ring < hole AND hole < ring + {RINGS_PER_POLYGON} AND {encloses("hole")}))))"""


def locate_stations(stations: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per station and covering zone; unmatched stations get null zone columns."""
    index = ZoneIndex.of(zones.select("ntacode", "ntaname", "boroname", "geometry"))
    return index.locate(stations).select(*STATION_ZONE_COLUMNS)


def locate_ride_points(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each ride's recorded start and stop points to zones; invalid points get a null zone."""
    endpoints = expr(
        "stack(2, 'start', start_lng, start_lat, 'stop', end_lng, end_lat) AS (side, lon, lat)"
    )
    index = ZoneIndex.of(zones.select("ntacode", "geometry"))
    return index.locate(
        rides.select("ride_id", endpoints), usable=is_valid_point("lon", "lat")
    )
