"""Tests for zones, rankings and distances, checked against hand-computed and brute-force results."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import pairwise, product

import pytest

from spokework.operators import nearest, ranking
from spokework.operators.spatial import ZoneIndex, locate_stations
from tests import town
from tests.builders import make_df, ring, station, table
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def station_zones(spark):
    stations_df = table(spark, "stations", town.STATIONS)
    zones_df = table(spark, "zones", town.ZONES)
    return locate_stations(stations_df, zones_df)


def test_zone_assignment_handles_holes_islands_borders_and_corners(station_zones):
    assert_rows_equal(station_zones.select("station_id", "ntacode"), town.STATION_ZONES)


def test_ties_share_a_rank_and_unranked_stations_are_retained(spark, station_zones):
    counts_df = ranking.count_rides_per_station(table(spark, "rides", town.RIDES))
    ranked_df = ranking.rank_in_zones(counts_df, station_zones)
    expected = [(*row, position) for position, row in enumerate(town.RANKING, 1)]
    assert_rows_equal(ranking.with_sort_position(ranked_df), expected)
    unranked_df = ranking.attach_ranks(station_zones, ranked_df).filter(
        "station_rank IS NULL"
    )
    assert_rows_equal(
        unranked_df.select("name", "stations_count"),
        [("corner", None), ("in-hole", None)],
    )


def _covers(polygons: list, x: Fraction, y: Fraction) -> bool:
    def iter_edges(vertices):
        return pairwise((Fraction(vx), Fraction(vy)) for vx, vy in vertices)

    def is_on_boundary(vertices):
        return any(
            (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
            and (x - x1) * (x - x2) + (y - y1) * (y - y2) <= 0
            for (x1, y1), (x2, y2) in iter_edges(vertices)
        )

    def contains_point(vertices):
        ray_crossings = [
            (x1 > x) != (x2 > x) and y < y1 + (x - x1) * (y2 - y1) / (x2 - x1)
            for (x1, y1), (x2, y2) in iter_edges(vertices)
        ]
        return sum(ray_crossings) % 2

    return any(
        any(map(is_on_boundary, rings))
        or (contains_point(rings[0]) and not any(map(contains_point, rings[1:])))
        for rings in polygons
    )


def test_index_matches_exact_arithmetic_on_self_intersecting_polygons(spark):
    rng = random.Random(3)

    def make_random_ring():
        vertex_indices = range(rng.randint(3, 8))
        return ring(*[(rng.randint(-5, 5), rng.randint(-5, 5)) for _ in vertex_indices])

    zones = {
        code: [
            [make_random_ring() for _ in range(rng.randint(1, 3))]
            for _ in range(rng.randint(1, 2))
        ]
        for code in "ABCDEFGH"
    }
    points = [(x / 2, y / 2) for x, y in product(range(-11, 12), repeat=2)]
    index = ZoneIndex.of(
        make_df(
            spark,
            "code string, geometry array<array<array<array<double>>>>",
            zones.items(),
        )
    )
    expected = [
        (x, y, code)
        for (x, y), code in product(points, zones)
        if _covers(zones[code], Fraction(x), Fraction(y))
    ]
    assert_rows_equal(
        index.locate(make_df(spark, "lon double, lat double", points), how="inner"),
        expected,
    )


def test_index_size_scales_with_edge_count_not_area(spark):
    angles = [2 * math.pi * step / 2000 for step in range(2000)]
    large_ring = ring(
        *[(80 * math.cos(angle), 80 * math.sin(angle)) for angle in angles]
    )
    tiny_rings = [ring((n, 0), (n + 1e-6, 0), (n, 1e-6)) for n in range(50)]
    zones = [
        {"ntacode": str(n), "geometry": [[shape]]}
        for n, shape in enumerate([large_ring, *tiny_rings])
    ]
    assert ZoneIndex.of(table(spark, "zones", zones)).tiles.row_count < 3 * 2150


def _distance_metres(point_a: tuple, point_b: tuple) -> float:
    def to_unit_vector(lon, lat):
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
    )


def _make_random_points(rng: random.Random, count: int) -> list[tuple[float, float]]:
    """Generate `count` points each in one town, near the antimeridian, near a pole and worldwide."""
    uniform = rng.uniform
    return [
        point
        for _ in range(count)
        for point in (
            (uniform(8, 8.03), uniform(47, 47.02)),
            (rng.choice([-1, 1]) * uniform(179.99, 180), uniform(10, 10.02)),
            (uniform(-180, 180), uniform(89.99, 90)),
            (uniform(-180, 180), uniform(-90, 90)),
        )
    ]


def test_nearest_station_matches_brute_force_worldwide(spark):
    rng = random.Random(4)
    station_coords = _make_random_points(rng, 25)
    points = _make_random_points(rng, 100)
    stations_df = table(
        spark,
        "stations",
        [station(str(n), None, *coords) for n, coords in enumerate(station_coords)],
    )
    result_df = nearest.attach_nearest_station(
        make_df(spark, "x double, y double", points), stations_df, "x", "y"
    )
    expected = [
        (
            *p,
            *min(
                (_distance_metres(p, coords), str(n))
                for n, coords in enumerate(station_coords)
            ),
        )
        for p in points
    ]
    assert_rows_equal(result_df.select("x", "y", "distance_m", "station_id"), expected)


def test_nearest_station_is_null_without_valid_stations(spark):
    depot_df = table(spark, "stations", [station("depot", "D", 0, 0)])
    points_df = make_df(spark, "x double, y double", [(1, 1)])
    result_df = nearest.attach_nearest_station(points_df, depot_df, "x", "y")
    assert_rows_equal(result_df, [(1.0, 1.0, None, None, None)])


def test_radius_join_matches_brute_force(spark):
    points = _make_random_points(random.Random(5), 40)
    points_df = make_df(
        spark,
        "id int, lon double, lat double",
        [(n, *coords) for n, coords in enumerate(points)],
    )
    pairs = product(range(len(points)), repeat=2)
    assert_rows_equal(
        nearest.find_neighbours_within(points_df, 500).selectExpr(
            "here.id AS a", "there.id AS b"
        ),
        [(a, b) for a, b in pairs if _distance_metres(points[a], points[b]) <= 500],
    )
