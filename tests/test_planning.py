"""Tests for rebalancing, walking coverage, map tiles and station ID repair."""

from __future__ import annotations

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from spokework.operators.coverage import compute_walk_coverage
from spokework.operators.rebalancing import solve_min_cost_transport
from spokework.operators.repair import repair_station_ids
from spokework.operators.tiles import count_rides_per_tile
from spokework.queries import geography, planning, terms
from tests.builders import box, ride, ring, station, table
from tests.compare import assert_rows_equal, fetch_sql_rows

KM_PER_DEGREE = 111.195


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_transport_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources, sinks = rng.integers(0, 4, (2, 7))
    cost = rng.integers(0, 9, (4, 4)).astype(float)
    supply = np.bincount(sources, minlength=4)
    demand = np.bincount(sinks, minlength=4)
    flow = solve_min_cost_transport(supply, demand, cost)
    assert (
        flow.min() >= 0
        and (flow.sum(axis=1) == supply).all()
        and (flow.sum(axis=0) == demand).all()
    )
    assert (flow * cost).sum() == cost[sources, list(permutations(sinks))].sum(
        axis=1
    ).min()


def test_rebalancing_offsets_daily_net_flow_per_station(spark, awkward_dir):
    net_flows = fetch_sql_rows(
        f"""WITH placed AS (SELECT short_name FROM stations WHERE {terms.valid_point_sql("lon", "lat")})
            SELECT day, name, sum(change) AS net FROM (
                SELECT ended_at::DATE AS day, unnest([start_station_id, end_station_id]) AS name,
                       unnest([-1, 1]) AS change
                FROM rides
                WHERE start_station_id IN (FROM placed) AND end_station_id IN (FROM placed))
            WHERE day IS NOT NULL GROUP BY ALL HAVING net <> 0""",
        awkward_dir,
    )
    sent, received = Counter(), Counter()
    for move in planning.rebalancing_plan(spark, awkward_dir).collect():
        assert move.bikes > 0
        sent[move.ride_date, move.from_short_name] += move.bikes
        received[move.ride_date, move.to_short_name] += move.bikes
    assert sent == {(day, name): net for day, name, net in net_flows if net > 0}
    assert received == {(day, name): -net for day, name, net in net_flows if net < 0}


def test_walk_coverage_matches_analytical_values(spark):
    square = box(1, -0.01, 1.02, 0.01)
    geometries = {
        "whole circle": [[square]],
        "with a hole": [[square[::-1], box(1.009, -0.001, 1.011, 0.001)]],
        "quarter circle": [[ring((1.01, 0), (1.03, 0), (1.01, 0.02))]],
        "far islets": [[box(1.01, 0, 1.0101, 0.0001)], [box(1.5, 0.3, 1.5003, 0.3001)]],
        "two circles": [[box(2, -0.01, 2.02, 0.01)]],
        "northern": [[box(9.98, 59.99, 10.02, 60.01)]],
        "depot": [[box(-0.01, -0.01, 0.01, 0.01)]],
        "line": [[ring((1.01, 0.001), (1.02, 0.002), (1.04, 0.004))]],
        "nothing": [],
    }
    points = [
        (1.01, 0),
        (1.01, 0),
        (2.007, 0),
        (2.007 + 0.5 / KM_PER_DEGREE, 0),
        (10, 60),
        (0, 0),
    ]
    stations = table(
        spark, "stations", [station(str(i), None, *pt) for i, pt in enumerate(points)]
    )
    zones = table(
        spark,
        "zones",
        [{"ntacode": code, "geometry": geom} for code, geom in geometries.items()],
    )
    area = (0.02 * KM_PER_DEGREE) ** 2
    circle_area = math.pi / 4
    overlap_area = math.pi / 6 - math.sqrt(3) / 8
    expected = {
        "whole circle": (area, circle_area / area),
        "with a hole": (0.99 * area, (circle_area - area / 100) / (0.99 * area)),
        "quarter circle": (area / 2, circle_area / 2 / area),
        "far islets": (area / 10_000, 0.25),
        "two circles": (area, (2 * circle_area - overlap_area) / area),
        "northern": (area, circle_area / area),
        "depot": (area, 0),
    }
    actual = {
        code: tuple(metrics)
        for code, *metrics in compute_walk_coverage(stations, zones).collect()
    }
    assert actual.pop("line") == actual.pop("nothing") == (0, None)
    assert actual == {
        code: pytest.approx(metrics, rel=2e-3) for code, metrics in expected.items()
    }


def test_tile_counts_at_map_boundaries(spark):
    points = [
        (180.0, 85.0511, -180.0, -85.0511),
        (0.0, 0.0, 10.0, 85.06),
        (0.0, 1.0, None, 1.0),
    ]
    columns = ("start_lng", "start_lat", "end_lng", "end_lat")
    rides = table(spark, "rides", [dict(zip(columns, coords)) for coords in points])
    assert_rows_equal(
        count_rides_per_tile(rides, 1),
        [(0, 0, 0, 2, 1), (1, 1, 0, 2, 0), (1, 0, 1, 0, 1)],
    )


def test_rerun_overwrites_tile_table(spark, awkward_dir, data_dir, tmp_path):
    geography.ride_map_tiles(spark, awkward_dir, str(tmp_path / "tiles"))
    rerun = geography.ride_map_tiles(spark, data_dir, str(tmp_path / "tiles"))
    assert_rows_equal(rerun, fetch_sql_rows(geography.RIDE_MAP_TILES_SQL, data_dir))
    assert len(list((tmp_path / "tiles").glob("zoom=*"))) == 19


def test_station_id_repair_uses_first_rule_with_unique_match(spark):
    names = {
        "15.10": "Café  Row",
        "7.1": "Twin",
        "7.10": "Twin",
        "Hb100": "",
        None: "Lost",
    }
    stations = [
        station(str(short_name), short_name, 1, 1, name=name)
        for short_name, name in names.items()
    ]
    cases = [
        ("7.1", "Café Row", "7.1", "exact"),
        (" 15.1 ", "Twin", "15.10", "id"),
        ("HB100", None, "Hb100", "id"),
        ("7.100", "\tCAFÉ row ", "15.10", "name"),
        (None, "café row", "15.10", "name"),
        ("Hb1", "Twin", "Hb1", "unresolved"),
        ("", " ", "", "unresolved"),
        (None, "Lost", None, "unresolved"),
    ]
    rides = [
        ride(raw_id, None, "15.100", start_station_name=name)
        for raw_id, name, *_ in cases
    ] * 2
    repaired = repair_station_ids(
        table(spark, "rides", rides), table(spark, "stations", stations)
    )
    start_cols = (
        "original_start_station_id",
        "start_station_name",
        "start_station_id",
        "start_rule",
    )
    assert_rows_equal(
        repaired.select(*start_cols, "end_station_id", "stop_rule"),
        [(*case, "15.10", "id") for case in cases] * 2,
    )
