"""Tests for graph algorithms, using linear algebra solutions and graphs with known structure."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from spokework.operators import graph
from spokework.operators.centrality import pagerank
from spokework.operators.communities import find_communities
from spokework.operators.hotspots import find_hotspots
from spokework.queries import network, terms
from tests.builders import make_df
from tests.compare import assert_rows_equal, fetch_sql_rows

EDGE_SCHEMA = "source string, target string, weight long"
RIDE_NETWORK_SQL = f"""
WITH {terms.TRIPS_CTE} SELECT start_short_name, stop_short_name, count(*) FROM trips
WHERE start_short_name <> stop_short_name GROUP BY ALL"""


def _solve_pagerank(edges: list[tuple]) -> dict[str, float]:
    node_index = {
        node: n
        for n, node in enumerate(
            sorted({endpoint for edge in edges for endpoint in edge[:2]})
        )
    }
    num_nodes = len(node_index)
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    return dict(zip(node_index, scores.tolist()))


def _modularity(edges: list[tuple], community_by_node: dict) -> float:
    total_volume = 2 * sum(weight for *_, weight in edges)
    volumes, internal_weight = Counter(), 0
    for source, target, weight in edges:
        volumes[community_by_node[source]] += weight
        volumes[community_by_node[target]] += weight
        internal_weight += (
            2 * weight * (community_by_node[source] == community_by_node[target])
        )
    return internal_weight / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )


def _group_by_label(labels_df) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in labels_df.collect():
        members[label].add(node)
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([("a", "b", 1)], id="dead end"),
        pytest.param([("a", "b", 5), ("b", "a", 1), ("c", "a", 1)], id="oscillating"),
        pytest.param([(str(n), str(n + 1), 1) for n in range(30)], id="chain"),
    ],
)
def test_pagerank_matches_direct_solution(spark, edges):
    assert_rows_equal(
        pagerank(make_df(spark, EDGE_SCHEMA, edges)), _solve_pagerank(edges).items()
    )


def test_station_centrality(spark, awkward_dir):
    edges = fetch_sql_rows(RIDE_NETWORK_SQL, awkward_dir)
    arrivals, departures = Counter(), Counter()
    for source, target, rides in edges:
        departures[source] += rides
        arrivals[target] += rides
    assert_rows_equal(
        network.station_flow_centrality(spark, awkward_dir),
        [
            (n, score, arrivals[n], departures[n])
            for n, score in _solve_pagerank(edges).items()
        ],
    )


def test_shortest_paths_converge_over_multiple_passes_and_prefer_fewer_hops(spark):
    chain = [(str(n), str(n + 1), 1) for n in range(20)]
    edges = [*chain, ("0", "2", 2), ("0", "20", 21), ("elsewhere", "0", 1)]
    paths_df = graph.shortest_paths(
        make_df(spark, EDGE_SCHEMA.replace("weight", "cost"), edges), "0"
    )
    assert_rows_equal(paths_df, [(str(n), n, n if n < 2 else n - 1) for n in range(21)])


def test_connected_components_of_long_chains(spark):
    edges = [(n, n + 1) for n in range(399) if n != 299]
    components_df = graph.connected_components(
        make_df(spark, "source long, target long", edges)
    )
    assert _group_by_label(components_df) == {
        frozenset(range(300)),
        frozenset(range(300, 400)),
    }


def test_hotspot_cells_merge_diagonally_and_across_axes(spark):
    dense_cells = [(-2, 1), (-1, 0), (0, -1), (1, -2), (3, -2)]
    points = [(x + 0.5, y + 0.5) for x, y in dense_cells * 2 + [(2, -2)]]
    hotspots_df = find_hotspots(
        make_df(spark, "lon double, lat double", points), cells_per_degree=1
    )
    assert_rows_equal(hotspots_df, [(-2, 1, 4, 8, 0.0, 0.0), (3, -2, 1, 2, 3.5, -1.5)])


def test_planted_communities_are_recovered(spark):
    rng = random.Random(8)
    planted_communities = [[f"{group}{n}" for n in range(10)] for group in "abcd"]
    edges = [
        (source, target, rng.randint(1, 5))
        for source, target in permutations(sum(planted_communities, []), 2)
        if rng.random() < (0.5 if source[0] == target[0] else 0.02)
    ]
    result = find_communities(make_df(spark, EDGE_SCHEMA, edges))
    assert _group_by_label(result.members) == set(map(frozenset, planted_communities))
    assert result.modularity == pytest.approx(
        _modularity(edges, dict(result.members.collect()))
    )


def test_districts_have_higher_modularity_than_boroughs_or_zones(spark, awkward_dir):
    edges = fetch_sql_rows(RIDE_NETWORK_SQL, awkward_dir)
    stations = network.station_communities(spark, awkward_dir).collect()
    districts = {row.short_name: row.district for row in stations}
    assert len(stations) == len({endpoint for edge in edges for endpoint in edge[:2]})
    assert all(districts[name] == name for name in districts.values())
    assert Counter(districts.values()) == {
        row.district: row.district_stations for row in stations
    }
    for area_column in ("boroname", "ntacode"):
        query = f"WITH {terms.STATION_ZONES_CTE} SELECT short_name, {area_column} FROM station_zones"
        areas = dict(fetch_sql_rows(query, awkward_dir))
        assert _modularity(edges, districts) > _modularity(edges, areas)
