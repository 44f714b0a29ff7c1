"""Tests that each query with reference SQL matches it, including on edge-case rows."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from spokework import queries
from spokework.operators import floods
from spokework.queries import activity, geography, live, network, preparation, profiles
from tests.compare import assert_matches_sql


def _get_reference_sql(query) -> str | None:
    return getattr(
        importlib.import_module(query.__module__), f"{query.__name__.upper()}_SQL", None
    )


def _find_queries_with_sql() -> list:
    modules = [
        importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
    ]
    return [
        getattr(module, name.removesuffix("_SQL").lower())
        for module in modules
        for name in vars(module)
        if name.endswith("_SQL") and not name.startswith("_")
    ]


@pytest.mark.parametrize("query", _find_queries_with_sql())
def test_query_matches_reference_sql(spark, awkward_dir, query):
    assert_matches_sql(
        query(spark, awkward_dir), _get_reference_sql(query), awkward_dir
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    "query",
    [
        geography.nearest_station_match,
        geography.ride_point_zones,
        live.stream_zone_demand,
        network.fastest_relay_times,
        preparation.enrich_rides,
        preparation.rides_station_as_of,
        preparation.station_id_repair_job,
        profiles.hourly_lookup,
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(spark, awkward_dir, query):
    assert_matches_sql(
        query(spark, awkward_dir), _get_reference_sql(query), awkward_dir
    )


@pytest.mark.parametrize("flood_rows", [1, 3])
@pytest.mark.parametrize(
    "query",
    [activity.bike_relocations, activity.daily_dock_swing, activity.rides_in_progress],
)
def test_query_matches_reference_sql_with_low_skew_threshold(
    spark, awkward_dir, monkeypatch, query, flood_rows
):
    monkeypatch.setattr(floods, "FLOOD_ROWS", flood_rows)
    assert_matches_sql(
        query(spark, awkward_dir), _get_reference_sql(query), awkward_dir
    )
