"""Tests for the physical plans of queries that scan the full rides table."""

from __future__ import annotations

import re

import pytest

from spokework.queries import activity, geography, network, preparation, profiles
from tests.compare import get_physical_plan


def _extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_profile_prunes_columns_and_aggregates_before_shuffle(spark, data_dir):
    plan = get_physical_plan(profiles.hour_of_day_profile(spark, data_dir))
    operators = _extract_operators(plan)
    assert (
        "ReadSchema: struct<started_at:timestamp_ntz,start_station_id:string>" in plan
    )
    assert operators.index("HashAggregate") < operators.index("Exchange")


def test_station_filter_is_pushed_down(spark, data_dir):
    plan = get_physical_plan(profiles.filter_station_profile(spark, data_dir, "7.10"))
    assert re.search(r"PushedFilters: .*EqualTo\(start_station_id,7\.10\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        geography.join_rides_zones,
        geography.nearest_station_match,
        geography.ride_point_zones,
        preparation.enrich_rides,
        preparation.rides_station_as_of,
    ],
)
def test_ride_enrichment_uses_broadcast_join_without_shuffle(spark, data_dir, query):
    operators = _extract_operators(get_physical_plan(query(spark, data_dir)))
    assert "BroadcastHashJoin" in operators
    assert not re.search(r"\bExchange|NestedLoop|Cartesian|Python", " ".join(operators))


@pytest.mark.parametrize(
    "query",
    [
        activity.bike_relocations,
        activity.daily_dock_swing,
        activity.demand_anomalies,
        activity.rides_in_progress,
        network.route_travel_times,
        network.zone_flow_matrix,
        profiles.resample_hourly,
    ],
)
def test_plan_avoids_single_partition_cross_joins_and_python_udfs(
    spark, data_dir, query
):
    plan = get_physical_plan(query(spark, data_dir))
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "query", [activity.bike_relocations, activity.daily_dock_swing]
)
def test_rides_are_shuffled_once_before_aggregation(spark, data_dir, query):
    operators = _extract_operators(get_physical_plan(query(spark, data_dir)))
    pre_agg_operators = operators[: operators.index("HashAggregate")]
    assert pre_agg_operators.count("Exchange") == pre_agg_operators.count("Window") == 1
