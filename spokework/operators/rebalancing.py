"""Plan the nightly moves that restore every station to its morning inventory.

Rides are aggregated to a net change per station and day. Each day is then a transportation problem
bounded by the number of stations, and the days are solved exactly, in parallel.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by
from pyspark.sql.types import DateType

from spokework.functions.geo import (
    EARTH_RADIUS_M,
    to_cartesian_metres,
    is_valid_point,
    make_point,
)
from spokework.operators.lookup import Lookup
from spokework.schemas import DOUBLE, LONG, TEXT, record

# Serialize the solver by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOVE_SCHEMA = record(
    ride_date=DateType(),
    from_short_name=TEXT,
    to_short_name=TEXT,
    bikes=LONG,
    distance_m=DOUBLE,
)


def plan_nightly_moves(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the `bikes` to move between stations each day, minimizing their total distance.

    A ride counts on the day it ends, if both its stations are listed with valid coordinates. When
    several such stations share a name, the location of the one with the smallest id is used.
    """
    station_locations = Lookup.of(
        stations.filter(is_valid_point("lon", "lat") & isnotnull("short_name"))
        .groupBy("short_name")
        .agg(min_by(make_point("lon", "lat"), "station_id").alias("place"))
    )
    eligible_rides = rides.filter("ended_at IS NOT NULL").selectExpr(
        "to_date(ended_at) AS ride_date", "start_station_id", "end_station_id"
    )
    for join_key in ("start_station_id", "end_station_id"):
        eligible_rides = station_locations.select(
            col("short_name").alias(join_key)
        ).attach_to(eligible_rides, [join_key], "semi")
    changes_sql = (
        "stack(2, start_station_id, -1, end_station_id, 1) AS (short_name, change)"
    )
    net_changes = (
        eligible_rides.selectExpr("ride_date", changes_sql)
        .groupBy("ride_date", "short_name")
        .agg(F.sum("change").alias("net"))
        .filter("net != 0")
    )
    coordinates = dict(zip("xyz", to_cartesian_metres(col("place"))))
    located = (
        station_locations.attach_to(net_changes, ["short_name"], "inner")
        .withColumns(coordinates)
        .drop("place")
    )
    # Each day is small but CPU-heavy, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(rides.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        located.repartition(num_partitions, "ride_date")
        .groupBy("ride_date")
        .applyInArrow(_plan_moves_for_day, _MOVE_SCHEMA)
    )


def solve_min_cost_transport(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the min-cost flow matrix (sources by sinks), using successive shortest paths."""
    supply = supply.copy()
    demand = demand.copy()
    flow = np.zeros(cost.shape, np.int64)
    # Node potentials keep all reduced costs non-negative, and at 0 on edges that carry flow.
    source_potential = np.zeros(len(supply))
    sink_potential = cost.min(axis=0)
    for origin in range(len(supply)):
        while supply[origin]:
            distance = cost[origin] - source_potential[origin] - sink_potential
            predecessor = np.full(len(demand), origin)
            visited = np.zeros(len(demand), bool)
            parent_sink: dict[int, int] = {}
            while not demand[sink := np.where(visited, np.inf, distance).argmin()]:
                visited[sink] = True
                for source in flow[:, sink].nonzero()[0].tolist():
                    if source != origin and source not in parent_sink:
                        parent_sink[source] = sink
                        new_distance = (
                            cost[source]
                            - sink_potential
                            + (distance[sink] - source_potential[source])
                        )
                        is_shorter = (new_distance < distance) & ~visited
                        distance[is_shorter], predecessor[is_shorter] = (
                            new_distance[is_shorter],
                            source,
                        )

            source_potential[origin] += distance[sink]
            source_potential[list(parent_sink)] += (
                distance[sink] - distance[list(parent_sink.values())]
            )
            sink_potential[visited] -= distance[sink] - distance[visited]
            path_sinks = [sink]
            while predecessor[path_sinks[-1]] != origin:
                path_sinks.append(parent_sink[predecessor[path_sinks[-1]]])
            reverse_edges = predecessor[path_sinks[:-1]], path_sinks[1:]
            path_flow = flow[reverse_edges].min(
                initial=min(supply[origin], demand[sink])
            )
            flow[predecessor[path_sinks], path_sinks] += path_flow
            flow[reverse_edges] -= path_flow
            supply[origin] -= path_flow
            demand[sink] -= path_flow
    return flow


def _plan_moves_for_day(day: pa.Table) -> pa.Table:
    day = day.sort_by("short_name")
    net = day["net"].to_numpy()
    coordinates = np.column_stack([day[axis] for axis in "xyz"])
    surplus_idx = np.flatnonzero(net > 0)
    deficit_idx = np.flatnonzero(net < 0)
    chord = np.linalg.norm(
        coordinates[surplus_idx, None] - coordinates[deficit_idx], axis=2
    )
    distance_m = (
        2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chord / (2 * EARTH_RADIUS_M), 1))
    )
    bikes = solve_min_cost_transport(net[surplus_idx], -net[deficit_idx], distance_m)
    source, sink = bikes.nonzero()
    return pa.table(
        {
            "ride_date": day["ride_date"].take(source),
            "from_short_name": day["short_name"].take(surplus_idx[source]),
            "to_short_name": day["short_name"].take(deficit_idx[sink]),
            "bikes": bikes[source, sink],
            "distance_m": distance_m[source, sink],
        }
    )
