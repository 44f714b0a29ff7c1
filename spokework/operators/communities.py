"""Community detection: districts of stations that exchange more rides than their degrees predict.

Uses a parallel version of Louvain modularity optimisation (Blondel et al. 2008). Nodes move to the
neighbouring community with the highest modularity gain, then each community is contracted to one
node. This repeats until modularity converges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from spokework.operators.graph import Network, add_reverse_edges, relabel_edges
from spokework.operators.ranking import get_zone_members
from spokework.storage.scratch import new_scratch_path, materialize, save_and_measure

_MOVES_PER_PASS = 4
# Iteration stops when a pass gains less modularity than this.
_MIN_MODULARITY_GAIN = 0.002


@dataclass(frozen=True)
class Communities:
    """The `community` assigned to each `node`, and the modularity of that assignment."""

    members: DataFrame
    modularity: float


def find_communities(edges: DataFrame, seed: int = 0) -> Communities:
    """Detect communities from (`source`, `target`, integer `weight`) edges, ignoring direction."""
    undirected_edges = _sum_edge_weights(add_reverse_edges(edges))
    total_weight = undirected_edges.agg(F.sum("weight")).first()[0] or 1
    hash_exprs = (f"xxhash64({seed}L, {step}, node)" for step in count())

    best = level = _move_nodes(undirected_edges, total_weight, hash_exprs)
    while True:
        undirected_edges = _sum_edge_weights(
            relabel_edges(undirected_edges, level.members, "community")
        )
        level = _move_nodes(undirected_edges, total_weight, hash_exprs)
        if level.modularity < best.modularity + _MIN_MODULARITY_GAIN:
            return best
        merged = best.members.join(
            level.members.toDF("community", "merged"), "community"
        )
        best = Communities(
            merged.selectExpr("node", "merged AS community"), level.modularity
        )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    summed = edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    return materialize(summed, "network")


def _move_nodes(
    edges: DataFrame, total_weight: int, hash_exprs: Iterator[str]
) -> Communities:
    """Run the local moving phase from singleton communities until modularity converges."""
    network = Network.of(edges, "weight")
    degrees = edges.groupBy("source").agg(F.sum("weight").alias("degree"))
    state = degrees.selectExpr("source AS node", "degree", "source AS choice")
    best = None
    while True:
        for hash_expr in islice(hash_exprs, _MOVES_PER_PASS):
            state = _choose_communities(state, network, total_weight, hash_expr)
        scratch_path = new_scratch_path(edges.sparkSession, "communities")
        state, metrics = save_and_measure(state, scratch_path, surplus=F.sum("surplus"))
        candidate = Communities(
            state.select("node", "community"), (metrics["surplus"] or 0) / total_weight
        )
        if (
            best is not None
            and candidate.modularity < best.modularity + _MIN_MODULARITY_GAIN
        ):
            return max(best, candidate, key=lambda communities: communities.modularity)
        best = candidate


def _choose_communities(
    state: DataFrame, network: Network, total_weight: int, hash_expr: str
) -> DataFrame:
    """Assign each node's previous `choice` as its `community` and compute its next choice.

    `surplus` is the node's intra-community weight minus the weight expected by chance; summed and
    divided by the total weight, it is the modularity. Neighbours that move simultaneously could
    oscillate indefinitely, so each step skips a quarter of the nodes, selected by `hash_expr`.
    """
    assignments = state.selectExpr(
        "node",
        "degree",
        "choice AS community",
        "sum(degree) OVER (PARTITION BY choice) AS volume",
    )
    candidates = (
        network.follow(assignments)
        .groupBy(col("target").alias("node"), "community", "volume")
        .agg(
            F.sum("weight").alias("pull"),
            expr("sum(if(source = target, weight, 0)) AS own"),
            F.max("stay").alias("is_home"),
        )
        .withColumn("degree", F.sum("pull").over(Window.partitionBy("node")))
    )
    gain = f"pull - own - degree / {total_weight}D * (volume - if(is_home, degree, 0))"
    best_moves = candidates.groupBy("node", "degree").agg(
        expr("max(if(is_home, community, NULL)) AS home"),
        expr(
            f"sum(if(is_home, pull - degree / {total_weight}D * volume, 0)) AS surplus"
        ),
        expr(f"max(struct({gain}, is_home, volume, community)).community AS favourite"),
    )
    return best_moves.selectExpr(
        "node",
        "degree",
        "home AS community",
        "surplus",
        f"if(pmod({hash_expr}, 4) = 0, home, favourite) AS choice",
    )


def describe_districts(
    communities: Communities, edges: DataFrame, station_zones: DataFrame
) -> DataFrame:
    """Return one row per station with its district and that district's overlap with the zones.

    A district is named after its busiest station. `inside_share` is the fraction of a station's
    rides that stay in its district. `main_ntacode` is the zone (official neighbourhood) with the
    most of the district's stations, `main_zone_share` the fraction of stations in that zone, and
    `district_zones` the number of zones the district overlaps.
    """
    inside_share = expr("sum(if(community = other_community, weight, 0)) / sum(weight)")
    stations = materialize(
        add_reverse_edges(edges)
        .join(communities.members.toDF("source", "community"), "source")
        .join(communities.members.toDF("target", "other_community"), "target")
        .groupBy(col("source").alias("short_name"), "community")
        .agg(F.sum("weight").alias("rides"), inside_share.alias("inside_share")),
        "district-stations",
    )
    districts = stations.groupBy("community").agg(
        F.min(struct(-col("rides"), "short_name"))["short_name"].alias("district"),
        F.count("*").alias("district_stations"),
    )
    overlaps = (
        stations.join(get_zone_members(station_zones), "short_name")
        .groupBy("community", "ntacode")
        .agg(F.count("*").alias("shared"))
        .groupBy("community")
        .agg(
            F.count("*").alias("zones"),
            F.min(struct(-col("shared"), "ntacode", "shared")).alias("main"),
        )
    )
    return (
        stations.join(districts, "community")
        .join(overlaps, "community", "left")
        .select(
            "short_name",
            "district",
            "rides",
            "inside_share",
            "district_stations",
            coalesce("zones", lit(0)).alias("district_zones"),
            col("main.ntacode").alias("main_ntacode"),
            (col("main.shared") / col("district_stations")).alias("main_zone_share"),
        )
    )
