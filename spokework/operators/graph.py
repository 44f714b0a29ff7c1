"""Iterative graph algorithms on a (`source`, `target`) edge list.

A step is one join on the edges and one aggregation. Every node also has a self-loop that carries
its own state forward, so a step reads the previous state once and several steps can be chained in
one plan. After each such pass the state is checkpointed to shared storage, which truncates the
lineage and limits recomputation after an executor failure to that pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
)

from spokework.operators.lookup import Lookup
from spokework.storage.scratch import new_scratch_path, save_and_measure

STEPS_PER_PASS = 8

_ENDPOINT_COLUMNS = ("source", "target")
_LINKS_PER_TASK = 100_000


@dataclass(frozen=True)
class Network:
    """A graph stored as `links`: its edges, plus a self-loop flagged `stay` on each node."""

    links: Lookup

    @classmethod
    def of(cls, edges: DataFrame, weight_col: str) -> Network:
        """Build a network from edges, setting `weight_col` to 0 on the added self-loops."""
        nodes = edges.select(
            explode(array(*_ENDPOINT_COLUMNS)).alias("node")
        ).distinct()
        flagged_edges = edges.select(
            *_ENDPOINT_COLUMNS, weight_col, lit(False).alias("stay")
        )
        return cls(
            Lookup.of(
                flagged_edges.union(nodes.selectExpr("node", "node", "0", "true"))
            )
        )

    def nodes(self) -> DataFrame:
        """Return every `node` that is the source or target of an edge."""
        return self.links.rows.filter("stay").select(col("source").alias("node"))

    def follow(self, state: DataFrame) -> DataFrame:
        """Join each node's state to its outgoing links.

        If the network is small enough to broadcast, the state is coalesced in proportion to the
        link count to avoid underused tasks. Larger networks use a shuffle join.
        """
        join_condition = col("node") == col("source")
        if not self.links.is_small:
            return state.join(self.links.rows, join_condition)
        num_partitions = self.links.row_count // _LINKS_PER_TASK + 1
        return state.coalesce(num_partitions).join(
            broadcast(self.links.rows), join_condition
        )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    other_cols = [name for name in edges.columns if name not in _ENDPOINT_COLUMNS]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *other_cols
    )


def shortest_paths(edges: DataFrame, origin: str) -> DataFrame:
    """Find the minimum `cost` to each `node` reachable from `origin`; ties go to fewest `hops`.

    Costs must be non-negative. Only nodes that improved in the previous step propagate their cost.
    """
    network = Network.of(edges, "cost")
    origin_node = network.nodes().filter(col("node") == origin)
    state = origin_node.selectExpr(
        "node", "0L AS total", "0 AS hops", "true AS improved"
    )
    candidate = "struct(total + cost AS total, hops + int(NOT stay) AS hops, NOT stay AS improved)"
    while True:
        for _ in range(STEPS_PER_PASS):
            state = (
                network.follow(state)
                .filter("stay OR improved")
                .groupBy(col("target").alias("node"))
                .agg(expr(f"min({candidate}) AS best"))
                .select("node", "best.*")
            )
        scratch_path = new_scratch_path(edges.sparkSession, "distances")
        state, metrics = save_and_measure(
            state, scratch_path, improved=count_if("improved")
        )
        if not metrics["improved"]:
            return state.selectExpr("node", "total AS cost", "hops")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` connected to another, ignoring edge direction.

    Uses randomised contraction (Bögeholz, Brand and Todor 2020): every node merges into the
    neighbour with the lowest hash. The graph shrinks by a constant factor per step regardless of
    topology, so even a long chain takes a logarithmic number of steps.
    """
    remaining_edges = add_reverse_edges(edges.select(*_ENDPOINT_COLUMNS))
    contractions = []
    for step in count():
        scratch_path = new_scratch_path(edges.sparkSession, "contracted")
        remaining_edges, metrics = save_and_measure(
            remaining_edges.filter("source != target").distinct(),
            scratch_path,
            edges=F.count(lit(1)),
        )
        source_key, target_key = (
            f"struct(xxhash64({step}, {endpoint}) AS draw, {endpoint} AS node)"
            for endpoint in _ENDPOINT_COLUMNS
        )
        min_hash_node = expr(f"least({source_key}, min({target_key})).node")
        representatives = (
            remaining_edges.groupBy("source")
            .agg(min_hash_node)
            .toDF("node", "component")
        )
        if not metrics["edges"]:
            break
        contractions.append(representatives)
        remaining_edges = relabel_edges(remaining_edges, representatives, "component")

    labels = representatives
    for contraction in reversed(contractions):
        parent_labels = labels.toDF("component", "merged_into")
        labels = contraction.join(parent_labels, "component", "left").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def relabel_edges(edges: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Replace both endpoints of every edge with `label_col` from `labels`, keyed by `node`."""
    columns = edges.columns
    for endpoint in _ENDPOINT_COLUMNS:
        mapping = labels.select(
            col("node").alias(endpoint), col(label_col).alias("_label")
        )
        edges = (
            edges.join(mapping, endpoint)
            .withColumn(endpoint, col("_label"))
            .select(*columns)
        )
    return edges
