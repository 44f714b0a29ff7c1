"""Distributed topological sort that preserves the original order as far as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct

from spokework.storage.scratch import new_scratch_path, save_and_measure

# Sentinel turn for nodes that are in a cycle or depend on one.
NEVER = 2**63 - 1


def order_by_dependencies(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` the earliest (`turn`, `depth`) after all its dependencies (`needs`).

    Each node starts at its own `turn` with depth 0. While any node is out of order, nodes are
    linked to their latest dependency and the resulting path lengths are computed by pointer
    doubling. A chain therefore takes O(log n) joins, and no graph is collected into a single task.
    """
    positions = nodes.selectExpr("node", "turn", "0L AS depth")
    is_constrained = f"latest.turn >= turn AND turn < {NEVER}"
    while True:
        latest_dependencies = (
            edges.join(positions.withColumnRenamed("node", "needs"), "needs")
            .groupBy("node")
            .agg(F.max(struct("turn", "depth", "needs")).alias("latest"))
        )
        paths = positions.join(latest_dependencies, "node", "left").selectExpr(
            "node",
            "turn",
            f"if({is_constrained}, 1L, 0L) AS depth",
            f"if({is_constrained}, latest.needs, NULL) AS via",
            f"{is_constrained} AND (latest.turn > turn OR latest.depth >= depth) AS too_early",
        )
        paths, metrics = save_and_measure(
            paths,
            new_scratch_path(nodes.sparkSession, "paths"),
            too_early=count_if("too_early"),
            unfinished=count("via"),
        )
        if not metrics["too_early"]:
            return positions
        positions = _resolve_paths(paths, metrics["unfinished"])


def _resolve_paths(paths: DataFrame, unfinished: int) -> DataFrame:
    """Follow `via` to each path's root. If an iteration resolves no paths, the rest are cyclic."""
    while unfinished:
        ancestors = paths.select(
            col("node").alias("step"), struct("turn", "depth", "via").alias("ahead")
        )
        doubled = paths.join(
            ancestors, coalesce("via", "node") == col("step")
        ).selectExpr(
            "node",
            "ahead.turn",
            "depth + if(via IS NULL, 0, ahead.depth) AS depth",
            "ahead.via",
        )
        scratch_path = new_scratch_path(paths.sparkSession, "paths")
        paths, metrics = save_and_measure(
            doubled, scratch_path, unfinished=count("via")
        )
        unfinished = metrics["unfinished"] if metrics["unfinished"] < unfinished else 0
    return paths.selectExpr(
        "node",
        f"if(via IS NULL, turn, {NEVER}) AS turn",
        f"if(via IS NULL AND turn < {NEVER}, depth, 0) AS depth",
    )
