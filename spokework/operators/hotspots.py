"""Grid-based clustering of off-dock ride end points into hotspots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    isnull,
    shiftleft,
    shiftright,
    struct,
)

from spokework.functions.geo import is_valid_point
from spokework.operators.graph import connected_components
from spokework.storage.scratch import new_scratch_path, save_and_measure

# Adjacency is symmetric, so four of the eight neighbour offsets are enough to find every edge.
_FORWARD_NEIGHBOURS = ((1, -1), (1, 0), (1, 1), (0, 1))


def get_off_dock_points(rides: DataFrame) -> DataFrame:
    """Return the valid end coordinates (`lon`, `lat`) of rides with no end station."""
    off_dock = rides.filter(
        isnull("end_station_id") & is_valid_point("end_lng", "end_lat")
    )
    return off_dock.selectExpr("end_lng AS lon", "end_lat AS lat")


def _block_id() -> Column:
    """Return the id of an aligned 2x2 block. Its cells are all adjacent, so they share a node."""
    return shiftleft(shiftright("x", 1), 32) + shiftright("y", 1)


def find_hotspots(points: DataFrame, cells_per_degree: int = 2048) -> DataFrame:
    """Find connected components of cells whose point count exceeds the mean of non-empty cells."""
    cells, metrics = save_and_measure(
        points.groupBy(
            floor(col("lon") * cells_per_degree).alias("x"),
            floor(col("lat") * cells_per_degree).alias("y"),
        ).agg(
            count("*").alias("rides"),
            F.sum("lon").alias("lon"),
            F.sum("lat").alias("lat"),
        ),
        new_scratch_path(points.sparkSession, "cells"),
        whole_mean=expr("coalesce(sum(rides) div count(*), 0)"),
    )
    dense = cells.filter(col("rides") > metrics["whole_mean"]).withColumn(
        "node", _block_id()
    )

    neighbours = [
        struct((col("x") + dx).alias("x"), (col("y") + dy).alias("y"))
        for dx, dy in _FORWARD_NEIGHBOURS
    ]
    edges = (
        dense.select(col("node").alias("source"), inline(array(*neighbours)))
        .join(dense, ["x", "y"])
        .select("source", col("node").alias("target"))
    )
    return (
        dense.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min(struct(col("x").alias("cell_x"), col("y").alias("cell_y"))).alias(
                "least"
            ),
            count("*").alias("cells"),
            F.sum("rides").alias("total"),
            *[(F.sum(axis) / F.sum("rides")).alias(axis) for axis in ("lon", "lat")],
        )
        .select("least.*", "cells", col("total").alias("rides"), "lon", "lat")
    )
