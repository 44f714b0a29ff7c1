"""K-means clustering to group stations by hourly usage profile and propose new station sites."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, expr, lit, posexplode, struct

from spokework.functions.clock import HOURS_PER_DAY
from spokework.operators.matching import filter_known_stations, get_station_events
from spokework.session import run_concurrently
from spokework.storage.scratch import (
    checkpoint,
    new_scratch_path,
    save_and_measure,
    save_table,
)

Centres = list[tuple[float, ...]]

# Scale of the equirectangular projection used to place sites, in metres per degree of latitude.
MAP_METRES_PER_DEGREE = 111_195.0

_POINTS_PER_TASK = 500_000
_MAX_ITERATIONS = 200


def nearest_centre(centres: Centres) -> Column:
    """Return (`distance`, `cluster`) for the centre nearest `position`. Ties use the lowest ID."""

    def distance_sql(centre: Sequence[float]) -> str:
        terms = (
            f"pow(position[{axis}] - {value!r}D, 2)"
            for axis, value in enumerate(centre)
        )
        return f"sqrt({' + '.join(terms)})"

    candidates = [
        f"struct({distance_sql(centre)}, {index})"
        for index, centre in enumerate(centres)
    ]
    sql_type = "array<struct<distance: double, cluster: int>>"
    return array_min(expr(f"array({', '.join(candidates)})").cast(sql_type))


def fit_centres(
    points: DataFrame, k: int, seed: int, tolerance: float, restarts: int = 1
) -> Centres:
    """Fit k-means to weighted points (`position` array, `weight`) and return the sorted centres.

    No cluster is empty and each centre lies within `tolerance` of its cluster's mean. Fewer than
    `k` centres are returned only if there are fewer distinct points. Points are repartitioned and
    sorted by position first, so a seed gives the same centres regardless of input partitioning.
    """
    unique_points = checkpoint(
        points.groupBy("position").agg(F.sum("weight").alias("weight"))
    )
    count = unique_points.count()
    if count <= k or k == 1:
        initial_centres = [tuple(row.position) for row in unique_points.take(k)]
        return (
            _refine_centres(unique_points, initial_centres, min(count, k), tolerance)
            if count
            else []
        )

    num_partitions = count // _POINTS_PER_TASK + 1
    train_df = checkpoint(
        unique_points.repartition(num_partitions, "position")
        .sortWithinPartitions("position")
        .select(array_to_vector("position").alias("features"), "weight")
    )
    params = {"weightCol": "weight", "tol": tolerance / 2, "maxIter": _MAX_ITERATIONS}
    estimators = [
        KMeans(k=k, seed=seed + restart, **params) for restart in range(restarts)
    ]
    models = run_concurrently(
        points.sparkSession, *[partial(kmeans.fit, train_df) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    initial_centres = [tuple(centre.tolist()) for centre in best_model.clusterCenters()]
    return _refine_centres(unique_points, initial_centres, k, tolerance)


def _refine_centres(
    points: DataFrame, centres: Centres, k: int, tolerance: float
) -> Centres:
    """Verify the guarantees of `fit_centres`, running more iterations in the rare case they fail.

    A missing or empty cluster is reinitialised at the point furthest from its assigned centre.
    """
    while True:
        centres = sorted(centres)
        cluster_stats = _describe_clusters(points, centres)
        max_shift = max(
            math.dist(centres[row.cluster], row.mean) for row in cluster_stats
        )
        if len(cluster_stats) == k and max_shift <= tolerance:
            return centres
        centres = [tuple(row.mean) for row in cluster_stats]
        if len(centres) < k:
            centres.append(tuple(max(row.furthest for row in cluster_stats).position))


def _describe_clusters(points: DataFrame, centres: Centres) -> list[Row]:
    means = (
        f"sum(position[{axis}] * weight) / sum(weight)"
        for axis in range(len(centres[0]))
    )
    return (
        points.withColumn("nearest", nearest_centre(centres))
        .groupBy(col("nearest.cluster").alias("cluster"))
        .agg(
            expr(f"array({', '.join(means)}) AS mean"),
            F.max(struct("nearest.distance", "position")).alias("furthest"),
        )
        .take(len(centres))
    )


def build_hourly_profiles(
    rides: DataFrame, stations: DataFrame, min_rides: int = 20
) -> DataFrame:
    """Return the 24 hourly ride shares as `position` for each station with at least `min_rides`."""
    counts = (
        get_station_events(rides)
        .groupBy("short_name", F.hour("time").alias("hour"))
        .count()
    )
    shares = (
        f"sum(if(hour = {hour}, count, 0)) / sum(count)"
        for hour in range(HOURS_PER_DAY)
    )
    return (
        filter_known_stations(counts, stations)
        .groupBy("short_name")
        .agg(
            F.sum("count").alias("rides"),
            expr(f"array({', '.join(shares)}) AS position"),
        )
        .filter(col("rides") >= min_rides)
    )


def cluster_stations(
    profiles: DataFrame, centres_path: str, k: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster `build_hourly_profiles` output with equal weights and save the centres as a table."""
    profiles = checkpoint(profiles)
    points = profiles.withColumn("weight", lit(1))
    centres = fit_centres(points, k, seed, tolerance=1e-12, restarts=3)
    exploded = posexplode(
        lit([list(centre) for centre in centres]).cast("array<array<double>>")
    )
    centres_df = profiles.sparkSession.range(1).select(
        exploded.alias("cluster", "shares")
    )
    save_table(centres_df, centres_path)
    assigned = profiles.withColumn("nearest", nearest_centre(centres))
    return assigned.select("short_name", "rides", "nearest.cluster", "nearest.distance")


def propose_sites(points: DataFrame, num_sites: int = 20, seed: int = 0) -> DataFrame:
    """Cluster (`lon`, `lat`) points and return the centres as sites, numbered west to east."""
    weighted_points, metrics = save_and_measure(
        points.groupBy("lon", "lat").agg(F.count("*").alias("weight")),
        new_scratch_path(points.sparkSession, "places"),
        # Sum as decimals, because floating-point sums depend on row order.
        latitude=expr(
            "sum(CAST(lat * weight AS DECIMAL(28, 9))) / double(sum(weight))"
        ),
    )
    y_scale = MAP_METRES_PER_DEGREE
    x_scale = y_scale * math.cos(math.radians(metrics["latitude"] or 0))
    projected = weighted_points.withColumn(
        "position", array(col("lon") * x_scale, col("lat") * y_scale)
    )
    centres = fit_centres(projected, num_sites, seed, tolerance=5.0)

    locations = lit([[x / x_scale, y / y_scale] for x, y in centres]).cast(
        "array<array<double>>"
    )
    location = locations[col("cluster")]
    return (
        projected.withColumn("nearest", nearest_centre(centres))
        .groupBy(col("nearest.cluster").alias("cluster"))
        .agg(
            F.sum("weight").alias("rides"),
            expr("sum(nearest.distance * weight) / sum(weight) AS mean_distance_m"),
        )
        .select(
            (col("cluster") + 1).alias("site"),
            location[0].alias("lon"),
            location[1].alias("lat"),
            "rides",
            "mean_distance_m",
        )
    )
