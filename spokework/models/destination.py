"""Suggest destinations for a given start station and hour of day.

The model uses hierarchically smoothed counts. Counts for a station and hour are smoothed towards
the station's overall distribution, which is smoothed towards global destination popularity, so a
level dominates only once it has enough data. Prior weights are tuned on the latest training rides.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    hour,
    isnotnull,
    lit,
    row_number,
    when,
)

from spokework.functions.clock import explode_hours, timestamp_literal
from spokework.operators.matching import filter_known_stations
from spokework.operators.routes import ROUTE_KEYS, trips
from spokework.storage.scratch import materialize

TOP_K = 5
VALIDATION_DAYS = 14
# Search grid of (station, hour) prior weights, expressed as ride pseudocounts.
_PRIOR_RIDES = tuple(product((1, 10, 100), (10, 100, 1000)))

_START, _STOP = ROUTE_KEYS


def hourly_routes(rides: DataFrame, stations: DataFrame, cutoff: str) -> DataFrame:
    """Count `rides` per route and `start_hour`, with `is_training` marking those before `cutoff`.

    `is_early` marks training rides that precede the last `VALIDATION_DAYS` days before `cutoff`.
    """
    validation_start = timestamp_literal(cutoff) - expr(
        f"INTERVAL '{VALIDATION_DAYS}' DAY"
    )
    counts = (
        trips(rides.filter("started_at IS NOT NULL"), "started_at")
        .groupBy(
            *ROUTE_KEYS,
            hour("started_at").alias("start_hour"),
            (col("started_at") < timestamp_literal(cutoff)).alias("is_training"),
            (col("started_at") < validation_start).alias("is_early"),
        )
        .agg(count("*").alias("rides"))
    )
    return filter_known_stations(counts, stations, *ROUTE_KEYS)


def get_top_destinations(train_df: DataFrame) -> list[str]:
    """Return the `TOP_K` destinations by total ride count."""
    totals = train_df.groupBy(_STOP).agg(F.sum("rides").alias("rides"))
    return [row[_STOP] for row in totals.orderBy(desc("rides"), _STOP).take(TOP_K)]


def _top_k_per_group(scored: DataFrame, score_col: str, *group_cols: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc(score_col), _STOP)
    )
    return scored.withColumn("place", rank).filter(col("place") <= TOP_K)


def train(train_df: DataFrame, top_destinations: list[str]) -> DataFrame:
    """Return the `TOP_K` destinations for each start station and each of the 24 hours.

    Selects priors by fitting on the early training rides and maximising hits on the remaining ones.
    """
    early_df = train_df.filter("is_early")
    candidates = _build_suggestions(
        early_df, get_top_destinations(early_df), _PRIOR_RIDES
    )
    hits = candidates.join(train_df.filter("NOT is_early"), [*ROUTE_KEYS, "start_hour"])
    hit_counts = hits.groupBy("priors").agg(F.sum("rides").alias("rides"))
    best = hit_counts.orderBy(desc("rides"), "priors").first()
    return _build_suggestions(
        train_df, top_destinations, [best.priors if best else _PRIOR_RIDES[0]]
    ).drop("priors")


def _build_suggestions(
    train_df: DataFrame, top_destinations: list[str], priors: Sequence[Sequence[int]]
) -> DataFrame:
    """Build ranked suggestions for each (station, hour) weight pair in `priors`.

    A destination unseen at one level can reach the top k only if it is in the parent level's top k.
    Scoring just those and the observed destinations is thus equivalent to scoring every station.
    """
    station_prior = col("priors")[0]
    hour_prior = col("priors")[1]
    total_rides = train_df.select(F.sum("rides")).scalar()
    popularity = train_df.groupBy(_STOP).agg(
        (F.sum("rides") / total_rides).alias("popularity")
    )
    top_destination = explode(lit(top_destinations).cast("array<string>")).alias(_STOP)
    start_stations = train_df.select(_START).distinct()
    fallbacks = start_stations.select(_START, top_destination, lit(0).alias("rides"))
    smoothed_count = col("rides") + station_prior * col("popularity")
    route_probs = materialize(
        train_df.select(*ROUTE_KEYS, "rides")
        .unionByName(fallbacks)
        .groupBy(*ROUTE_KEYS)
        .agg(F.sum("rides").alias("rides"))
        .join(popularity, _STOP)
        .withColumn("departures", F.sum("rides").over(Window.partitionBy(_START)))
        .withColumn("priors", explode(lit([list(pair) for pair in priors])))
        .withColumn("chance", smoothed_count / (col("departures") + station_prior))
        .select(*ROUTE_KEYS, "priors", "chance"),
        "route-chances",
    )

    top_routes = _top_k_per_group(route_probs, "chance", "priors", _START).withColumn(
        "start_hour", explode_hours()
    )
    observed_routes = train_df.join(route_probs, list(ROUTE_KEYS))
    score = coalesce(F.sum("rides"), lit(0)) + hour_prior * F.max("chance")
    group_cols = ("priors", _START, "start_hour")
    scored = (
        observed_routes.unionByName(top_routes, allowMissingColumns=True)
        .repartition(_START)
        .groupBy(*group_cols, _STOP)
        .agg(score.alias("score"))
    )
    return _top_k_per_group(scored, "score", *group_cols).select(
        *group_cols, "place", _STOP
    )


def evaluate(
    suggestions: DataFrame, test_df: DataFrame, top_destinations: list[str]
) -> dict[str, float | None]:
    """Return the test hit rates of the suggestions and of the `top_destinations` baseline."""
    scored_rides = test_df.join(suggestions.select(_START).distinct(), _START).join(
        suggestions, [*ROUTE_KEYS, "start_hour"], "left"
    )

    def hit_rate(is_hit: Column) -> Column:
        return F.sum(when(is_hit, col("rides")).otherwise(0)) / F.sum("rides")

    metrics = scored_rides.agg(
        hit_rate(isnotnull("place")).alias("hit_rate"),
        hit_rate(col(_STOP).isin(top_destinations)).alias("baseline_hit_rate"),
    )
    return metrics.first().asDict()
