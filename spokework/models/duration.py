"""Predict ride duration.

Distance, bike type and rider type have multiplicative effects on duration, so the model is linear
in log duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile,
    rint,
)

from spokework.functions.clock import seconds_between
from spokework.functions.geo import is_valid_point
from spokework.models import features
from spokework.models.features import LONGEST_SECONDS, SHORTEST_SECONDS
from spokework.models.linear import LinearModel

_MODEL = LinearModel(
    family="gaussian",
    traits=(*features.TRAITS, "is_casual"),
    features=(*features.FEATURES, "is_casual", "NOT is_casual"),
)


def filter_plausible_rides(rides: DataFrame) -> DataFrame:
    """Add `actual_seconds` and keep rides of one minute to three hours with valid coordinates."""
    return rides.withColumn(
        "actual_seconds", seconds_between("started_at", "ended_at")
    ).filter(
        col("actual_seconds").between(SHORTEST_SECONDS, LONGEST_SECONDS)
        & is_valid_point("start_lng", "start_lat")
        & is_valid_point("end_lng", "end_lat")
    )


def _with_features(rides: DataFrame) -> DataFrame:
    return features.with_traits(rides).withColumn("is_casual", features.is_casual())


def train(rides: DataFrame, path: str) -> None:
    """Fit the model to the output of `filter_plausible_rides` and save it to `path`."""
    _MODEL.train(_with_features(rides), log("actual_seconds"), path)


def predict(rides: DataFrame, path: str) -> DataFrame:
    """Add `predicted_seconds` from the saved model. Predictions do not use `ended_at`."""
    seconds = exp(_MODEL.score(rides.sparkSession, path))
    clipped = least(greatest(seconds, lit(SHORTEST_SECONDS)), lit(LONGEST_SECONDS))
    return _with_features(rides).select(
        *rides.columns, clipped.alias("predicted_seconds")
    )


def evaluate(predictions: DataFrame, train_df: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of a median training duration baseline."""
    duration_counts = train_df.groupBy(rint("actual_seconds").alias("seconds")).count()
    median = duration_counts.agg(percentile("seconds", 0.5, col("count"))).scalar()
    actual = col("actual_seconds")
    errors = predictions.select(
        F.abs(actual - col("predicted_seconds")).alias("mean_absolute_error"),
        F.abs(actual - median).alias("baseline_mean_absolute_error"),
    )
    return (
        errors.agg(*[avg(name).alias(name) for name in errors.columns]).first().asDict()
    )
