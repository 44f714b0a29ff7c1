"""Forecast each station's departures for the coming week.

A station's recent weekly volume is distributed over an hourly weekday and weekend profile. The
profile is smoothed towards the global one, so busy stations rely mostly on their own history and
low-volume stations on the global profile. The prior weight is tuned on the last week before the
cutoff to avoid leaking future data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit, when

from spokework.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    SATURDAY,
    explode_hours,
    timestamp_literal,
    slot_number,
    slot_start,
)

RECENT_WEEKS = 4
# Candidate prior weights for the global profile, expressed as ride pseudocounts.
_PRIOR_RIDES = (1, 4, 16, 64, 256, 1024)
# 24 weekday hours followed by 24 weekend hours.
_SLOTS = 2 * HOURS_PER_DAY


def _hour_slot() -> Column:
    hour = col("clock_hour")
    is_weekend = hour % HOURS_PER_WEEK >= SATURDAY * HOURS_PER_DAY
    return (hour % HOURS_PER_DAY + when(is_weekend, HOURS_PER_DAY).otherwise(0)).cast(
        "int"
    )


def train(counts: DataFrame, cutoff: str) -> DataFrame:
    """Estimate the `rate` per station and `slot` from `count_by_clock_hour` rows before `cutoff`.

    `baseline_rate` is the station's hourly mean over recent weeks, used as an evaluation baseline.
    """
    cutoff_hour = slot_number(timestamp_literal(cutoff), HOUR)
    validation_start = cutoff_hour - HOURS_PER_WEEK
    validation_df = _expand_to_week(
        _aggregate_history(counts, validation_start), counts, validation_start
    )
    mse_exprs = [
        avg(F.pow(col("actual_rides") - _smoothed_rate(prior), 2))
        for prior in _PRIOR_RIDES
    ]
    mse_values = [mse or 0 for mse in validation_df.agg(*mse_exprs).first()]
    prior = _PRIOR_RIDES[mse_values.index(min(mse_values))]
    return _aggregate_history(counts, cutoff_hour).select(
        "short_name", "slot", _smoothed_rate(prior).alias("rate"), "baseline_rate"
    )


def _smoothed_rate(prior_weight: int) -> Column:
    smoothed_count = coalesce("own", lit(0)) + prior_weight * coalesce(
        "common_share", lit(0)
    )
    days_per_week = when(col("slot") < HOURS_PER_DAY, 5).otherwise(2)
    return (
        col("weekly") * smoothed_count / (col("total") + prior_weight) / days_per_week
    )


def _aggregate_history(counts: DataFrame, cutoff_hour: Column) -> DataFrame:
    """Aggregate ride counts before `cutoff_hour` into statistics per station and slot."""
    age = cutoff_hour - col("clock_hour")
    recent_hours = RECENT_WEEKS * HOURS_PER_WEEK
    history = counts.filter(age > 0).withColumns({"age": age, "slot": _hour_slot()})
    station_slot_counts = history.groupBy("short_name", "slot").agg(
        F.sum("counts").alias("own")
    )
    total_rides = history.select(F.sum("counts")).scalar()
    global_shares = history.groupBy("slot").agg(
        (F.sum("counts") / total_rides).alias("common_share")
    )
    volumes = history.groupBy("short_name").agg(
        F.sum("counts").alias("total"),
        F.sum(when(col("age") <= recent_hours, col("counts")).otherwise(0)).alias(
            "recent"
        ),
        (F.max("age") / HOURS_PER_WEEK).alias("weeks_open"),
    )

    weekly_rides = col("recent") / least(
        greatest("weeks_open", lit(1)), lit(RECENT_WEEKS)
    )
    return (
        volumes.withColumn("slot", explode_hours(_SLOTS))
        .join(station_slot_counts, ["short_name", "slot"], "left")
        .join(global_shares, "slot", "left")
        .withColumns(
            {"weekly": weekly_rides, "baseline_rate": col("recent") / recent_hours}
        )
    )


def _expand_to_week(
    slots: DataFrame, counts: DataFrame, first_hour: Column
) -> DataFrame:
    """Expand each station's `slots` to the 168 hours from `first_hour` and add `actual_rides`."""
    return (
        slots.withColumn("ahead", explode_hours(HOURS_PER_WEEK))
        .withColumn("clock_hour", first_hour + col("ahead"))
        .filter(_hour_slot() == col("slot"))
        .join(counts, ["short_name", "clock_hour"], "left")
        .withColumn("actual_rides", coalesce("counts", lit(0)))
    )


def predict_week(model: DataFrame, counts: DataFrame, cutoff: str) -> DataFrame:
    """Return predicted and actual rides per station in `model` for the 168 hours from `cutoff`."""
    return _expand_to_week(
        model, counts, slot_number(timestamp_literal(cutoff), HOUR)
    ).select(
        "short_name",
        slot_start("clock_hour", HOUR).alias("hour_start"),
        col("rate").alias("predicted_rides"),
        "actual_rides",
        "baseline_rate",
    )


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean squared error of the model and of the constant-rate baseline."""
    metrics = predictions.selectExpr(
        "avg(pow(actual_rides - predicted_rides, 2)) AS mean_squared_error",
        "avg(pow(actual_rides - baseline_rate, 2)) AS baseline_mean_squared_error",
    )
    return metrics.first().asDict()
