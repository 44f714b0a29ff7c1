"""Models trained on earlier rides and evaluated on later ones.

Each query saves its model to `model_dir` (by default, a new shared scratch directory) and predicts
with the saved model. Evaluation metrics are logged and written to `metrics.json` in that directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from spokework.functions.clock import timestamp_literal
from spokework.models import clustering, destination, duration, forecast, rider_type
from spokework.models.metrics import report_metrics
from spokework.operators.hotspots import get_off_dock_points
from spokework.operators.profiles import count_by_clock_hour
from spokework.sources.tables import read_table, read_tables
from spokework.storage import files
from spokework.storage.scratch import new_scratch_path, materialize, save_table

TRAINING_CUTOFF = "2022-03-01"
FORECAST_START = "2022-03-25"


def station_profile_clusters(
    spark: SparkSession, data_dir: str, seed: int = 0, model_dir: str | None = None
) -> DataFrame:
    """Group stations into four clusters by their hourly demand profiles."""
    output_dir = model_dir or new_scratch_path(spark, "station-kinds")
    profiles = clustering.build_hourly_profiles(
        *read_tables(spark, data_dir, "rides", "stations")
    )
    return clustering.cluster_stations(
        profiles, files.join(output_dir, "centres"), seed=seed
    )


def new_station_sites(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Propose twenty new station sites by clustering off-dock ride end points."""
    points = get_off_dock_points(read_table(spark, data_dir, "rides"))
    return clustering.propose_sites(points, seed=seed)


def hourly_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = FORECAST_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Return predicted and actual hourly departures per station for the week from `cutoff`."""
    output_dir = model_dir or new_scratch_path(spark, "demand-forecast")
    rides, stations = read_tables(spark, data_dir, "rides", "stations")
    counts = materialize(count_by_clock_hour(rides, stations), "hourly-counts")
    model = save_table(forecast.train(counts, cutoff), files.join(output_dir, "model"))
    predictions = forecast.predict_week(model, counts, cutoff)
    report_metrics(spark, output_dir, forecast.evaluate(predictions))
    return predictions.drop("baseline_rate")


def ride_duration_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Return predicted and actual durations for plausible rides starting at or after `cutoff`."""
    output_dir = model_dir or new_scratch_path(spark, "ride-duration")
    rides = duration.filter_plausible_rides(read_table(spark, data_dir, "rides"))
    is_training = col("started_at") < timestamp_literal(cutoff)
    duration.train(rides.filter(is_training), files.join(output_dir, "model"))
    predictions = duration.predict(
        rides.filter(~is_training), files.join(output_dir, "model")
    )
    report_metrics(
        spark, output_dir, duration.evaluate(predictions, rides.filter(is_training))
    )
    return predictions.select(
        "ride_id", "started_at", "actual_seconds", "predicted_seconds"
    )


def rider_type_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the casual rider probability for unlabelled rides and rides from `cutoff` onward."""
    output_dir = model_dir or new_scratch_path(spark, "rider-type")
    rides = rider_type.with_label(
        read_table(spark, data_dir, "rides").dropna(subset="started_at")
    )
    is_training = (col("started_at") < timestamp_literal(cutoff)) & isnotnull(
        "is_casual"
    )
    rider_type.train(rides.filter(is_training), files.join(output_dir, "model"))
    predictions = rider_type.predict(
        rides.filter(~is_training), files.join(output_dir, "model")
    )
    report_metrics(spark, output_dir, rider_type.evaluate(predictions))
    return predictions.select(
        "ride_id", "started_at", "is_casual", "casual_probability"
    )


def destination_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Suggest five destinations per start station and hour, training on rides before `cutoff`."""
    output_dir = model_dir or new_scratch_path(spark, "destinations")
    rides, stations = read_tables(spark, data_dir, "rides", "stations")
    counts = materialize(
        destination.hourly_routes(rides, stations, cutoff), "hourly-routes"
    )
    train_df = counts.filter("is_training")
    test_df = counts.filter("NOT is_training")
    top_destinations = destination.get_top_destinations(train_df)
    suggestions = save_table(
        destination.train(train_df, top_destinations), files.join(output_dir, "model")
    )
    report_metrics(
        spark, output_dir, destination.evaluate(suggestions, test_df, top_destinations)
    )
    return suggestions
