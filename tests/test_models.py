"""Tests that models beat their baselines on a time-based holdout without data leakage."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from spokework.models import clustering
from spokework.queries import learning, terms
from tests.builders import make_df
from tests.compare import assert_rows_equal, connect


def _table(sql: str, data_dir: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def _read_metrics(model_dir: Path) -> dict:
    return json.loads((model_dir / "metrics.json").read_text())


def _modify_rides_after_cutoff(
    data_dir: str, output_dir: Path, cutoff: str, column: str, value_sql: str
) -> str:
    output_dir.mkdir()
    shutil.copy(Path(data_dir, "stations.parquet"), output_dir)
    replace_expr = f"if(started_at >= '{cutoff}', {value_sql}, {column}) AS {column}"
    with connect(data_dir) as connection:
        rides = connection.sql(f"SELECT * REPLACE ({replace_expr}) FROM rides")
        rides.write_parquet(str(output_dir / "rides.parquet"))
    return str(output_dir)


def test_demand_forecast_beats_baseline_without_leakage(spark, awkward_dir, tmp_path):
    result = learning.hourly_demand_forecast(
        spark, awkward_dir, model_dir=str(tmp_path)
    )
    forecast = result.toPandas()
    departures = _table(f"WITH {terms.DEPARTURES_CTE} FROM departures", awkward_dir)
    day_offsets = (departures.time - pd.Timestamp(learning.FORECAST_START)).dt.days
    recent_counts = departures[day_offsets.between(-28, -1)].short_name.value_counts()
    baseline = forecast.short_name.map(recent_counts).fillna(0) / 672

    assert len(forecast) == 168 * departures[day_offsets < 0].short_name.nunique()
    has_forecast = departures.short_name.isin(forecast.short_name)
    assert (
        forecast.actual_rides.sum() == (has_forecast & day_offsets.between(0, 6)).sum()
    )
    assert (forecast.predicted_rides >= 0).all()
    predictions = (forecast.predicted_rides, baseline)
    mse_scores = [
        ((forecast.actual_rides - predicted) ** 2).mean() for predicted in predictions
    ]
    assert mse_scores[0] < mse_scores[1]
    assert list(_read_metrics(tmp_path).values()) == pytest.approx(mse_scores)

    modified_dir = _modify_rides_after_cutoff(
        awkward_dir,
        tmp_path / "altered",
        learning.FORECAST_START,
        "start_station_id",
        "'100.10'",
    )
    rerun = learning.hourly_demand_forecast(spark, modified_dir).toPandas()
    joined = forecast.merge(rerun, on=["short_name", "hour_start"], how="outer")
    np.testing.assert_allclose(joined.predicted_rides_x, joined.predicted_rides_y)


def test_ride_duration_model_beats_baseline_without_leakage(
    spark, awkward_dir, tmp_path
):
    result = learning.ride_duration_model(spark, awkward_dir, model_dir=str(tmp_path))
    predicted = result.toPandas()
    rides = _table(
        f"""SELECT started_at < '{learning.TRAINING_CUTOFF}' AS earlier,
                   (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
            FROM rides WHERE seconds BETWEEN 60 AND 10800
              AND {terms.valid_point_sql("start_lng", "start_lat")}
              AND {terms.valid_point_sql("end_lng", "end_lat")}""",
        awkward_dir,
    )
    mae = (predicted.actual_seconds - predicted.predicted_seconds).abs().mean()
    baseline_mae = (
        (predicted.actual_seconds - rides[rides.earlier].seconds.median()).abs().mean()
    )
    assert len(predicted) == (~rides.earlier).sum()
    assert predicted.predicted_seconds.between(60, 10_800).all()
    assert mae <= 0.7 * baseline_mae
    assert _read_metrics(tmp_path)["mean_absolute_error"] == pytest.approx(mae)

    delayed_end_sql = "ended_at + INTERVAL 5 MINUTE"
    modified_dir = _modify_rides_after_cutoff(
        awkward_dir,
        tmp_path / "altered",
        learning.TRAINING_CUTOFF,
        "ended_at",
        delayed_end_sql,
    )
    rerun = learning.ride_duration_model(spark, modified_dir).toPandas()
    join_keys = ["ride_id", "started_at"]
    joined = predicted.drop_duplicates(join_keys, keep=False).merge(
        rerun.drop_duplicates(join_keys, keep=False), on=join_keys
    )
    joined = joined[np.isclose(joined.actual_seconds_y - joined.actual_seconds_x, 300)]
    assert len(joined) > 0.9 * len(predicted)
    np.testing.assert_allclose(joined.predicted_seconds_x, joined.predicted_seconds_y)


def test_rider_type_model_meets_auc_threshold_without_leakage(
    spark, awkward_dir, tmp_path
):
    result = learning.rider_type_model(spark, awkward_dir, model_dir=str(tmp_path))
    scored = result.toPandas()
    assert scored.casual_probability.between(0, 1).all()
    assert scored[scored.started_at < learning.TRAINING_CUTOFF].is_casual.isna().all()
    labelled = scored.dropna(subset="is_casual")
    is_casual = labelled.is_casual.astype(bool)
    mean_rank = labelled.casual_probability.rank()[is_casual].mean()
    auc = (mean_rank - (is_casual.sum() + 1) / 2) / (~is_casual).sum()
    assert auc >= 0.7
    assert _read_metrics(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.005)

    modified_dir = _modify_rides_after_cutoff(
        awkward_dir,
        tmp_path / "altered",
        learning.TRAINING_CUTOFF,
        "member_casual",
        "'casual'",
    )
    rerun = learning.rider_type_model(spark, modified_dir)
    assert_rows_equal(rerun.drop("is_casual"), result.drop("is_casual"))


def test_rider_type_model_returns_default_without_training_data(spark, data_dir):
    scored = learning.rider_type_model(spark, data_dir, cutoff="1999-01-01")
    assert_rows_equal(scored.select("casual_probability").distinct(), [(0.5,)])


def test_destination_model_beats_baseline_without_leakage(spark, awkward_dir, tmp_path):
    predicted = learning.destination_model(
        spark, awkward_dir, model_dir=str(tmp_path)
    ).toPandas()
    rides = _table(
        f"""SELECT start_station_id AS start_short_name, end_station_id AS stop_short_name,
                   hour(started_at) AS start_hour,
                   started_at < '{learning.TRAINING_CUTOFF}' AS earlier
            FROM rides WHERE started_at IS NOT NULL
              AND start_station_id IN (SELECT short_name FROM stations)
              AND end_station_id IN (SELECT short_name FROM stations)""",
        awkward_dir,
    )
    training = rides[rides.earlier]
    holdout = rides[
        ~rides.earlier & rides.start_short_name.isin(training.start_short_name)
    ]
    grouped = predicted.groupby(["start_short_name", "start_hour"])
    assert grouped.ngroups == 24 * training.start_short_name.nunique()
    assert (grouped.stop_short_name.nunique() == 5).all() and (
        grouped.place.sum() == 15
    ).all()

    hits = len(holdout.merge(predicted))
    top_destinations = training.stop_short_name.value_counts().index[:5]
    assert hits >= 1.4 * holdout.stop_short_name.isin(top_destinations).sum()
    assert _read_metrics(tmp_path)["hit_rate"] == pytest.approx(hits / len(holdout))

    modified_dir = _modify_rides_after_cutoff(
        awkward_dir,
        tmp_path / "altered",
        learning.TRAINING_CUTOFF,
        "end_station_id",
        "'100.10'",
    )
    assert_rows_equal(
        learning.destination_model(spark, modified_dir),
        predicted.itertuples(index=False),
    )


def test_station_profiles_are_assigned_to_nearest_centroid(
    spark, awkward_dir, tmp_path
):
    result = learning.station_profile_clusters(
        spark, awkward_dir, model_dir=str(tmp_path)
    )
    clustered = result.toPandas()
    departures = _table(f"WITH {terms.DEPARTURES_CTE} FROM departures", awkward_dir)
    counts = pd.crosstab(departures.short_name, departures.time.dt.hour)
    assert set(clustered.short_name) == set(counts.index[counts.sum(axis=1) >= 20])

    shares = (
        counts.loc[clustered.short_name].to_numpy() / clustered[["rides"]].to_numpy()
    )
    centroids = np.array(
        [shares[clustered.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == clustered.cluster).all()
    np.testing.assert_allclose(clustered.distance, distances.min(axis=1))
    assert (clustered.distance**2).sum() <= 0.75 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()
    np.testing.assert_allclose(
        np.stack(pd.read_parquet(tmp_path / "centres").shares), centroids
    )


def test_new_sites_are_centroids_of_undocked_ride_endpoints(spark, data_dir):
    sites = (
        learning.new_station_sites(spark, data_dir)
        .toPandas()
        .sort_values(["lon", "lat"])
    )
    points = _table(
        "SELECT end_lng, end_lat FROM rides"
        f" WHERE end_station_id IS NULL AND {terms.valid_point_sql('end_lng', 'end_lat')}",
        data_dir,
    ).to_numpy()
    scale = 111_195 * np.array([np.cos(np.radians(points[:, 1].mean())), 1])
    points = points * scale
    centroids = sites[["lon", "lat"]].to_numpy() * scale
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert sites.site.tolist() == list(range(1, 21))
    for index, site in enumerate(sites.itertuples()):
        in_cluster = distances.argmin(axis=1) == index
        assert site.rides == in_cluster.sum()
        assert site.mean_distance_m == pytest.approx(
            distances[in_cluster, index].mean(), abs=1e-3
        )
        assert np.linalg.norm(points[in_cluster].mean(axis=0) - centroids[index]) <= 10


def test_each_distinct_point_becomes_a_site_when_fewer_than_k(spark):
    points = make_df(spark, "lon double, lat double", [(2, 1), (1, 1), (2, 1)])
    assert_rows_equal(
        clustering.propose_sites(points), [(1, 1.0, 1.0, 1, 0.0), (2, 2.0, 1.0, 2, 0.0)]
    )


def test_centroids_are_independent_of_partitioning(spark):
    points = spark.range(200).selectExpr(
        "array(sin(id), cos(id * id)) AS position", "1 AS weight"
    )
    centroids = [
        clustering.fit_centres(df, 5, 1, 1e-3) for df in (points, points.repartition(3))
    ]
    assert centroids[0] == centroids[1]
