"""Tests for hourly profiles, means and lookups on small datasets with hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from spokework.operators import activity, balance, profiles
from tests import town
from tests.builders import at, make_df, ride, table
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def rides(spark):
    return table(spark, "rides", town.RIDES)


@pytest.fixture(scope="module")
def stations(spark):
    return table(spark, "stations", town.STATIONS)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_profile_is_independent_of_session_time_zone(rides, stations, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    assert_rows_equal(profiles.build_hourly_profile(rides, stations), town.PROFILE)


def test_profile_matches_hourly_series_aggregated_by_hour_of_day(rides, stations):
    series = profiles.resample_hourly(rides, stations)
    assert_rows_equal(
        series.groupBy("short_name", F.hour("hour_start")).sum("counts"), town.PROFILE
    )


def test_resampling_fills_gaps_across_years_and_unix_epoch(spark, stations):
    first = "1968-12-31 23:59:59.5"
    last = "1970-01-01 00:30:00"
    rides = table(spark, "rides", [ride("100.10", first), ride("100.10", last)])
    series = profiles.resample_hourly(rides, stations)
    summary = series.agg(
        F.min("hour_start"), count_distinct("hour_start"), F.sum("counts")
    )
    assert_rows_equal(summary, [(at("1968-12-31 23:00"), 365 * 24 + 2, 2)])


def test_arrival_profile_for_single_station(rides, stations):
    arrivals = profiles.build_hourly_profile(
        rides, stations, side="stop", station="100.20"
    )
    assert arrivals.columns == ["short_name", "stop_hour", "counts"]
    assert_rows_equal(arrivals, [("100.20", 9, 1)])


def test_profile_rejects_invalid_side(rides, stations):
    with pytest.raises(ValueError, match="side"):
        profiles.build_hourly_profile(rides, stations, side="end")


def test_means_round_half_to_even(spark):
    weekly = make_df(
        spark,
        "short_name string, start_weekday int, start_hour int, counts long",
        [
            ("a", 0, 8, 1),
            ("a", 0, 9, 3),
            *[("a", day, h, 0) for day in (1, 2, 3) for h in (8, 9)],
        ],
    )
    assert_rows_equal(
        profiles.mean_by_hour(weekly), [("a", 8, 1.5, 0.2), ("a", 9, 1.5, 0.8)]
    )


def test_lookup_sorts_hours_and_returns_empty_for_unknown_station(rides, stations):
    profile = profiles.build_hourly_profile(rides, stations)
    assert_rows_equal(
        profiles.look_up_station(profile, "100.20"), [([(0, 0), (1, 2), (23, 1)],)]
    )
    assert_rows_equal(profiles.look_up_station(profile, "100.2"), [([],)])
    with pytest.raises(ValueError):
        profiles.look_up_station(profile, None)


def test_z_score_of_exactly_three_is_not_anomalous(spark, stations):
    def make_month_rides(short_name: str, last_day_count: int) -> list[dict]:
        counts = enumerate([1, 3] * 14 + [last_day_count], 1)
        return [
            ride(short_name, f"2022-01-{day:02} 12:00")
            for day, n in counts
            for _ in range(n)
        ]

    rides = table(
        spark, "rides", make_month_rides("100.10", 5) + make_month_rides("100.20", 6)
    )
    expected_anomaly = ("100.20", at("2022-01-29").date(), 6, 2.0, 1.0, 4.0)
    assert_rows_equal(activity.find_anomalous_days(rides, stations), [expected_anomaly])


def test_adjacent_ride_intervals_do_not_overlap(spark):
    intervals = [
        ("08:00", "08:30"),
        ("08:30", "09:00"),
        ("11:59", "14:00"),
        ("13:00", "13:01"),
    ]
    rides = [
        ride(None, f"2022-01-03 {a}", ended_at=at(f"2022-01-03 {b}"))
        for a, b in intervals
    ]
    expected = [(8, 2, 1), (11, 1, 1), (12, 1, 1), (13, 2, 2)]
    assert_rows_equal(
        balance.count_rides_in_progress(table(spark, "rides", rides)),
        [
            (at(f"2022-01-03 {hour:02}:00"), active, peak)
            for hour, active, peak in expected
        ],
    )
