"""Tests comparing queries on the village dataset with manually computed results."""

from __future__ import annotations

import logging
from datetime import date

import pytest

from spokework.queries import (
    activity,
    audits,
    estimates,
    geography,
    live,
    loading,
    network,
    planning,
    preparation,
    profiles,
    rankings,
)
from tests import village
from tests.builders import at
from tests.compare import assert_rows_equal

JANUARY = date(2022, 1, 1)
FEBRUARY = date(2022, 2, 1)
MONDAY = date(2022, 1, 31)
SATURDAY = date(2022, 2, 5)
FILE = "202201-trips.csv"
# Stations B and C are 0.002 degrees apart.
B_TO_C_METRES = 222.38985328911747


def monday(time: str):
    return at(f"{MONDAY} {time}")


def fill_hours(key: str, values_by_hour: dict, default: tuple) -> list[tuple]:
    return [(key, hour, *values_by_hour.get(hour, default)) for hour in range(24)]


def make_net_flow_rows(short_name: str, values_by_hour: dict) -> list[tuple]:
    """Zero-fill missing hours, forward-filling the running net after the last given hour."""
    last_hour = max(values_by_hour)
    forward_filled = dict.fromkeys(
        range(last_hour + 1, 24), (0, 0, 0, values_by_hour[last_hour][-1])
    )
    return fill_hours(short_name, values_by_hour | forward_filled, (0, 0, 0, 0))


EXPECTED_RESULTS = {
    profiles.weekday_hour_profile: [
        ("A", 0, 8, 2),
        ("B", 0, 8, 1),
        ("O", 0, 23, 1),
        ("C", 0, 10, 1),
        *[("C", *divmod(hour, 24), 0) for hour in range(11, 5 * 24 + 9)],
        ("C", 5, 9, 1),
    ],
    profiles.all_layouts_profile: [
        ("A", 6, 2, 0, 2),
        ("A", 7, 0, 0, 0),
        ("A", 8, 0, 2, 2),
        ("B", 8, 0, 1, 1),
        *fill_hours("C", {9: (0, 1, 1), 10: (0, 1, 1)}, (0, 0, 0)),
        ("O", 23, 0, 1, 1),
    ],
    profiles.zone_hourly_profile: [
        *fill_hours("W", {8: (3, 0, 1.0)}, (0, 0, 0.0)),
        *fill_hours(
            "E", {8: (1, 0, 1 / 3), 9: (0, 1, 1 / 3), 10: (1, 0, 1 / 3)}, (0, 0, 0.0)
        ),
    ],
    profiles.hourly_lookup: [
        (1, "A", 200, [(8, 2)]),
        (2, None, 204, None),
        (3, "a", 200, []),
        (4, "U", 200, []),
        (5, "%", 200, []),
    ],
    preparation.ride_validation: [
        ("r5", monday("23:55"), FILE, "unknown_stop_station,bad_start_point"),
        ("r6", None, FILE, "no_start_time,no_stop_time"),
        ("r7", at("2022-01-30 12:00"), FILE, "unknown_start_station"),
        ("r8", at("2022-01-29 12:00"), FILE, "ends_before_start,unknown_start_station"),
        ("r9", monday("09:00"), FILE, "no_start_station,bad_stop_point"),
    ],
    preparation.unknown_station_report: [
        ("a", 2, at("2022-01-29 12:00"), at("2022-01-30 12:00"), "Mill", "A")
    ],
    geography.join_rides_zones: [
        *[("r1", monday("08:00"), "A", "W", None, "North")] * 2,
        ("r2", monday("08:10"), "B", "W", None, "North"),
        ("r2", monday("08:10"), "B", "E", None, None),
        ("r3", monday("10:00"), "C", "E", None, None),
        ("r4", at("2022-02-05 09:00"), "C", "E", None, None),
        ("r5", monday("23:55"), "O", None, None, None),
        ("r6", None, "B", "W", None, "North"),
        ("r6", None, "B", "E", None, None),
        ("r7", at("2022-01-30 12:00"), "a", None, None, None),
        ("r8", at("2022-01-29 12:00"), "a", None, None, None),
        ("r9", monday("09:00"), None, None, None, None),
    ],
    geography.quieter_nearby_stations: [
        ("b", 8, 1, "c", 0, B_TO_C_METRES),
        ("c", 9, 1, "b", 0, B_TO_C_METRES),
        ("c", 10, 1, "b", 0, B_TO_C_METRES),
    ],
    rankings.stations_per_zone: [("W", 4, 2), ("E", 3, 2)],
    rankings.monthly_rank_changes: [
        ("W", "A", JANUARY, 2, 1, None, None),
        ("W", "B", JANUARY, 1, 2, None, None),
        ("E", "B", JANUARY, 1, 1, None, None),
        ("E", "C", JANUARY, 1, 1, None, None),
        ("E", "C", FEBRUARY, 1, 1, 1, 0),
    ],
    rankings.zone_edition_rankings: [
        *[(1, "E", name, 2, 1, 7) for name in "ABC"],
        (1, "E", "O", 1, 2, 7),
        *[(2, "E", name, 2, 1, 3) for name in "BC"],
    ],
    rankings.ridership_rollup: [
        ("station", "North", "W", "A", 2, 2, 0, 1),
        ("station", "North", "W", "B", 2, 1, 1, 1),
        ("station", None, "E", "B", 2, 1, 1, 1),
        ("station", None, "E", "C", 2, 1, 0, 1),
        ("zone", "North", "W", None, 4, 3, 1, 2),
        ("zone", None, "E", None, 4, 2, 1, 2),
        ("borough", "North", None, None, 4, 3, 1, 2),
        ("borough", None, None, None, 4, 2, 1, 2),
        ("all", None, None, None, 6, 4, 1, 3),
    ],
    activity.station_peak_hours: [
        ("A", 2, 8, 1.0, monday("08:00"), 2),
        ("B", 1, 8, 1.0, monday("08:00"), 1),
        ("C", 2, 9, 0.5, monday("10:00"), 1),
        ("O", 1, 23, 1.0, monday("23:00"), 1),
    ],
    activity.station_idle_spells: [("C", monday("11:00"), at("2022-02-05 09:00"), 118)],
    activity.station_net_flow: [
        *make_net_flow_rows(
            "A", {8: (2, 1, -1, -1), 9: (0, 1, 1, 0), 10: (0, 1, 1, 1)}
        ),
        *make_net_flow_rows("B", {8: (1, 2, 1, 1)}),
        *make_net_flow_rows("C", {9: (1, 1, 0, 0), 10: (1, 0, -1, -1)}),
        *make_net_flow_rows("O", {23: (1, 0, -1, -1)}),
    ],
    activity.daily_dock_swing: [
        ("A", MONDAY, -2, 1, 1, 1, True),
        ("B", MONDAY, 0, 1, 1, 5, False),
        ("C", MONDAY, -1, 0, -1, None, None),
        ("C", SATURDAY, -1, 0, 0, None, None),
        ("O", MONDAY, -1, 0, -1, None, None),
    ],
    activity.bike_relocations: [("3", "9", 3, 2)],
    network.top_destinations: [
        ("A", 1, "B", 2, 1.0),
        ("B", 1, "A", 1, 0.5),
        ("B", 2, "C", 1, 0.5),
        ("C", 1, "A", 1, 0.5),
        ("C", 2, "C", 1, 0.5),
    ],
    network.zone_flow_matrix: [
        ("W", "W", 3, 0.5),
        ("W", "E", 3, 0.5),
        ("E", "W", 2, 0.5),
        ("E", "E", 2, 0.5),
    ],
    estimates.approx_heavy_routes: [
        ("A", "B", 2),
        *[(origin, destination, 1) for origin in "BC" for destination in "AC"],
        ("O", "gone", 1),
    ],
    loading.clean_column_names: [
        ("Ride ID", "ride_id", True, 2, 1),
        ("ride-id", "ride_id", True, 1, 1),
        ("a,b", "a,b", False, 1, 0),
    ],
    live.stream_hourly_counts: [
        ("A", monday("08:00"), 2),
        ("B", monday("08:00"), 1),
        ("C", monday("10:00"), 1),
        ("C", at("2022-02-05 09:00"), 1),
        ("O", monday("23:00"), 1),
    ],
    audits.late_filing_report: [
        ("main", JANUARY, "202201", 7, 0, 7 / 8),
        ("main", JANUARY, "202202", 1, 1, 1 / 8),
        ("main", FEBRUARY, "202202", 1, 0, 1.0),
    ],
    audits.zone_attribution_audit: [("W", 7, 3, 1, 3), ("E", 3, 3, 0, 0)],
    audits.feed_health_report: [
        (date(2022, 1, 17), 1, 0, 2, 2),
        (MONDAY, 3, 1, 1, 4),
        (date(2022, 2, 2), 1, 0, 1, 1),
        (date(2022, 2, 3), 1, 1, None, None),
    ],
    planning.dock_turnover: [
        ("A", JANUARY, 15.0, 15.0, 2, 2 / 15),
        ("A", FEBRUARY, 1.0, 1.0, 0, 0.0),
        ("B", JANUARY, 14.5, 72.5, 1, 1 / 72.5),
    ],
    planning.station_opening_impact: [
        ("a2", "A", monday("09:00"), 0, 0, 0, 0, 1, 2, 0.0),
        ("c", "C", monday("09:00"), 1, 2, 1, 0, 2, 0, 0.0),
    ],
    planning.rebalancing_plan: [(MONDAY, "B", "C", 1, B_TO_C_METRES)],
}


@pytest.fixture(scope="module")
def village_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("village")
    village.write_tables(directory)
    return str(directory)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, village_dir, query):
    assert_rows_equal(query(spark, village_dir), EXPECTED_RESULTS[query])


def test_header_with_malformed_quoting_is_logged(spark, village_dir, caplog):
    caplog.set_level(logging.INFO, "spokework")
    loading.clean_column_names(spark, village_dir)
    assert "1 broken headers are listed" in caplog.text
