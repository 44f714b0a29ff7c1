"""Synthetic dataset for a village on the equator, covering ties, nulls and duplicate short names.

W (borough North)           | E (no borough)     no zone
a1 "A", u "U", a2 "A"     b "B"   c "C", n       o "O"
"""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    at,
    box,
    make_feature_collection,
    fetch,
    ride,
    station,
)

WEST = box(1, -0.01, 1.01, 0.01)
EAST = box(1.01, -0.01, 1.02, 0.01)
A1 = station("a1", "A", 1.001, 0, name="Mill", legacy_id="1", capacity=1)
A2 = station("a2", "A", 1.003, 0)
B = station("b", "B", 1.01, 0, legacy_id="1", capacity=5)
C = station("c", "C", 1.012, 0, legacy_id="3")


def _make_ride(
    number: int, start, started_at, stop, rider_type, lon: float, **overrides
) -> dict:
    coords = {"start_lng": lon, "start_lat": 0.0, "end_lng": 1.0, "end_lat": 0.0}
    return ride(
        start,
        started_at,
        stop,
        ride_id=f"r{number}",
        member_casual=rider_type,
        **coords | overrides,
    )


def _make_legacy_trip(
    bike_id: int, time: str | None, start: str, stop: str | None
) -> dict:
    return {
        "bikeid": bike_id,
        "starttime": at(time),
        "start_station_id": start,
        "end_station_id": stop,
    }


_FEBRUARY = {"source_file": "202202-trips.csv"}
_ENDS_BEFORE_START = {"start_station_name": "Zoo", "ended_at": at("2022-01-29 11:59")}

# 2022-01-31 is a Monday.
TABLES = {
    "zones": [
        {"ntacode": "W", "boroname": "North", "geometry": [[WEST]]},
        {"ntacode": "E", "geometry": [[EAST]]},
        {"ntacode": "X", "geometry": [[box(5, 5, 5.01, 5.01)]]},
    ],
    "stations": [
        A1,
        A2,
        B,
        C,
        station("n", None, 1.013, 0, legacy_id="9"),
        station("o", "O", 2, 0),
        station("u", "U", 1.002, 0),
    ],
    "rides": [
        _make_ride(1, "A", "2022-01-31 08:00", "B", "member", 1.001),
        _make_ride(1, "A", "2022-01-31 08:00", "B", "member", 1.001),
        _make_ride(2, "B", "2022-01-31 08:10", "A", "CASUAL", 1.01),
        _make_ride(3, "C", "2022-01-31 10:00", "A", " member", 1.005, **_FEBRUARY),
        _make_ride(4, "C", "2022-02-05 09:00", "C", "member", 1.012, **_FEBRUARY),
        _make_ride(5, "O", "2022-01-31 23:55", "gone", None, 0.0),
        _make_ride(6, "B", None, "C", "member", 1.011),
        _make_ride(
            7, "a", "2022-01-30 12:00", None, None, 1.001, start_station_name="Mill"
        ),
        _make_ride(8, "a", "2022-01-29 12:00", None, None, 1.001, **_ENDS_BEFORE_START),
        _make_ride(9, None, "2022-01-31 09:00", "A", None, 1.001, end_lat=None),
    ],
    "legacy_rides": [
        _make_legacy_trip(1, "2022-01-31 06:00", "1", "3"),
        _make_legacy_trip(1, "2022-01-31 06:00", "1", "3"),
        _make_legacy_trip(1, "2022-01-31 06:30", "9", None),
        _make_legacy_trip(1, "2022-01-31 07:00", "x", "3"),
        _make_legacy_trip(1, "2022-01-31 07:30", "9", "1"),
        _make_legacy_trip(2, "2022-01-31 06:00", "y", "3"),
        _make_legacy_trip(2, "2022-02-01 06:00", "9", "y"),
        _make_legacy_trip(2, None, "3", "z"),
    ],
    "lookup_requests": [
        {"request_id": request_id, "short_name": name}
        for request_id, name in [
            (1, "A"),
            (1, "A"),
            (2, None),
            (3, "a"),
            (4, "U"),
            (5, "%"),
        ]
    ],
    "zone_files": [
        {
            "edition": 1,
            "body": make_feature_collection(
                ({"ntacode": "E"}, "Polygon", [box(0, -1, 3, 1)])
            ),
        },
        {
            "edition": 2,
            "body": make_feature_collection(
                ({"NTACode": "E"}, "Polygon", [EAST]), ({"NTACode": "W"}, None, None)
            ),
        },
    ],
    "ride_csvs": [
        {"file_path": str(index), "body": body}
        for index, body in enumerate(
            ['﻿Ride ID,"a,b"\r\n', "Ride ID,ride-id", "\nride_id", 'ride_id,wheel 26"']
        )
    ],
    "station_feeds": [
        fetch(1, "2022-01-17 00:00", [A1, B]),
        fetch(2, "2022-01-31 08:05", "<html>"),
        fetch(3, "2022-01-31 09:00", [A1, A2, B, C]),
        fetch(4, "2022-01-31 12:00", [A1]),
        fetch(5, "2022-02-02 00:00", [A1]),
        fetch(6, "2022-02-03 00:00", []),
    ],
}


def write_tables(data_dir: Path) -> None:
    """Write each table in TABLES to a Parquet file in `data_dir`."""
    for name, rows in TABLES.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
