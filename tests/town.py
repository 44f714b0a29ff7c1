"""A small synthetic dataset of zones, stations and rides, with manually computed results."""

from __future__ import annotations

from tests.builders import box, ride, ring, station

ZONES = [
    {
        "ntacode": "ZA",
        "ntaname": "Holey",
        "boroname": "North",
        "geometry": [[box(0, 0, 4, 4), box(1, 1, 2, 2)]],
    },
    {
        "ntacode": "ZB",
        "ntaname": "Split",
        "boroname": "North",
        "geometry": [[box(4, 0, 8, 4)], [ring((10, 0), (12, 0), (10, 2))]],
    },
]

STATIONS = [
    station("inside", "100.10", 3, 3),
    station("level-with-hole", "100.20", 0.5, 1),
    station("rim-of-hole", "100.30", 1, 1.5),
    station("island", "200.10", 10.5, 0.5),
    station("corner", "200.20", 8, 4),
    station("in-hole", "300.10", 1.5, 1.5),
    station("border", "400.10", 4, 2),
]

RIDES = [
    ride("100.10", "2022-01-03 08:05:00", "200.10"),
    ride("100.10", "2022-01-03 08:59:59", "100.20"),
    ride("100.10", "2022-01-03 10:00:00"),
    ride("100.20", "2022-01-03 23:30:00", "100.10"),
    ride("100.20", "2022-01-04 01:10:00", "100.10"),
    ride("100.20", "2022-01-04 01:20:00", "100.10"),
    ride("100.30", "2022-01-31 12:00:00", "100.10"),
    ride("100.30", "2022-02-01 12:00:00", "100.10", source_file="202202-trips.csv"),
    ride("200.10", "2022-03-13 02:30:00", "100.10", source_file="202202-trips.csv"),
    ride("300.10", "2022-01-05 09:00:00", "100.10"),
    ride("999.99", "2022-01-05 09:00:00", "100.10"),
    ride(None, "2022-01-05 09:00:00", "100.10"),
    ride("400.10", "2022-01-06 07:00:00", "100.10"),
]

# (station_id, ntacode)
STATION_ZONES = [
    ("inside", "ZA"),
    ("level-with-hole", "ZA"),
    ("rim-of-hole", "ZA"),
    ("island", "ZB"),
    ("corner", "ZB"),
    ("in-hole", None),
    ("border", "ZA"),
    ("border", "ZB"),
]

# (short_name, start_hour, counts)
PROFILE = [
    ("100.10", 8, 2),
    ("100.10", 9, 0),
    ("100.10", 10, 1),
    ("100.20", 0, 0),
    ("100.20", 1, 2),
    ("100.20", 23, 1),
    *[("100.30", hour, 2 if hour == 12 else 0) for hour in range(24)],
    ("200.10", 2, 1),
    ("300.10", 9, 1),
    ("400.10", 7, 1),
]

# (ntacode, short_name, rides, station_rank, stations_count), in output sort order
RANKING = [
    ("ZB", "200.10", 1, 1, 3),
    ("ZB", "400.10", 1, 1, 3),
    ("ZA", "100.10", 3, 1, 4),
    ("ZA", "100.20", 3, 1, 4),
    ("ZA", "100.30", 2, 2, 4),
    ("ZA", "400.10", 1, 3, 4),
]
