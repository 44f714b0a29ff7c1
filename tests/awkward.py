"""Edge-case rows for every input format: ties, nulls, boundaries, duplicates and corrupt files.

All data here is synthetic, including the error pages and the malformed text.
"""

from __future__ import annotations

import random
import zipfile
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokework.schemas import RIDE_COLUMNS
from tests import town
from tests.builders import (
    make_arrow_table,
    at,
    box,
    make_delivery,
    make_feature_collection,
    fetch,
    ring,
    station,
    make_zip,
)

NAN = float("nan")
LONG_NAME = "x" * 300

ZONES = [
    *town.ZONES,
    {
        "ntacode": "ZC",
        "geometry": [[box(1.25, 1.25, 1.75, 1.75)], [box(1.5, 1.5, 3, 3)]],
    },
    {
        "ntacode": "ZD",
        "boroname": "Søuth",
        "geometry": [[ring((0, 0), (2, -2), (4, 0), (2, -1))]],
    },
    {"ntacode": "ZE", "geometry": []},
]

STATIONS = [
    *[{**row, "legacy_id": row["station_id"], "capacity": 2} for row in town.STATIONS],
    station("twin-same-zone", "100.10", 3.001, 3.001, legacy_id="island", capacity=0),
    station("twin-other-zone", "100.20", 5, 1),
    station("same-point", 'q"uo\\te', 3, 3, name="inside"),
    station("nameless", None, 3.002, 3, legacy_id="lost"),
    station("slope", "\U0001f6b2", 11, 1),
    station("wide-letter", "\uff21", 1, -1),
    station("blank", "", 3, 3.003),
    station("long", LONG_NAME, 7, 3),
    station("null-island", "0.00", 0, 0),
    station("date-line-west", "500.10", 179.999, 10),
    station("date-line-east", "500.20", -179.999, 10),
    station("pole", "600.10", 20, 89.9995),
]

_IDS = [*(row["short_name"] for row in STATIONS), "1500.10", "100.1", " 100.10", "gone"]
_TIMES = [
    None,
    "2021-12-31 23:59:59.999999",
    "2022-01-03 08:00:00",
    "2022-01-03 08:15:00",
    "2022-01-03 08:30:00.000001",
    "2022-01-03 09:00:00",
    "2022-01-04 09:00:00",
    "2022-01-04 10:00:00",
    "2022-03-13 01:59:00",
    "2022-03-13 02:30:00",
    "2022-05-07 23:00:00",
    "2022-05-09 00:00:00",
]
_DURATION_SECONDS = [None, -60, 0, 59.999999, 60, 900, 3600, 3600.5, 86_400, 259_200]
_POINTS = [
    *((row["lon"], row["lat"]) for row in STATIONS),
    *[
        (None, 3.0),
        (3.0, NAN),
        (181.0, 3.0),
        (float("inf"), 1.0),
        (-0.0, 0.0),
        (0.0, 1.0),
    ],
    *[
        (180.0, 10.5),
        (-160.0, 90.0),
        (100.0, -60.0),
        (2.0, 2.0),
        (2.0, -0.5),
        (2.0, -1.5),
    ],
]
_FILES = ["202112-a.csv", "202201-a.csv", "JC-202201-a.csv", "202203-a.csv"]

_HEADER = ",".join(RIDE_COLUMNS)
_VALID_LINE = "r1,classic_bike,2022-03-13 02:30:00,2022-03-13 03:00:00.5,A,1500.10,B,7,1,-2.5,3,4,member"

CSV_BODIES = {
    "plain": f"{_HEADER}\n{_VALID_LINE}\n{_VALID_LINE}",
    "marked": f"\ufeff{_HEADER}\r\n\r\n{_VALID_LINE}\r\n{_HEADER}\r\n \r\n",
    "quoted": (
        '"Start Station ID",Extra,"Start.Station - Name",RIDE/ID\n'
        '"1500.10",x,"a, ""b"" \\",""\n'
        ' 1500.10 ,,\\,""""\n'
        '1,2,"open,3\n1,2,"shut"x,3\n1,2,3\n1,2,3,4,5\n,,,\n'
    ),
    "times": "started_at,start_lat\n"
    + "".join(
        f"{time},{lat}\n"
        for time in (
            "",
            "2022-02-29 00:00:00",
            "2022-01-01T00:00:00",
            "2022-01-01 24:00:00",
        )
        + (
            "2022-01-01 00:00:60",
            "2022-01-01 00:00:00.1234567",
            "1969-12-31 23:59:59.000001",
        )
        for lat in ("", "-0", "1.", "1e3", "NaN", " 1", "999.25")
    ),
    "clash": "Ride ID,ride_id,,other\na,b,c,d\nshort\n",
    "no_times": "ride_id\nride_id\nx\n",
    "no_header": "\nride_id,other\nx,y\n",
    "header_only": _HEADER,
    "mark_only": "\ufeff",
    "empty": "",
    "long": "ride_id,end_lat\n"
    + "".join(f"{n},{n % 997 or 'x'}\n" for n in range(4100)),
}


def _make_trips(count: int) -> list[dict]:
    rng = random.Random(1)
    rows = []
    for _ in range(count):
        started_at = at(rng.choice(_TIMES))
        duration = rng.choice(_DURATION_SECONDS)
        ended_at = (
            None
            if duration is None
            else (started_at or at(_TIMES[2])) + timedelta(0, duration)
        )
        row = {
            "ride_id": f"odd-{rng.randrange(count // 2)}",
            "rideable_type": rng.choice([None, "classic_bike", "tandem"]),
            "started_at": started_at,
            "ended_at": ended_at,
            "member_casual": rng.choice([None, "member", "CASUAL", "member "]),
            "source_file": rng.choice(_FILES),
        }
        for prefix in ("start", "end"):
            row[f"{prefix}_station_id"] = rng.choice(_IDS)
            row[f"{prefix}_station_name"] = rng.choice(
                [None, "", "inside", "Inside", "nameless"]
            )
            row[f"{prefix}_lng"], row[f"{prefix}_lat"] = rng.choice(_POINTS)
        rows += [row] * rng.choice([1, 1, 1, 2, 5])
    return rows


def _make_legacy_trips(count: int) -> list[dict]:
    rng = random.Random(2)
    station_ids = [None, "inside", "island", "border", "lost", "gone"]
    return [
        {
            "bikeid": rng.choice([-1, -1, -2, -3]),
            "tripduration": rng.choice([None, 0, 1, 2]),
            "starttime": trip["started_at"],
            "stoptime": trip["ended_at"],
            "start_station_id": rng.choice(station_ids),
            "end_station_id": rng.choice(station_ids),
            "gender": rng.choice([None, -1, 0, 1, 2, 3]),
            "source_file": "202111-a.csv",
        }
        for trip in _make_trips(count)
    ]


def _make_deliveries() -> list[dict]:
    members = {f"{name}.csv": body for name, body in CSV_BODIES.items()}
    plain_csv = CSV_BODIES["plain"]
    revised_csv = f"{_HEADER}\n{_VALID_LINE}\n{_VALID_LINE.replace('r1', 'r2')}"
    extra_members = {
        "old/": "",
        "old/a.csv": plain_csv,
        "a.CSV": plain_csv,
        "junk.bin": b"\xff\x00",
    }
    valid_zip = make_zip(
        {"a.csv": plain_csv, "notes.txt": "checksum"}, zipfile.ZIP_STORED
    )
    rows = [
        (
            "202201-every-kind.zip",
            "2022-02-01",
            make_zip({**members, **extra_members}),
            0,
        ),
        ("202201-revised.zip", "2022-02-01", valid_zip[:-30], None),
        ("202201-revised.zip", "2022-03-02", valid_zip, len(valid_zip)),
        ("202201-revised.zip", "2022-03-02", valid_zip, None),
        ("202201-revised.zip", "2022-03-03", make_zip({"a.csv": revised_csv}), None),
        (
            "202201-revised.zip",
            "2022-03-04",
            valid_zip.replace(b"checksum", b"CHECKSUM"),
            None,
        ),
        ("202202-emptied.zip", "2022-03-09", make_zip({"a.csv": _HEADER}), None),
        ("202202-emptied.zip", "2022-02-28", valid_zip, None),
        ("202202-no-members.zip", "2022-03-01", make_zip({}), None),
        ("202202-wrong-size.zip", "2022-03-01", valid_zip, 1),
        ("JC-202202-other-feed.zip", "2022-03-01", valid_zip, None),
        ("202202-nothing.zip", "2022-03-01", b"", None),
        ("202202-error-page.zip", "2022-03-01", b"<html>503</html>", None),
    ]
    return [make_delivery(9000 + i, *row) for i, row in enumerate(rows)]


def _make_fetches() -> list[dict]:
    updated_stations = [{**STATIONS[0], "lon": 4.0, "short_name": None}, *STATIONS[2:]]
    valid_body = fetch(0, _TIMES[2], STATIONS)["body"]
    rows = [
        ("2022-01-03 08:00:00", STATIONS),
        ("2022-01-03 08:15:00", STATIONS),
        ("2022-01-03 08:15:00", updated_stations),
        ("2022-01-03 08:20:00", valid_body[:-2]),
        ("2022-01-03 08:21:00", valid_body + " trailing"),
        ("2022-01-03 08:22:00", f"{valid_body},{valid_body}"),
        ("2022-01-03 08:23:00", valid_body.replace('"data"', "'data'")),
        ("2022-01-03 08:24:00", '{"data": {"stations": {"station_id": "a"}}}'),
        ("2022-01-03 08:25:00", f"[{valid_body}]"),
        ("2022-01-03 08:26:00", []),
        ("2022-01-03 08:27:00", None),
        ("2022-01-03 08:30:00.000002", STATIONS),
        ("2022-05-08 00:00:00", ""),
    ]
    return [fetch(9000 + i, *row) for i, row in enumerate(rows)]


def _make_zone_edition() -> dict:
    body = make_feature_collection(
        (
            {"NTACode": "ZA", "BoroName": 'a "b"', "area": 1.5},
            "Polygon",
            ZONES[0]["geometry"][0],
        ),
        ({"ntacode": "ZB", "ntaname": None}, "MultiPolygon", ZONES[1]["geometry"]),
        ({"NTACODE": "ZC", "nested": {"ntaname": "no"}}, None, None),
    )
    return {"edition": -1, "body": body}


def tables() -> dict[str, list[dict]]:
    """Return the edge-case rows for each input table."""
    bodies_by_path = {
        f"csv/202201-{name}.csv": body for name, body in CSV_BODIES.items()
    }
    for path in (
        "JC-202202-a+b %41 ü.csv",
        "202201-a.CSV",
        "202201-b.csv/202201-a.csv",
    ):
        bodies_by_path[f"csv/{path}"] = CSV_BODIES["plain"]
    landed_at = at("2022-02-01")
    requests = [
        {"request_id": -1 - i, "requested_at": landed_at, "short_name": name}
        for i, name in enumerate([*_IDS, "%", "100.10 "])
    ]
    return {
        "rides": _make_trips(600),
        "legacy_rides": _make_legacy_trips(200),
        "ride_archives": _make_deliveries(),
        "ride_csvs": [
            {"file_path": path, "landed_at": landed_at, "body": body}
            for path, body in bodies_by_path.items()
        ],
        "stations": STATIONS,
        "station_feeds": _make_fetches(),
        "zones": ZONES,
        "zone_files": [_make_zone_edition()],
        "lookup_requests": requests * 2,
    }


def write_tables(output_dir: Path, on_top_of: str) -> None:
    """Write the tables in `on_top_of` to `output_dir` with the edge-case rows appended."""
    for name, rows in tables().items():
        edge_cases = make_arrow_table(name, rows)
        base_table = pq.read_table(Path(on_top_of, f"{name}.parquet")).cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), output_dir / f"{name}.parquet"
        )
