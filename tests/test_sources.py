"""Tests for the ZIP archive, trip CSV, station feed and zone GeoJSON readers."""

from __future__ import annotations

import json
import os
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from spokework.plans.ingest import load_trip_folder
from spokework.queries import loading
from spokework.schemas import RIDE_COLUMNS
from spokework.session import WIDE_ROWS_PER_BATCH
from spokework.sources import (
    archives,
    downloads,
    monthly,
    station_feed,
    trip_csv,
    zone_geojson,
)
from spokework.sources.monthly import MonthRange
from spokework.sources.tables import read_table
from spokework.sources.trip_folder import scan_folder
from tests import awkward, plain, town
from tests.builders import (
    make_delivery,
    make_feature_collection,
    fetch,
    make_df,
    ride,
    table,
    make_zip,
)
from tests.compare import assert_rows_equal, get_physical_plan


def test_zip_scan_matches_python_reference(spark, awkward_dir):
    expected = [
        (delivery.delivery_id, name, *record)
        for delivery in plain.deliveries(awkward_dir)
        for name, records in (delivery.members or {}).items()
        for record in records
        if record
    ]
    assert_rows_equal(loading.zip_csv_scan(spark, awkward_dir), expected)


def test_archive_validation_assigns_status_to_each_delivery(spark, awkward_dir):
    expected, first_by_file_name = [], {}
    for delivery in plain.deliveries(awkward_dir):
        metadata = (delivery.delivery_id, delivery.file_name, len(delivery.content))
        if delivery.members is None:
            error_status = "corrupt" if delivery.right_size else "size_mismatch"
            expected.append((*metadata, error_status, None, None, None))
            continue
        first_delivery = first_by_file_name.setdefault(delivery.file_name, delivery)
        redelivery_status = (
            "repeat" if first_delivery.content == delivery.content else "revised"
        )
        status = "new" if first_delivery is delivery else redelivery_status
        invalid_count = sum(
            records.count(None) for records in delivery.members.values()
        )
        expected.append(
            (
                *metadata,
                status,
                len(delivery.members),
                len(delivery.rides),
                invalid_count,
            )
        )
    assert_rows_equal(loading.archive_validation(spark, awkward_dir), expected)


def test_archive_corruption_does_not_fail_scan_or_alter_rides(spark):
    # Deliberately corrupt a synthetic archive by truncating it or flipping a byte at each offset.
    valid_zip = make_zip({"a.csv": "ride_id\nonly\n"})
    flipped = [
        valid_zip[:n] + bytes([valid_zip[n] ^ 0xFF]) + valid_zip[n + 1 :]
        for n in range(len(valid_zip))
    ]
    payloads = [*flipped, *(valid_zip[:n] for n in range(len(valid_zip)))]
    rows = [
        make_delivery(n, "202201-a.zip", "2022-02-01", payload)
        for n, payload in enumerate(payloads)
    ]
    deliveries_df = table(spark, "ride_archives", rows)
    corrupt_ids = {
        row.delivery_id for row in archives.damaged_deliveries(deliveries_df).collect()
    }
    records = archives.read_records(deliveries_df).collect()
    assert corrupt_ids >= set(range(len(flipped), len(payloads)))
    assert {row.ride_id for row in records} == {"only"}
    assert not corrupt_ids & {row.delivery_id for row in records}


def test_large_zip_member_preserves_line_numbers_across_blocks(spark):
    body = "ride_id,note\r\n" + "".join(f"{n},{'é' * 40}\r\n" for n in range(2, 20_000))
    archive = make_delivery(1, "202201-a.zip", "2022-02-01", make_zip({"a.csv": body}))
    records_df = archives.read_records(table(spark, "ride_archives", [archive]))
    assert_rows_equal(
        records_df.select("line_number", "ride_id"),
        [(n, str(n)) for n in range(2, 20_000)],
    )


@pytest.mark.parametrize(
    ("members", "header_bytes", "lines"), [(1, 10, 200_000), (2000, 10_000, 1)]
)
def test_unpacking_large_archive_uses_bounded_memory(members, header_bytes, lines):
    # Use synthetic random hex digits so the archive stays large after compression.
    text = random.Random(4).randbytes(50 * lines).hex("\n", 50)
    content = make_zip(
        {f"{n}.csv": f"{'h' * header_bytes}\n{text}" for n in range(members)}
    )
    batch = pa.record_batch(
        {"delivery_id": [1], "file_name": ["a.zip"], "content": [content]}
    )
    tracemalloc.start()
    try:
        member_counts = archives._count_trip_members(batch["content"])
        blocks = archives._unpack_archives([batch], known_intact=False)
        unpacked_size = sum(
            len(chunk.as_py()) for block in blocks for chunk in block["text"]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (member_counts.to_pylist(), unpacked_size) == (
        [members],
        members * len(text),
    )
    assert peak_bytes < 6 << 20


def test_damaged_deliveries_plan_has_one_python_eval_node(spark):
    archive = make_delivery(
        1, "202201-a.zip", "2022-02-01", make_zip({"a.csv": "ride_id\nonly\n"})
    )
    corrupt_df = archives.damaged_deliveries(table(spark, "ride_archives", [archive]))
    assert (
        corrupt_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_invalid_records_report_first_rejection_reason(spark):
    body = (
        'Started At,end_lat\n\nsoon,north\n,north\n"open,1\n2022-01-01 00:00:00,-1.5\n'
    )
    records_df = trip_csv.parse_files(
        make_df(spark, "file_path string, body string", [("a", body)])
    )
    assert_rows_equal(
        records_df.select("line_number", "reason", "raw_line", "end_lat"),
        [
            (3, "time", "soon,north", None),
            (4, "coordinate", ",north", None),
            (5, "field_count", '"open,1', None),
            (6, None, None, -1.5),
        ],
    )


def test_fuzzed_csv_parsing_matches_python_reference(spark):
    # Generate synthetic, deliberately malformed CSV lines.
    punctuation = [",", ",", ",", '"', '"', '""']
    tokens = [*punctuation, "a", "é", " ", "\\", "-1", ".5", "2022-01-31 23:59:59"]
    rng = random.Random(9)
    lines = ["".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(20_000)]
    body = "\n".join(["ended_at,ride_id,end_lng", *lines])
    records_df = trip_csv.parse_files(
        make_df(spark, "file_path string, body string", [("a", body)])
    )
    assert_rows_equal(
        records_df.filter("reason IS NULL").select("line_number", *RIDE_COLUMNS),
        [
            (line_number, *record)
            for line_number, record in enumerate(plain.parse_trips(body), 2)
            if record
        ],
    )


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "landing folder"
    for row in awkward.tables()["ride_csvs"]:
        (root / row["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (root / row["file_path"]).write_bytes(row["body"].encode())
    return root


def _matching_files() -> list[dict]:
    rows = awkward.tables()["ride_csvs"]
    return [
        r
        for r in rows
        if r["file_path"].endswith(".csv") and r["file_path"].count("/") == 1
    ]


def test_folder_scan_preserves_line_numbers_across_splits(spark, landing, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    expected_df = trip_csv.parse_files(table(spark, "ride_csvs", _matching_files()))
    records_df = scan_folder(spark, str(landing))
    assert_rows_equal(records_df, expected_df)
    assert "ReusedExchange" in get_physical_plan(records_df)


@pytest.mark.parametrize("split_bytes", ["9", "1m"])
def test_folder_scan_handles_colons_in_file_names_and_trailing_cr(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    bodies = [
        f"{bom}ride_id,end_lat\r\na,1\r\nb,1.5{line_ending}"
        for bom in ("", "\ufeff")
        for line_ending in ("", "\r", "\r\n")
    ]
    rows = [(f"202201-{index} 10:30.csv", body) for index, body in enumerate(bodies)]
    for name, body in rows:
        (tmp_path / name).write_bytes(body.encode())
    records_df = scan_folder(spark, str(tmp_path), "*.csv")
    assert_rows_equal(
        records_df,
        trip_csv.parse_files(make_df(spark, "file_path string, body string", rows)),
    )
    assert_rows_equal(
        records_df.filter("reason IS NOT NULL").select("raw_line"), [("b,1.5\r",)] * 2
    )


def test_folder_load_accepts_valid_and_quarantines_invalid_records(
    spark, landing, tmp_path
):
    result = load_trip_folder(spark, str(landing), str(tmp_path / "table"))
    records = [
        (row["file_path"], record)
        for row in _matching_files()
        for record in plain.parse_trips(row["body"])
    ]
    assert result.accepted.columns == ["file_path", *RIDE_COLUMNS]
    assert_rows_equal(
        result.accepted, [(path, *record) for path, record in records if record]
    )
    assert result.quarantined.count() == sum(record is None for _, record in records)


@pytest.mark.parametrize("pattern", ["csv/*.tsv", "missing/*.csv", "csv/*-b.csv"])
def test_folder_scan_fails_if_nothing_matches(spark, landing, pattern):
    with pytest.raises(FileNotFoundError, match="no file matches"):
        scan_folder(spark, str(landing), pattern)


@pytest.mark.parametrize(
    ("months", "expected"),
    [
        (MonthRange("2022-01-31", "2022-02"), ["202201-a", "202202"]),
        (MonthRange("2021-12", "2021-12-01"), ["202112-a"]),
        (MonthRange("2021-01", "2022-12", "jc"), ["JC-202201-a"]),
    ],
)
def test_month_range_filters_by_file_name_and_prunes_partitions(
    spark, tmp_path, months, expected
):
    file_names = [
        "202112-a",
        "202201-a",
        "202202",
        "202203-a",
        "JC-202201-a",
        "20220-a",
    ]
    rides_df = table(
        spark,
        "rides",
        [ride("a", "1999-01-01", source_file=name) for name in file_names],
    )
    monthly.write_by_month(rides_df, str(tmp_path / "rides"))
    stored_df = monthly.read_months(spark, str(tmp_path / "rides"), months)
    for filtered_df in (stored_df, rides_df.filter(months.selects_name("source_file"))):
        assert sorted(row.source_file for row in filtered_df.collect()) == expected
    (partition_filters,) = [
        line
        for line in get_physical_plan(stored_df).splitlines()
        if "PartitionFilters" in line
    ]
    assert months.first in partition_filters and months.last in partition_filters


@pytest.mark.parametrize(
    "arguments",
    [("2022-13", "2023-01"), ("2022-02", "2022-01"), ("2022-01", "2022-01", "other")],
)
def test_invalid_month_ranges_are_rejected(arguments):
    with pytest.raises(ValueError):
        MonthRange(*arguments)


def test_invalid_fetches_are_reported(spark):
    # Deliberately corrupt a synthetic JSON document by appending trailing content.
    suffixes = [
        '],"x":[1',
        '],"complete":true} junk',
        ',{"seal":"0"}',
        ',{"seal":null}]}',
    ]
    valid_json = json.dumps({"data": {"stations": town.STATIONS}, "seal": [1]})
    rows = [
        fetch(fetch_id, "2022-01-01", valid_json + suffix)
        for fetch_id, suffix in enumerate(["", *suffixes])
    ]
    fetches_df = table(spark, "station_feeds", rows + awkward.tables()["station_feeds"])
    invalid_df = station_feed.get_invalid_fetches(
        station_feed.parse_fetches(fetches_df, ["name"])
    )
    assert {row.fetch_id for row in invalid_df.collect()} == {
        1,
        2,
        3,
        4,
        *range(9003, 9011),
        9012,
    }


@pytest.mark.parametrize(
    "name", ["station_feeds", "ride_archives", "ride_csvs", "rides"]
)
def test_only_raw_document_tables_are_read_in_small_batches(spark, data_dir, name):
    df = read_table(spark, data_dir, name)
    row_count = len(df.collect())
    columnar_to_row = df._jdf.queryExecution().executedPlan().children().head()
    rows_per_batch = (
        row_count / columnar_to_row.metrics().apply("numInputBatches").value()
    )
    assert (rows_per_batch <= WIDE_ROWS_PER_BATCH) == (name != "rides")


@pytest.mark.parametrize("failures", [0, 12])
def test_get_latest_stations_skips_failed_fetches(spark, failures):
    rows = [
        fetch(1, "2022-01-02", town.STATIONS[:1]),
        fetch(2, "2022-01-02", town.STATIONS[1:2]),
    ]
    rows += [fetch(3, "2022-01-01", town.STATIONS)]
    rows += [fetch(4 + n, "2022-01-03", None) for n in range(failures)]
    latest_df = station_feed.get_latest_stations(table(spark, "station_feeds", rows))
    assert_rows_equal(latest_df.select("short_name"), [("100.20",)])


def test_get_latest_stations_raises_without_valid_fetch(spark):
    with pytest.raises(ValueError, match="readable"):
        station_feed.get_latest_stations(
            table(spark, "station_feeds", [fetch(1, "2022-01-01", [])])
        )


def test_zone_property_name_collision_fails_scan(spark):
    body = make_feature_collection(
        ({"ntacode": "A", "Shape Area": 1, "shape-area": 2}, None, None)
    )
    zones_df = zone_geojson.read_zones(
        table(spark, "zone_files", [{"edition": 1, "body": body}])
    )
    with pytest.raises(PySparkException, match="clean to the same name"):
        zones_df.select("edition").collect()


def test_read_zones_drops_altitudes_and_rejects_truncated_geojson(spark):
    def parse_geometry(body: str):
        zone_files_df = table(spark, "zone_files", [{"edition": 1, "body": body}])
        return zone_geojson.read_zones(zone_files_df).first().geometry

    exterior_ring = [[0, 0, 5], [1, 0.5], [1e-7, 1, -2.5], [0, 0, 5]]
    body = make_feature_collection(({"ntacode": "A"}, "Polygon", [exterior_ring]))
    assert parse_geometry(body) == [[[vertex[:2] for vertex in exterior_ring]]]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        parse_geometry(body[:-10])


def test_latest_download_is_selected_by_modification_time(spark, tmp_path):
    for name, stations, mtime in [
        ("a", town.STATIONS[:1], 2000),
        ("b", town.STATIONS, 1000),
    ]:
        (tmp_path / name).write_text(json.dumps({"data": {"stations": stations}}))
        os.utime(tmp_path / name, (mtime, mtime))
    fetches_df = downloads.read_feed_files(spark, f"{tmp_path}/*")
    assert station_feed.get_latest_stations(fetches_df).count() == 1
