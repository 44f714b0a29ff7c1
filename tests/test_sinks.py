"""Tests for output sinks, verified with readers independent of the writers."""

from __future__ import annotations

import json
import logging
import subprocess
import sys
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import asc, col

from spokework.functions.msgpack import to_msgpack
from spokework.operators.spatial import locate_stations
from spokework.plans import publish, report
from spokework.plans.publish import Publication
from spokework.queries import geography
from spokework.sinks import database, json_report
from spokework.sinks.database import Database, read_summary, replace_summary
from spokework.sources.msgpack import from_msgpack
from spokework.sources.zone_geojson import get_latest_zones
from spokework.storage import files
from tests import awkward, plain, town
from tests.builders import make_df, table
from tests.compare import assert_rows_equal, get_physical_plan

PROFILE_SCHEMA = "short_name string, start_hour int, counts long"
RANKING_SCHEMA = "ntacode string, short_name string, rides long, station_rank int, stations_count long"


def _build_profile_document(rows) -> dict:
    document = {}
    for name, hour, counts in sorted(rows):
        record = {"short_name": name, "start_hour": hour, "counts": counts}
        document.setdefault(name, []).append(record)
    return document


def _build_ranking_document(rows) -> list:
    return [
        {
            "short_name": name,
            "ntacode": zone,
            "station_rank": rank,
            "stations_count": station_count,
        }
        for zone, name, _, rank, station_count in rows
    ]


def _read_json_lines(directory: Path) -> list:
    part_files = sorted(directory.glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


@pytest.fixture(scope="module")
def exported(spark):
    unsorted_ranking_df = make_df(spark, RANKING_SCHEMA, town.RANKING[::-1])
    stations_df = table(spark, "stations", town.STATIONS)
    zones_df = table(spark, "zones", town.ZONES)
    station_zones_df = locate_stations(stations_df, zones_df)
    return report.SummaryOutput(
        make_df(spark, PROFILE_SCHEMA, town.PROFILE),
        unsorted_ranking_df,
        station_zones_df,
    )


def test_export_writes_single_documents(spark, exported, tmp_path):
    publication = Publication(spark, str(tmp_path), single_documents=True)
    (tmp_path / publish.PROFILE_JSON).write_text("earlier output " * 1000)
    report.export(exported, publication)
    outputs = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    profile = _build_profile_document(town.PROFILE)
    ranking = _build_ranking_document(town.RANKING)

    assert json.loads(outputs[publish.PROFILE_JSON]) == profile
    assert json.loads(outputs[publish.RANKING_JSON]) == ranking
    assert outputs[publish.PROFILE_MSGPACK] == plain.pack(profile)
    assert outputs[publish.RANKING_MSGPACK] == plain.pack(ranking)
    collection = json.loads(outputs[publish.STATION_MAP])
    null_zone_fields = dict.fromkeys(
        ["boroname", "ntaname", "ntacode", "station_rank", "stations_count"]
    )
    assert collection["type"] == "FeatureCollection"
    assert {
        "type": "Feature",
        "properties": dict(
            null_zone_fields, station_id="in-hole", short_name="300.10", name="in-hole"
        ),
        "geometry": {"type": "Point", "coordinates": [1.5, 1.5]},
    } in collection["features"]
    assert_rows_equal(
        publication.account().drop("output_name"),
        [(33, 11), (33, 11), (6, 9), (6, 9), (8, 9)],
    )


def test_part_files_preserve_sort_order_and_overwrite_previous_output(
    spark, exported, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    publication = Publication(spark, str(tmp_path / "new folder"))
    publication.write_ranking_json(
        make_df(spark, RANKING_SCHEMA, [("old", "old", 1, 1, 1)])
    )
    publication.write_ranking_json(exported.ranking)
    assert _read_json_lines(
        Path(publication.path(publish.RANKING_JSON))
    ) == _build_ranking_document(town.RANKING)


def test_empty_reports_are_valid_documents(spark, tmp_path):
    publication = Publication(spark, str(tmp_path), single_documents=True)
    publication.write_profile_json(make_df(spark, PROFILE_SCHEMA, []))
    publication.write_ranking_msgpack(make_df(spark, RANKING_SCHEMA, []))
    assert (tmp_path / publish.PROFILE_JSON).read_text() == "{}"
    assert (tmp_path / publish.RANKING_MSGPACK).read_bytes() == plain.pack([])


def test_single_documents_and_part_files_overwrite_each_other(spark, tmp_path):
    output_path = tmp_path / "ids.json"
    for row_count, single in enumerate([False, True, True, False, False], 1):
        json_report.write_records(
            spark.range(row_count), [asc("id")], str(output_path), single
        )
        records = (
            json.loads(output_path.read_text())
            if single
            else _read_json_lines(output_path)
        )
        assert records == [{"id": n} for n in range(row_count)]
    assert {path.name for path in tmp_path.iterdir()} == {
        output_path.name,
        files.REPLACED,
    }


def test_existing_directory_at_output_path_is_backed_up(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "notes.txt").write_text("precious")
    json_report.write_records(spark.range(1), [asc("id")], str(tmp_path / "out"), True)
    assert [path.read_text() for path in tmp_path.rglob("notes.txt")] == ["precious"]


@pytest.mark.parametrize("single", [False, True])
def test_failed_write_preserves_previous_output(spark, tmp_path, monkeypatch, single):
    def snapshot_files():
        return {
            path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
        }

    def fail_after_first_chunk(
        session, path, chunks, original_write=files.write_stream
    ):
        original_write(session, path, [next(chunks)])
        raise InterruptedError("stopped on purpose")

    output_path = str(tmp_path / "ids.json")
    df = spark.range(5)
    json_report.write_records(spark.range(3), [asc("id")], output_path, single)
    before = snapshot_files()
    monkeypatch.setattr(files, "write_stream", fail_after_first_chunk)
    if not single:
        df = df.coalesce(1).filter("assert_true(id < 4, 'stopped on purpose') IS NULL")
    with pytest.raises(Exception, match="on purpose"):
        json_report.write_records(df, [asc("id")], output_path, single)
    assert snapshot_files() == before


def test_zones_round_trip_through_geojson(spark, tmp_path):
    zones_df = table(spark, "zones", [*awkward.ZONES, {"ntacode": "nowhere"}])
    Publication(spark, str(tmp_path), single_documents=True).write_zones(zones_df)
    zone_file = {"edition": 1, "body": (tmp_path / publish.ZONES_MAP).read_text()}
    assert_rows_equal(
        get_latest_zones(table(spark, "zone_files", [zone_file])), zones_df
    )


def test_station_zones_are_written_when_save_to_is_set(spark, data_dir, tmp_path):
    station_zones_df = geography.spatial_join_zones(
        spark, data_dir, save_to=str(tmp_path)
    )
    assert (
        len(_read_json_lines(tmp_path / publish.STATION_ZONES_MAP))
        == station_zones_df.count()
    )


def test_msgpack_uses_shortest_encoding_at_size_boundaries(spark):
    int_encodings = {
        None: "c0",
        127: "7f",
        128: "cc80",
        256: "cd0100",
        65_535: "cdffff",
        65_536: "ce00010000",
        2**32: "cf0000000100000000",
        2**63 - 1: "cf7fffffffffffffff",
    }
    string_headers = {
        "": "a0",
        "a" * 31: "bf",
        "é" * 16: "d920",
        "a" * 256: "da0100",
        "a" * 65_536: "db00010000",
    }
    df = make_df(
        spark,
        "v struct<n: array<long>, t: array<string>, b: boolean>",
        [({"n": list(int_encodings), "t": list(string_headers), "b": True},)],
    )
    data_type = df.schema["v"].dataType
    encoded_df = df.select(to_msgpack(col("v"), data_type).alias("payload"))
    strings_hex = "".join(
        header + text.encode().hex() for text, header in string_headers.items()
    )
    assert (
        encoded_df.first()[0].hex()
        == f"83a16e98{''.join(int_encodings.values())}a17495{strings_hex}a162c3"
    )
    assert_rows_equal(encoded_df.select(from_msgpack("payload", data_type)), df)


def test_serving_table_is_replaced_and_filtered_by_exact_name(spark, caplog):
    caplog.set_level(logging.DEBUG, "spokework")
    db = Database.in_process(spark)
    replace_summary(make_df(spark, PROFILE_SCHEMA, [("old", 1, 1)]), db)
    rows = [("o'x ", 0, 3), ("o'x", 9, 2), ("o'x", 8, 2**40)]
    replace_summary(make_df(spark, PROFILE_SCHEMA, rows), db)
    filtered_df = read_summary(spark, db, "o'x")
    assert_rows_equal(filtered_df, [(0, "o'x", 8, 2**40), (1, "o'x", 9, 2)])
    assert "EqualTo(short_name,o'x)" in get_physical_plan(filtered_df)
    assert read_summary(spark, db).count() == 3
    assert "jdbc:" not in caplog.text + repr(db) + get_physical_plan(filtered_df)


def test_failed_replacement_leaves_serving_table_unchanged(spark, monkeypatch):
    db = Database.in_process(spark)
    replace_summary(make_df(spark, PROFILE_SCHEMA, [("old", 1, 1)]), db)
    monkeypatch.setitem(database._COLUMN_TYPES, "counts", "SMALLINT")
    with pytest.raises(Py4JJavaError):
        replace_summary(make_df(spark, PROFILE_SCHEMA, [("new", 1, 2**20)]), db)
    assert_rows_equal(read_summary(spark, db), [(0, "old", 1, 1)])


def test_lookup_column_is_indexed(spark):
    db = Database.in_process(spark)
    replace_summary(make_df(spark, PROFILE_SCHEMA, [("long " * 1000, 1, 1)]), db)
    metadata = spark._jvm.java.sql.DriverManager.getConnection(db.url).getMetaData()
    indexes = metadata.getIndexInfo(
        None, None, database.TABLE_NAME.upper(), False, True
    )
    assert "short_name" in [
        indexes.getString("COLUMN_NAME") for _ in iter(indexes.next, False)
    ]


LOGGED_JOB = """
import sys
from spokework.session import build_session
from spokework.sinks import database

settings = {"enabled": "true", "compress": "false", "dir": sys.argv[1]}
logged = {f"spark.eventLog.{name}": value for name, value in settings.items()}
spark = build_session("local[1]", {**logged, database.URL_SETTING: sys.argv[2]})
spark.conf.set(database.URL_SETTING, sys.argv[2] + ";create=true")
target = database.Database.configured(spark)
database.replace_summary(spark.sql("SELECT 'a' short_name, 1 start_hour, 1L counts"), target)
assert database.read_summary(spark, target, "a").count() == 1
spark.stop()
"""


def test_connection_string_does_not_leak_to_event_log_or_console(tmp_path):
    # The password is a dummy test value.
    command = [
        sys.executable,
        "-c",
        LOGGED_JOB,
        tmp_path,
        "jdbc:derby:memory:db;pw=made-up-word",
    ]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, check=True
    )
    event_log = b"".join(path.read_bytes() for path in tmp_path.rglob("events_*"))
    assert database.URL_SETTING.encode() in event_log
    assert b"made-up-word" not in event_log + result.stdout + result.stderr
