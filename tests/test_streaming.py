"""Tests for streaming tables with late data, interruptions and restarts."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokework.operators.spatial import locate_stations
from spokework.schemas import TABLE_SCHEMAS
from spokework.sources.trip_folder import stream_folder
from spokework.streaming import demand
from spokework.streaming.ingest import DistinctRides, LandedTrips
from spokework.streaming.registry import StationRegistry
from spokework.streaming.replay import MIN_BATCHES, replay_table
from tests import town
from tests.builders import make_arrow_table, at, fetch, ride, station, table
from tests.compare import assert_rows_equal
from tests.stops import stopped_at_commit


class Inbox:
    """A Parquet streaming source that emits each list of rows as one micro-batch."""

    def __init__(self, spark, parent_dir: Path, name: str = "rides"):
        self._name = name
        self._folder = parent_dir / f"{name}.parquet"
        self._folder.mkdir()
        reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxFilesPerTrigger", 1
        )
        self.stream = reader.parquet(str(self._folder))

    def deliver(self, *batches: list[dict]) -> Inbox:
        for rows in batches:
            file_index = len(list(self._folder.iterdir()))
            path = self._folder / f"{file_index}.parquet"
            pq.write_table(make_arrow_table(self._name, rows), path)
            os.utime(path, (1000 + file_index, 1000 + file_index))
        return self


@pytest.fixture
def stations(spark):
    return table(spark, "stations", town.STATIONS)


@pytest.fixture
def town_rides(spark, tmp_path):
    return Inbox(spark, tmp_path).deliver(town.RIDES[1::2], town.RIDES[::2]).stream


@pytest.mark.parametrize("after", [False, True])
def test_profile_recovers_after_restart(spark, tmp_path, stations, town_rides, after):
    with stopped_at_commit(2, after):
        demand.LiveProfile(spark, tmp_path, stations).catch_up(town_rides)
    assert_rows_equal(
        demand.LiveProfile(spark, tmp_path, stations).catch_up(town_rides), town.PROFILE
    )


@pytest.mark.parametrize("after", [False, True])
def test_hourly_counts_recover_from_checkpointed_state(
    spark, tmp_path, stations, town_rides, after
):
    with stopped_at_commit(2, after):
        demand.HourlyCounts(spark, tmp_path, stations, state_partitions=3).catch_up(
            town_rides
        )
    counts_df = demand.HourlyCounts(spark, tmp_path, stations).catch_up(town_rides)
    expected_counts = Counter(
        (row["start_station_id"], row["started_at"].replace(minute=0, second=0))
        for row in town.RIDES
        if row["start_station_id"] not in (None, "999.99")
    )
    assert_rows_equal(
        counts_df, [(*key, ride_count) for key, ride_count in expected_counts.items()]
    )
    assert (
        len({log.parent for log in tmp_path.glob("checkpoint/state/0/*/*.changelog")})
        == 3
    )


def test_ranking_recovers_after_restart_without_stale_ranks(
    spark, tmp_path, stations, town_rides
):
    station_zones_df = locate_stations(stations, table(spark, "zones", town.ZONES))
    with stopped_at_commit(2, after=True):
        demand.LiveRanking(spark, tmp_path, station_zones_df).catch_up(town_rides)
    restarted_job = demand.LiveRanking(spark, tmp_path, station_zones_df)
    assert_rows_equal(restarted_job.catch_up(town_rides), town.RANKING)


def test_late_ride_merges_two_sessions(spark, tmp_path, stations):
    def make_departures(*times: str) -> list[dict]:
        return [ride("100.10", f"2022-01-03 {time}") for time in times]

    source = Inbox(spark, tmp_path).deliver(
        make_departures("08:00", "08:00", "08:30", "08:45")
    )
    assert (
        demand.BusySessions(spark, tmp_path, stations).catch_up(source.stream).count()
        == 2
    )
    source.deliver(make_departures("08:15", "09:00:00.000001"))
    assert_rows_equal(
        demand.BusySessions(spark, tmp_path, stations).catch_up(source.stream),
        [("100.10", at("2022-01-03 08:00"), at("2022-01-03 08:45"), 5)],
    )


def test_zone_demand_resumes_with_a_rebuilt_index(spark, tmp_path):
    departure = ride(None, "2022-03-13 02:45", start_lng=3.0, start_lat=3.0)
    source = Inbox(spark, tmp_path)
    zones_df = table(spark, "zones", town.ZONES)
    for _ in range(2):
        counts_df = demand.ZoneDemand(spark, tmp_path, zones_df).catch_up(
            source.deliver([departure]).stream
        )
    assert_rows_equal(
        counts_df,
        [("ZA", at(f"2022-03-13 02:{minute:02}"), 2) for minute in (0, 15, 30, 45)],
    )


def test_rides_are_deduplicated_across_batch_replay(spark, tmp_path):
    original = ride("a", "2022-01-03 08:00", start_lat=0.0)
    duplicate = {**original, "start_lat": -0.0, "source_file": "202203-a.csv"}
    variants = [
        {**original, "started_at": at("2022-01-03 08:00:00.000001")},
        {**original, "start_station_id": None, "end_station_id": "a"},
        {**original, "end_station_id": ""},
    ]
    source = Inbox(spark, tmp_path).deliver([original, original])
    DistinctRides(spark, tmp_path).catch_up(source.stream)
    # Delete the commit log so Spark treats the first batch as incomplete and replays it.
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    result_df = DistinctRides(spark, tmp_path).catch_up(
        source.deliver([duplicate, *variants]).stream
    )
    assert_rows_equal(
        result_df, table(spark, "rides", [original, *variants]).drop("source_file")
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_older_fetch_does_not_overwrite_newer_station_attributes(spark, tmp_path):
    newer_fetch = fetch(1, "2022-02-01", [station("a", None, 4, 2)])
    older_fetch = fetch(
        2, "2022-01-01", [station("a", "old", 3, 3), station("b", "gone", 20, 20)]
    )
    source = Inbox(spark, tmp_path, "station_feeds")
    source.deliver([newer_fetch], [older_fetch, fetch(3, "2022-03-01", "{")])
    zones_df = table(spark, "zones", town.ZONES)
    with stopped_at_commit(2):
        StationRegistry(spark, tmp_path, zones_df).catch_up(source.stream)
    assert_rows_equal(
        StationRegistry(spark, tmp_path, zones_df).catch_up(source.stream),
        [
            (
                "a",
                None,
                "a",
                4.0,
                2.0,
                "ZA,ZB",
                at("2022-01-01"),
                at("2022-02-01"),
                True,
            ),
            (
                "b",
                "gone",
                "b",
                20.0,
                20.0,
                None,
                at("2022-01-01"),
                at("2022-01-01"),
                False,
            ),
        ],
    )


@pytest.mark.parametrize("after", [False, True])
def test_each_landed_file_is_loaded_exactly_once(spark, tmp_path, after):
    csv_dir = tmp_path / "landing" / "csv"
    (csv_dir / "state=old").mkdir(parents=True)
    expected_files = ["202201-a.csv", "JC-202202-a 10:30.csv"]
    for name in [*expected_files, "202201-a.csv.tmp", "state=old/202201-a.csv"]:
        (csv_dir / name).write_text("started_at\n2022-01-03 08:00:00\nsoon\n")
    file_stream = stream_folder(spark, str(csv_dir.parent), files_per_batch=1)
    with stopped_at_commit(2, after):
        LandedTrips(spark, tmp_path).catch_up(file_stream)
    LandedTrips(spark, tmp_path).catch_up(file_stream)

    # A file moved into the directory keeps its modification time, which may be arbitrarily old.
    expected_files.append("202112-late.csv")
    (csv_dir / expected_files[-1]).write_text((csv_dir / expected_files[0]).read_text())
    os.utime(csv_dir / expected_files[-1], (1000, 1000))
    job = LandedTrips(spark, tmp_path)
    started_at = at("2022-01-03 08:00")
    assert_rows_equal(
        job.catch_up(file_stream),
        [(f"csv/{name}", 1, 1, started_at, started_at) for name in expected_files],
    )
    assert_rows_equal(
        job.tables().accepted.select("feed", "file_month"),
        [("main", "202201"), ("jc", "202202"), ("main", "202112")],
    )


def test_stream_waits_for_missing_landing_directory(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    file_stream = stream_folder(spark, str(landing_dir))
    assert_rows_equal(LandedTrips(spark, tmp_path).catch_up(file_stream), [])
    (landing_dir / "csv").mkdir(parents=True)
    (landing_dir / "csv" / "202201-a.csv").write_text("ride_id\nonly\n")
    for stream in (file_stream, stream_folder(spark, str(landing_dir))):
        summary_df = LandedTrips(spark, tmp_path).catch_up(stream)
        assert_rows_equal(summary_df, [("csv/202201-a.csv", 1, 0, None, None)])


@pytest.mark.parametrize("file_count", [1, 4])
def test_replay_emits_all_rows_in_multiple_batches(spark, tmp_path, file_count):
    Inbox(spark, tmp_path).deliver(
        *[town.RIDES[n::file_count] for n in range(file_count)]
    )
    batch_sizes = []
    writer = replay_table(spark, str(tmp_path), "rides", "ride_id").writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/c"
    ).awaitTermination()
    assert len(batch_sizes) >= MIN_BATCHES and sum(batch_sizes) == len(town.RIDES)
