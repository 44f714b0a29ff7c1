"""Tests that stateful jobs recover from failures and are idempotent and order-independent."""

from __future__ import annotations

import logging
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit, raise_error

from spokework.operators import history
from spokework.plans import resumable
from spokework.plans.ingest import RideWarehouse
from spokework.plans.merges import CurrentRides, MonthlyProfile, StationHistory
from spokework.queries import loading
from spokework.sources.monthly import split_by_month
from tests import plain, town
from tests.builders import at, make_delivery, fetch, ride, station, table, make_zip
from tests.compare import assert_rows_equal
from tests.stops import stopped_at_commit


def test_incremental_ingest_loads_first_intact_delivery_exactly_once(
    spark, awkward_dir
):
    expected = [
        (
            name,
            first.delivery_id,
            1 if first.landed_at < at("2022-03-01") else 2,
            "jc" if name.startswith("JC-") else "main",
            name.removeprefix("JC-")[:6],
            len(first.rides),
        )
        for name, (first, *_) in plain.group_intact_deliveries(awkward_dir).items()
    ]
    assert_rows_equal(loading.incremental_ingest(spark, awkward_dir), expected)


def test_republished_archives_report_added_and_removed_rows(spark, awkward_dir):
    expected = []
    for name, deliveries in plain.group_intact_deliveries(awkward_dir).items():
        first = Counter(deliveries[0].rides)
        latest = Counter(deliveries[-1].rides)
        changes = ((latest - first).total(), (first - latest).total())
        expected.append((name, deliveries[-1].delivery_id, latest.total(), *changes))
    assert_rows_equal(loading.republished_archive_replace(spark, awkward_dir), expected)


def test_archive_replacement_is_atomic_and_idempotent(spark, tmp_path):
    rows = [
        make_delivery(
            1,
            "202201-a.zip",
            "2022-02-01",
            make_zip({"a.csv": "ride_id\nold\ntoo,wide"}),
        ),
        make_delivery(
            2, "202201-b.zip", "2022-02-01", make_zip({"b.csv": "ride_id\nkept"})
        ),
        make_delivery(
            3, "202201-a.zip", "2022-02-02", make_zip({"a.csv": "ride_id\nnew"})
        ),
        make_delivery(4, "202201-b.zip", "2022-02-02", b"no archive"),
    ]
    deliveries = table(spark, "ride_archives", rows)
    warehouse = RideWarehouse(spark, tmp_path)
    warehouse.load(deliveries)
    with stopped_at_commit():
        warehouse.replace_republished(deliveries)
    assert_rows_equal(warehouse.rides().select("ride_id"), [("old",), ("kept",)])
    assert_rows_equal(
        warehouse.bad_records().select("line_number", "raw_line"), [(3, "too,wide")]
    )

    warehouse.replace_republished(deliveries)
    paths_before = set(tmp_path.rglob("*"))
    warehouse.replace_republished(deliveries)
    warehouse.load(deliveries)
    assert set(tmp_path.rglob("*")) == paths_before
    assert_rows_equal(warehouse.rides().select("ride_id"), [("new",), ("kept",)])
    assert_rows_equal(warehouse.bad_records(), [])
    assert_rows_equal(
        warehouse.damaged_deliveries().select("delivery_id", "damage"), [(4, "corrupt")]
    )


def test_damaged_delivery_is_logged_and_does_not_block_redelivery(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "spokework")
    valid_zip = make_zip({"a.csv": "ride_id\nonly"})
    rows = [make_delivery(1, "202201-a.zip", "2022-02-01", valid_zip, size=1)]
    warehouse = RideWarehouse(spark, tmp_path)
    warehouse.load(table(spark, "ride_archives", rows))
    assert "1 of 1 deliveries were set aside" in caplog.text
    assert_rows_equal(warehouse.inventory(), [])

    rows.append(make_delivery(2, "202201-a.zip", "2022-02-02", valid_zip))
    warehouse.load(table(spark, "ride_archives", rows))
    assert_rows_equal(
        warehouse.inventory().select("delivery_id", "load_run", "rides"), [(2, 2, 1)]
    )


def test_ranking_resumes_without_inputs_after_failed_write(
    spark, tmp_path, monkeypatch
):
    rows = {"rides": town.RIDES, "stations": town.STATIONS, "zones": town.ZONES}
    inputs = {name: table(spark, name, rows[name]) for name in rows}
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="on purpose"
    ):
        error_col = raise_error(lit("stopped on purpose")).cast("string")
        patch.setattr(
            resumable,
            "match_stations",
            lambda rides, _: rides.withColumn("x", error_col),
        )
        resumable.StagedRanking(spark, tmp_path, inputs).stage("ranking")

    resumed = resumable.StagedRanking(spark, tmp_path)
    assert_rows_equal(resumed.stage("ranking"), town.RANKING)
    assert dict(resumed.stage("prepared_rides").dtypes)["start_time"] == "timestamp_ntz"
    assert len(list((tmp_path / "prepared_rides").iterdir())) == 1


@pytest.mark.parametrize("after", [False, True])
def test_retry_merges_each_month_exactly_once(spark, tmp_path, after):
    months = split_by_month(table(spark, "rides", town.RIDES))
    stations = table(spark, "stations", town.STATIONS)
    profile = MonthlyProfile(spark, tmp_path)

    def merge_all_months():
        for month, rides in months.items():
            profile.merge(month, rides, stations)

    with stopped_at_commit(2, after):
        merge_all_months()
    merge_all_months()
    assert profile.merged_months() == ["202201", "202202"]
    assert_rows_equal(profile.read().drop("last_file_month"), town.PROFILE)


def test_each_month_is_read_from_its_own_partition(spark):
    months = split_by_month(table(spark, "rides", town.RIDES))
    for month, rides in months.items():
        assert all(
            f"file_month={month}/" in row[0]
            for row in rides.select(input_file_name()).collect()
        )
    assert split_by_month(table(spark, "rides", [])) == {}
    with pytest.raises(ValueError, match="file month"):
        split_by_month(
            table(spark, "rides", [ride("a", None, source_file="trips.csv")])
        )


@pytest.mark.parametrize(
    "order", [["202201", "202202", "202203"], ["202203", "202201", "202202"]]
)
def test_upsert_keeps_latest_record_regardless_of_load_order(spark, tmp_path, order):
    rows = [
        ride("first", "2022-01-05", ride_id="a"),
        ride("first", "2022-01-05", ride_id="a"),
        ride("second", "2022-01-09", ride_id="a", source_file="202202-a.csv"),
        ride(None, "2022-01-02", ride_id="a", source_file="JC-202203-a.csv"),
        ride("ends earlier", "2022-01-01", ride_id="a", source_file="202203-a.csv"),
        ride("only", None, ride_id="b"),
    ]
    months = split_by_month(table(spark, "rides", rows))
    target = CurrentRides(spark, tmp_path)
    target.upsert(order[0], months[order[0]])
    rows_before = target.read().collect()
    with stopped_at_commit():
        target.upsert(order[1], months[order[1]])
    assert_rows_equal(target.read(), rows_before)
    for month in order:
        target.upsert(month, months[month])
    result = target.read().select("ride_id", "start_station_id", "times_seen")
    assert_rows_equal(result, [("a", None, 5), ("b", "only", 1)])


@pytest.mark.parametrize("batch_ends", [[7], [2, 4, 7]])
def test_station_history_is_independent_of_batching(
    spark, tmp_path, monkeypatch, batch_ends
):
    monkeypatch.setattr(history, "_FETCHES_PER_STRETCH", 2)
    base = station("a", None, 1, 1)
    moved = station("a", None, 2, 1)
    other = station("b", "B", 3, 3)
    snapshots = [[base], [base], None, [base], [other], [base], [moved]]
    rows = [
        fetch(day, f"2022-01-0{day}", snapshot)
        for day, snapshot in enumerate(snapshots, 1)
    ]
    station_history = StationHistory(spark, tmp_path)
    for end in batch_ends:
        station_history.merge(table(spark, "station_feeds", rows[:end]))
    versions = station_history.read().select(
        "station_id",
        "version",
        "lon",
        F.day("valid_from"),
        F.day("valid_to"),
        "fetches",
    )
    assert_rows_equal(
        versions,
        [
            ("a", 1, 1.0, 1, 5, 3),
            ("a", 2, 1.0, 6, 7, 1),
            ("a", 3, 2.0, 7, None, 1),
            ("b", 1, 3.0, 5, 6, 1),
        ],
    )
    with pytest.raises(ValueError, match="older than the stored history"):
        station_history.merge(
            table(spark, "station_feeds", [fetch(8, "2022-01-02", [base])])
        )
