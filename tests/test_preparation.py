"""Tests for column name cleaning, label recoding, batch tagging and station matching."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from spokework.functions.naming import clean_name
from spokework.operators import matching, prepare
from spokework.operators.timeline import Timeline
from tests import town
from tests.builders import at, make_df, ride, station, table
from tests.compare import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize(
    ("raw", "clean"),
    [
        ("STARTED - AT", "started_at"),
        ("Member/Casual", "member_casual"),
        (" a..b__", "_a_b_"),
    ],
)
def test_cleaning_is_idempotent(raw, clean):
    assert clean_name(raw) == clean == clean_name(clean)


def test_clean_column_names_rejects_collisions(spark):
    assert prepare.clean_column_names(spark.range(1).toDF("Start.Lat")).columns == [
        "start_lat"
    ]
    with pytest.raises(ValueError, match="ride_id"):
        prepare.clean_column_names(
            make_df(spark, "`Ride ID` string, ride_id string", [])
        )


def test_only_gender_is_recoded(spark):
    trip = {
        "bikeid": 1,
        "tripduration": 2,
        "starttime": at("2021-11-01 02:00"),
        "gender": 2,
    }
    prepared = prepare.prepare_rides(table(spark, "legacy_rides", [trip]))
    columns = [
        "bikeid",
        "tripduration",
        "start_hour",
        "start_day",
        "start_weekday",
        "gender",
    ]
    assert_rows_equal(prepared.select(*columns), [(1, 2, 2, 1, 0, "female")])


def test_each_batch_gets_one_unique_uuid(spark):
    rides = table(spark, "rides", town.RIDES).repartition(3)
    batch_ids = [
        prepare.tag_batch(rides).select("uuid").distinct().collect() for _ in range(2)
    ]
    assert len(batch_ids[0]) == len(batch_ids[1]) == 1
    assert batch_ids[0] != batch_ids[1]


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    left = make_df(spark, "a int, b int", [(1, 2)])
    right = make_df(spark, "c int, a int", [(3, 4)])
    assert_rows_equal(
        prepare.union_by_name(left, right, left), [(1, 2, None)] * 2 + [(4, None, 3)]
    )


def test_start_and_end_stations_join_independently_without_fan_out(spark):
    stations = [
        station("a", "1.10", 0, 1),
        station("b", "1.10", 0, 2),
        station("c", None, 0, 3),
    ]
    rides = table(spark, "rides", [ride("1.10", None, "1.1"), ride(None, None, "1.10")])
    enriched = matching.enrich_rides(rides, table(spark, "stations", stations))
    assert_rows_equal(
        enriched.select("start_short_name", "stop_short_name"),
        [("1.10", None), (None, "1.10")],
    )


@pytest.mark.parametrize("fetch_count", [0, 1, 300])
def test_as_of_join_with_gaps_from_microseconds_to_decades(spark, fetch_count):
    rng = random.Random(10)

    def random_timestamp():
        offset = rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 15))
        return at("2022-01-01") + timedelta(microseconds=offset)

    fetches = [(random_timestamp(), fetch_id) for fetch_id in range(fetch_count)]
    times = [*(random_timestamp() for _ in range(300)), *(ts for ts, _ in fetches)]
    snapshots = make_df(spark, "fetched_at timestamp_ntz, fetch_id long", fetches)
    joined = Timeline.of(snapshots, "fetched_at", "fetch_id").attach_to(
        make_df(spark, "time timestamp_ntz", [(ts,) for ts in [None, *times]]), "time"
    )
    latest_ids = [
        max((f for f in fetches if f[0] <= ts), default=(None, None))[1] for ts in times
    ]
    assert_rows_equal(joined, [(None, None), *zip(times, latest_ids)])


def test_state_table_size_scales_with_changes_not_snapshots(spark):
    time_expr = "TIMESTAMP_NTZ '2022-01-01' + id * INTERVAL 1 MINUTE AS time"
    snapshots = spark.range(20_000).selectExpr("id", time_expr)
    entries = snapshots.selectExpr(
        "id", "explode(sequence(1, 20)) AS key", "id >= 7000 AS moved"
    )
    timeline = Timeline.of(snapshots, "time", "id")
    states = timeline.states(
        entries.filter("id != 9000 OR key > 1"), "key", F.max("moved")
    )
    assert states.row_count == 20 * 11 + 1

    events = spark.range(-1, 20_001).selectExpr(time_expr, "1 AS key")
    joined = timeline.attach_state(events, "time", states, "key")
    assert ") Exchange" not in get_physical_plan(joined)
    assert_rows_equal(
        joined.groupBy("state").count(), [(None, 2), (False, 7000), (True, 13_000)]
    )
