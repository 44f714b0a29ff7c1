"""Tests that samples are uniform and reproducible, and estimates stay within their error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from spokework.operators import fleet, routes, sampling
from spokework.queries import estimates, terms
from tests import plain
from tests.builders import station, table
from tests.compare import assert_rows_equal, collect_sorted_rows, fetch_sql_rows

SAMPLE_SIZE = 4000


def _assert_proportional(
    sample_counts: Counter, population_counts: Counter, fraction: float
) -> None:
    assert set(sample_counts) <= set(population_counts)
    for key, count in population_counts.items():
        assert (
            abs(sample_counts[key] - count * fraction)
            <= 6 * math.sqrt(count * fraction) + 6
        )


def test_samples_exact_size_without_replacement(spark, awkward_dir):
    sample = (
        estimates.sample_rides(spark, awkward_dir, size=SAMPLE_SIZE)
        .toArrow()
        .to_pylist()
    )
    rides = plain.read_rows(awkward_dir, "rides")
    assert len(sample) == SAMPLE_SIZE
    assert not Counter(map(repr, sample)) - Counter(map(repr, rides))
    for column in ("start_station_id", "source_file"):
        sample_counts, population_counts = (
            Counter(row[column] for row in rows) for rows in (sample, rides)
        )
        _assert_proportional(sample_counts, population_counts, SAMPLE_SIZE / len(rides))


def test_sample_depends_on_seed_not_partitioning(spark):
    df = spark.range(3000).selectExpr("id % 1000 AS value")
    sampled_rows = collect_sorted_rows(sampling.draw(df, 100, seed=1).rows)
    assert sampled_rows == collect_sorted_rows(
        sampling.draw(df.repartition(5), 100, seed=1).rows
    )
    assert sampled_rows != collect_sorted_rows(sampling.draw(df, 100, seed=2).rows)


def test_duplicates_and_nulls_are_sampled_proportionally(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, 1, NULL) a", "if(id % 3 = 0, NULL, 1) b"
    )
    sample_counts = Counter(collect_sorted_rows(sampling.draw(df, 900).rows))
    assert sample_counts.total() == 900
    _assert_proportional(
        sample_counts, Counter({(1, None): 300_000, (None, 1): 600_000}), 0.001
    )


def test_sampling_keys_of_mid_sized_groups_are_spread_across_partitions(spark):
    df = spark.range(650 * 3000).selectExpr("id % 650 AS _high", "0L AS _low")
    keys_df = sampling._assign_sampling_keys(
        df.groupBy("_high", "_low").agg(F.count("*").alias("copies")), 0
    )
    partition_sizes = [
        row["count"] for row in keys_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 650 * 3000
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_sampling_threshold_increases_when_too_few_candidates_pass(spark, monkeypatch):
    expected = collect_sorted_rows(sampling.draw(spark.range(3000), 100).rows)
    monkeypatch.setattr(sampling, "_tickets_to_expect", lambda size: size / 3)
    assert collect_sorted_rows(sampling.draw(spark.range(3000), 100).rows) == expected


def test_small_input_is_returned_in_full(spark):
    sample = sampling.draw(spark.range(5), 5)
    assert (sample.rows.count(), sample.scale) == (5, 1.0)
    with pytest.raises(ValueError):
        sampling.draw(spark.range(5), -1)


def test_sampled_profile_scales_to_exact_profile(spark, awkward_dir):
    fraction = SAMPLE_SIZE / len(plain.read_rows(awkward_dir, "rides"))
    expected = fetch_sql_rows(f"WITH {terms.PROFILE_CTE} FROM profile", awkward_dir)
    rows = estimates.sampled_hourly_profile(
        spark, awkward_dir, size=SAMPLE_SIZE
    ).collect()
    sample_counts, population_counts = (
        Counter({row[:2]: row[2] for row in profile}) for profile in (rows, expected)
    )
    _assert_proportional(sample_counts, population_counts, fraction)
    assert all(
        row.estimated_counts == pytest.approx(row.sampled_counts / fraction)
        for row in rows
    )


def test_sampled_ranking_ranks_only_sampled_stations(spark, awkward_dir):
    ride_counts = Counter(
        fetch_sql_rows(
            f"WITH {terms.STATION_ZONES_CTE} SELECT ntacode, start_station_id"
            " FROM rides LEFT JOIN members ON start_station_id = short_name",
            awkward_dir,
        )
    )
    rows = estimates.sampled_ranking_job(spark, awkward_dir, size=SAMPLE_SIZE).collect()
    matched_counts = Counter(
        {pair: rides for pair, rides in ride_counts.items() if pair[0] is not None}
    )
    _assert_proportional(
        Counter({row[:2]: row[2] for row in rows}),
        matched_counts,
        SAMPLE_SIZE / ride_counts.total(),
    )
    for row in rows:
        counts_in_zone = [
            other.sampled_rides for other in rows if other.ntacode == row.ntacode
        ]
        assert row.stations_count == len(counts_in_zone)
        assert row.station_rank == len(
            {rides for rides in counts_in_zone if rides >= row.sampled_rides}
        )


def test_distinct_bikes_at_every_grain(spark, awkward_dir):
    expected = fetch_sql_rows(
        """SELECT start_station_id, date_trunc('month', starttime)::DATE AS ride_month, count(*),
                  count(DISTINCT bikeid)
           FROM legacy_rides WHERE start_station_id IS NOT NULL AND starttime IS NOT NULL
           GROUP BY CUBE (start_station_id, ride_month)""",
        awkward_dir,
    )
    rows = estimates.approx_distinct_bikes(spark, awkward_dir).collect()
    actual = {row[:3]: row[3] for row in rows}
    assert actual == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in expected
    }


def test_sketches_of_a_large_fleet_merge_without_double_counting(spark):
    trips_df = spark.range(600_000).selectExpr(
        "id % 200000 AS bikeid",
        "string(id % 3) AS start_station_id",
        "TIMESTAMP_NTZ '2021-09-01' AS starttime",
    )
    for row in fleet.estimate_distinct_bikes(fleet.bike_sketches(trips_df)).collect():
        assert row.approx_bikes == pytest.approx(200_000, rel=0.05)


def _assert_within_rank_error(row, durations: list[float]) -> None:
    assert row.rides == len(durations)
    for probability, estimate in zip((0.5, 0.9, 0.99), row[2:]):
        assert bisect_left(durations, estimate) <= (probability + 0.005) * row.rides
        assert bisect_right(durations, estimate) >= (probability - 0.005) * row.rides


def test_duration_quantiles_per_station(spark, awkward_dir):
    durations_by_station = dict(
        fetch_sql_rows(
            """SELECT start_station_id,
                      list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) / 1e6))
               FROM rides SEMI JOIN stations ON start_station_id = short_name
               WHERE ended_at > started_at GROUP BY ALL""",
            awkward_dir,
        )
    )
    rows = estimates.approx_duration_quantiles(spark, awkward_dir).collect()
    assert_rows_equal(
        [row[:1] for row in rows], [(name,) for name in durations_by_station]
    )
    for row in rows:
        _assert_within_rank_error(row, durations_by_station[row.short_name])


def test_duration_quantiles_merge_across_partitions(spark):
    rides_df = spark.range(1, 200_001, numPartitions=50).selectExpr(
        "'hub' AS start_station_id",
        "TIMESTAMP_NTZ '2022-01-01' AS started_at",
        "TIMESTAMP_NTZ '2022-01-01' + INTERVAL 1 SECOND * id AS ended_at",
    )
    stations_df = table(spark, "stations", [station("a", "hub", 1, 1)])
    _assert_within_rank_error(
        routes.estimate_duration_quantiles(rides_df, stations_df).first(),
        range(1, 200_001),
    )
