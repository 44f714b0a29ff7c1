"""Planning queries: bike rebalancing, dock turnover, station openings and zone coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import coverage, rebalancing, service
from spokework.queries import terms
from spokework.sources.station_feed import get_valid_fetches, materialize_parsed_fetches
from spokework.sources.tables import ensure_min_partitions, read_tables


def _load_rides_and_fetches(
    spark: SparkSession, data_dir: str, *fields: str
) -> list[DataFrame]:
    rides, fetches = read_tables(spark, data_dir, "rides", "station_feeds")
    return [
        rides,
        materialize_parsed_fetches(
            get_valid_fetches(ensure_min_partitions(fetches), fields)
        ),
    ]


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan minimum-distance nightly bike moves from surplus stations to deficit stations."""
    return rebalancing.plan_nightly_moves(
        *read_tables(spark, data_dir, "rides", "stations")
    )


def zone_walk_coverage(
    spark: SparkSession, data_dir: str, walk_m: float = 500.0
) -> DataFrame:
    """Compute each zone's area and the fraction within `walk_m` metres of a station."""
    return coverage.compute_walk_coverage(
        *read_tables(spark, data_dir, "stations", "zones"), walk_m
    )


def dock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rides per dock per day in service for each station and month."""
    return service.compute_dock_turnover(
        *_load_rides_and_fetches(spark, data_dir, "short_name", "capacity")
    )


DOCK_TURNOVER_SQL = f"""
WITH {terms.FEED_ENTRIES_CTE},
holds AS (
    SELECT short_name, e.fetched_at AS since, next.fetched_at AS until, sum(capacity) AS docks
    FROM entries e JOIN readable next ON next.position = e.position + 1
    WHERE capacity > 0 AND short_name IS NOT NULL AND since < until GROUP BY ALL),
pieces AS (
    SELECT *, greatest(since, month) AS first, least(until, month + INTERVAL 1 MONTH) AS last,
           (epoch_us(last) - epoch_us(first)) / 86400e6 AS days
    FROM (SELECT *, unnest(range(date_trunc('month', since), until, INTERVAL 1 MONTH)) AS month
          FROM holds)),
served AS (
    SELECT short_name, month, count(*) AS n
    FROM rides ASOF JOIN pieces ON start_station_id = short_name AND started_at >= first
    WHERE started_at < last GROUP BY ALL)
SELECT short_name, month::DATE AS service_month, sum(days) AS service_days,
       sum(days * docks) AS dock_days, coalesce(any_value(n), 0) AS rides,
       coalesce(any_value(n), 0) / dock_days AS rides_per_dock_day
FROM pieces LEFT JOIN served USING (short_name, month) GROUP BY short_name, month"""


def station_opening_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate whether new stations added rides or cannibalized nearby demand, net of the trend."""
    fields = ("station_id", "short_name", "lon", "lat")
    return service.compute_opening_impact(
        *_load_rides_and_fetches(spark, data_dir, *fields)
    )


STATION_OPENING_IMPACT_SQL = f"""
WITH {terms.FEED_ENTRIES_CTE},
openings AS (
    SELECT * FROM entries
    QUALIFY position = min(position) OVER (PARTITION BY station_id) AND position > 1),
roles AS (
    SELECT o.station_id, o.short_name, o.fetched_at AS opened_at, e.short_name AS other,
           CASE WHEN other IS NULL THEN NULL
                WHEN other = o.short_name THEN 'own'
                WHEN bool_or({terms.valid_point_sql("o.lon", "o.lat")}
                             AND {terms.valid_point_sql("e.lon", "e.lat")}
                             AND {terms.distance("o.lon", "o.lat", "e.lon", "e.lat")} <= 500)
                THEN 'near' ELSE 'control' END AS role
    FROM openings o JOIN entries e USING (fetch_id) GROUP BY 1, 2, 3, 4)
SELECT *, near_before::DOUBLE * control_after / nullif(control_before, 0) AS near_expected FROM (
    SELECT station_id, short_name, opened_at,
           count(DISTINCT other) FILTER (role = 'near') AS near_names,
           count(*) FILTER (role = 'own' AND started_at >= opened_at) AS own_after,
           count(*) FILTER (role = 'near' AND started_at < opened_at) AS near_before,
           count(*) FILTER (role = 'near' AND started_at >= opened_at) AS near_after,
           count(*) FILTER (role = 'control' AND started_at < opened_at) AS control_before,
           count(*) FILTER (role = 'control' AND started_at >= opened_at) AS control_after
    FROM roles LEFT JOIN rides ON start_station_id = other
        AND started_at >= opened_at - INTERVAL 14 DAY AND started_at < opened_at + INTERVAL 14 DAY
    GROUP BY ALL)"""
