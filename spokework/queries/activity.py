"""Station and fleet activity over time: peak hours, outages and bike flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import activity, balance, fleet
from spokework.queries import terms
from spokework.sources.tables import read_table, read_tables

_DOCK_EVENTS_SQL = """
dock_events AS (
    SELECT * FROM (
        SELECT start_station_id AS short_name, started_at AS time, -1 AS change FROM rides
        UNION ALL SELECT end_station_id, ended_at, 1 FROM rides)
    WHERE time IS NOT NULL AND short_name IN (SELECT short_name FROM stations))"""


def station_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's busiest hour of the day and its busiest single hour on record."""
    return activity.find_peak_hours(*read_tables(spark, data_dir, "rides", "stations"))


STATION_PEAK_HOURS_SQL = f"""
WITH {terms.PROFILE_CTE}
SELECT * FROM (
    SELECT short_name, sum(counts)::BIGINT AS rides,
           first(start_hour ORDER BY counts DESC, start_hour) AS peak_hour,
           max(counts) / sum(counts) AS peak_share
    FROM profile GROUP BY short_name)
JOIN (SELECT short_name, first(hour_start ORDER BY counts DESC, hour_start) AS record_hour_start,
             max(counts) AS record_rides
      FROM busy_hours GROUP BY short_name) USING (short_name)"""


def station_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible outages: periods of 24 hours or more with no departures from a station."""
    return activity.find_idle_periods(
        *read_tables(spark, data_dir, "rides", "stations")
    )


STATION_IDLE_SPELLS_SQL = f"""
WITH {terms.DEPARTURES_CTE}, {terms.HOURLY_SERIES_CTE}
SELECT short_name, min(hour_start) AS idle_from, max(hour_start) + INTERVAL 1 HOUR AS idle_until,
       count(*) AS idle_hours
FROM (SELECT *, sum(counts) OVER (PARTITION BY short_name ORDER BY hour_start) AS rides_so_far
      FROM hourly_series)
WHERE counts = 0 GROUP BY short_name, rides_so_far HAVING count(*) >= 24"""


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a station's ride count was an outlier compared with the previous 28 days."""
    return activity.find_anomalous_days(
        *read_tables(spark, data_dir, "rides", "stations")
    )


DEMAND_ANOMALIES_SQL = f"""
WITH {terms.DEPARTURES_CTE}, {terms.HOURLY_SERIES_CTE},
compared AS (
    SELECT *, count(*) OVER earlier AS days, sum(rides) OVER earlier AS total,
           sum(rides * rides) OVER earlier AS squares, stddev_pop(rides) OVER earlier AS baseline_sd
    FROM (SELECT short_name, hour_start::DATE AS ride_date, sum(counts)::BIGINT AS rides
          FROM hourly_series GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY short_name ORDER BY ride_date
                       ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT short_name, ride_date, rides, total / 28 AS baseline_mean, baseline_sd,
       (rides - total / 28) / baseline_sd AS z_score
FROM compared
WHERE days = 28 AND 28 * squares > total * total
  AND (28 * rides - total) * (28 * rides - total) > 9 * (28 * squares - total * total)"""


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's net flow (arrivals minus departures) by hour of day."""
    return balance.compute_net_flow(*read_tables(spark, data_dir, "rides", "stations"))


STATION_NET_FLOW_SQL = f"""
WITH {_DOCK_EVENTS_SQL}
SELECT short_name, hour_of_day,
       count(*) FILTER (hour(time) = hour_of_day AND change < 0) AS departures,
       count(*) FILTER (hour(time) = hour_of_day AND change > 0) AS arrivals,
       sum(if(hour(time) = hour_of_day, change, 0))::BIGINT AS net,
       sum(if(hour(time) <= hour_of_day, change, 0))::BIGINT AS running_net
FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM dock_events)
GROUP BY short_name, hour_of_day"""


def daily_dock_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily bike balance range, flagging ranges above its dock capacity."""
    return balance.compute_dock_swing(
        *read_tables(spark, data_dir, "rides", "stations")
    )


DAILY_DOCK_SWING_SQL = f"""
WITH {_DOCK_EVENTS_SQL},
days AS (
    SELECT short_name, time::DATE AS ride_date, least(0, min(balance))::BIGINT AS lowest,
           greatest(0, max(balance))::BIGINT AS highest, sum(change)::BIGINT AS closing
    FROM (SELECT *, sum(change) OVER (PARTITION BY short_name, time::DATE ORDER BY time) AS balance
          FROM dock_events)
    GROUP BY ALL)
SELECT *, highest - lowest > capacity AS over_capacity
FROM days JOIN (SELECT short_name, sum(capacity)::BIGINT AS capacity FROM stations GROUP BY ALL)
    USING (short_name)"""


def rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the system-wide rides in progress and peak concurrent rides in each clock hour."""
    return balance.count_rides_in_progress(read_table(spark, data_dir, "rides"))


RIDES_IN_PROGRESS_SQL = """
WITH spans AS (
    SELECT started_at, ended_at,
           unnest(range(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS hour_start
    FROM rides WHERE ended_at > started_at),
changes AS (
    SELECT hour_start, greatest(started_at, hour_start) AS time, 1 AS change FROM spans
    UNION ALL SELECT hour_start, ended_at, -1 FROM spans)
SELECT hour_start, count(*) FILTER (change > 0) AS rides_out, max(level)::BIGINT AS peak_rides
FROM (SELECT *, sum(change) OVER (PARTITION BY hour_start ORDER BY time) AS level FROM changes)
GROUP BY hour_start"""


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike relocations (moves without a rider) for each pair of stations."""
    return fleet.find_relocations(read_table(spark, data_dir, "legacy_rides"))


BIKE_RELOCATIONS_SQL = """
SELECT from_station_id, start_station_id AS to_station_id, count(*) AS moves,
       count(DISTINCT bikeid) AS bikes
FROM (SELECT *, lag(end_station_id) OVER (
                    PARTITION BY bikeid
                    ORDER BY starttime, stoptime NULLS LAST, start_station_id NULLS LAST,
                             end_station_id NULLS LAST) AS from_station_id
      FROM (SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id
            FROM legacy_rides WHERE starttime IS NOT NULL))
WHERE from_station_id <> start_station_id GROUP BY ALL"""
