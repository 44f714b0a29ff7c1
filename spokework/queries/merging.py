"""Incremental merges and upserts into stored tables, by month or by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokework.functions.clock import timestamp_literal
from spokework.plans.merges import CurrentRides, MonthlyProfile, StationHistory
from spokework.queries import terms
from spokework.schemas import RIDE_COLUMNS
from spokework.sources.monthly import split_by_month
from spokework.sources.tables import ensure_min_partitions, read_table, read_tables
from spokework.storage.scratch import new_scratch_path

_FILE_MONTH_SQL = r"regexp_extract(source_file, '\d{6}')"


def monthly_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each file month into the hourly profile, repeating the last to exercise idempotency."""
    rides, stations = read_tables(spark, data_dir, "rides", "stations")
    profile = MonthlyProfile(spark, new_scratch_path(spark, "monthly-profile"))
    departures = rides.select("start_station_id", "started_at", "source_file")
    monthly_batches = list(split_by_month(departures).items())
    for month, batch_df in monthly_batches + monthly_batches[-1:]:
        profile.merge(month, batch_df, stations)
    return profile.read()


MONTHLY_PROFILE_MERGE_SQL = f"""
WITH {terms.PROFILE_CTE}
SELECT * FROM profile LEFT JOIN (
    SELECT start_station_id AS short_name, hour(started_at)::INT AS start_hour,
           max({_FILE_MONTH_SQL}) AS last_file_month
    FROM rides GROUP BY ALL) USING (short_name, start_hour)"""


def ride_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rides one file month at a time, keeping the latest version of each ride."""
    table = CurrentRides(spark, new_scratch_path(spark, "current-rides"))
    for month, batch_df in split_by_month(read_table(spark, data_dir, "rides")).items():
        table.upsert(month, batch_df)
    return table.read()


_PRECEDENCE_SQL = ", ".join(
    f"{column} DESC NULLS LAST"
    for column in (_FILE_MONTH_SQL, "ended_at", *RIDE_COLUMNS, "source_file")
)
RIDE_CORRECTIONS_UPSERT_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY ride_id) AS times_seen FROM rides
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY {_PRECEDENCE_SQL}) = 1"""


def station_history(
    spark: SparkSession, data_dir: str, first_run_at: str = "2022-02-01"
) -> DataFrame:
    """Build an SCD Type 2 history of station openings, changes and removals in two feed batches."""
    fetches = ensure_min_partitions(read_table(spark, data_dir, "station_feeds"))
    history = StationHistory(spark, new_scratch_path(spark, "station-history"))
    is_first_batch = col("fetched_at") < timestamp_literal(first_run_at)
    history.merge(fetches.filter(is_first_batch))
    history.merge(fetches.filter(~is_first_batch))
    return history.read()


STATION_HISTORY_SQL = f"""
WITH {terms.FEED_ENTRIES_CTE},
runs AS (
    SELECT station_id, short_name, name, lon, lat, capacity, min(fetched_at) AS valid_from,
           max(position) AS last_position, count(*) AS fetches
    FROM (SELECT *, position - row_number() OVER (
                        PARTITION BY station_id, short_name, name, lon, lat, capacity
                        ORDER BY position) AS run
          FROM entries)
    GROUP BY station_id, short_name, name, lon, lat, capacity, run)
SELECT station_id,
       row_number() OVER (PARTITION BY station_id ORDER BY last_position)::INT AS version,
       short_name, name, lon, lat, capacity, valid_from, fetched_at AS valid_to, fetches
FROM runs LEFT JOIN readable ON position = last_position + 1"""
