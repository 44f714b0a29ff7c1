"""Ride preparation queries: schema alignment, validation, enrichment and station matching."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from spokework.operators import history, matching, prepare, repair
from spokework.operators.validation import validate_rides
from spokework.queries import terms
from spokework.schemas import RIDE_COLUMNS
from spokework.sources.station_feed import get_valid_fetches, materialize_parsed_fetches
from spokework.sources.tables import ensure_min_partitions, read_table, read_tables
from spokework.storage.quarantine import write_with_quarantine
from spokework.storage.scratch import new_scratch_path, save_and_measure

log = logging.getLogger(__name__)

# A fixed default keeps the analysis table deterministic when no batch ID is provided.
DEFAULT_BATCH_ID = "00000000-0000-0000-0000-000000000000"

_CALENDAR_PARTS_SQL = ", ".join(
    f"hour({side}_time)::INT AS {side}_hour, day({side}_time)::INT AS {side}_day,"
    f" (isodow({side}_time) - 1)::INT AS {side}_weekday"
    for side in prepare.SIDES
)


def union_ride_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union rides from the legacy and current schemas by column name."""
    combined = prepare.union_layouts(
        *read_tables(spark, data_dir, "rides", "legacy_rides")
    )
    legacy_only_columns = ("bikeid", "tripduration", "usertype", "birth_year", "gender")
    return combined.select("layout", *RIDE_COLUMNS, *legacy_only_columns, "source_file")


UNION_RIDE_LAYOUTS_SQL = """
SELECT 'current' AS layout, * EXCLUDE (source_file), NULL AS bikeid, NULL AS tripduration,
       NULL AS usertype, NULL AS birth_year, NULL AS gender, source_file
FROM rides
UNION ALL
SELECT 'legacy', NULL, NULL, starttime, stoptime, start_station_name, start_station_id,
       end_station_name, end_station_id, start_station_latitude, start_station_longitude,
       end_station_latitude, end_station_longitude, NULL, bikeid, tripduration, usertype,
       birth_year, gender, source_file
FROM legacy_rides"""


def recode_legacy_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize legacy ride column names, add calendar fields and map gender codes to labels."""
    return prepare.prepare_rides(read_table(spark, data_dir, "legacy_rides")).drop(
        "start_station_name",
        "start_station_latitude",
        "start_station_longitude",
        "source_file",
        "uuid",
    )


RECODE_LEGACY_RIDES_SQL = f"""
SELECT bikeid, tripduration, starttime AS start_time, stoptime AS stop_time, start_station_id,
       end_station_id AS stop_station_id, end_station_name AS stop_station_name,
       end_station_latitude AS stop_station_latitude,
       end_station_longitude AS stop_station_longitude, usertype, birth_year,
       CASE gender WHEN 0 THEN 'unknown' WHEN 1 THEN 'male' WHEN 2 THEN 'female'
                   ELSE gender::VARCHAR END AS gender,
       {_CALENDAR_PARTS_SQL}
FROM legacy_rides"""


def enrich_rides(
    spark: SparkSession, data_dir: str, batch_id: str = DEFAULT_BATCH_ID
) -> DataFrame:
    """Build the analysis table: every ride with a batch ID, calendar fields and station matches."""
    return matching.enrich_rides(
        *read_tables(spark, data_dir, "rides", "stations"), batch_id
    )


ENRICH_RIDES_SQL = f"""
SELECT ride_id, rideable_type, started_at AS start_time, ended_at AS stop_time, start_lat,
       start_lng, end_lat, end_lng, member_casual, '{DEFAULT_BATCH_ID}' AS uuid,
       {_CALENDAR_PARTS_SQL}, start_station_name,
       (SELECT min(short_name) FROM stations WHERE short_name = start_station_id)
           AS start_short_name,
       (SELECT min(short_name) FROM stations WHERE short_name = end_station_id) AS stop_short_name,
       start_station_id, end_station_name AS stop_station_name
FROM rides"""


def ride_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid rides and quarantine the rest, returning invalid rides with their errors."""
    validated = validate_rides(*read_tables(spark, data_dir, "rides", "stations"))
    result = write_with_quarantine(
        validated, "faults", new_scratch_path(spark, "validated-rides")
    )
    return result.quarantined.select("ride_id", "started_at", "source_file", "faults")


RIDE_VALIDATION_SQL = f"""
WITH listed AS (SELECT short_name FROM stations WHERE short_name IS NOT NULL)
SELECT * FROM (
    SELECT ride_id, started_at, source_file, concat_ws(',',
        CASE WHEN started_at IS NULL THEN 'no_start_time' END,
        CASE WHEN ended_at IS NULL THEN 'no_stop_time' END,
        CASE WHEN ended_at < started_at THEN 'ends_before_start' END,
        CASE WHEN start_station_id IS NULL THEN 'no_start_station'
             WHEN start_station_id NOT IN (FROM listed) THEN 'unknown_start_station' END,
        CASE WHEN end_station_id IS NOT NULL AND end_station_id NOT IN (FROM listed)
             THEN 'unknown_stop_station' END,
        CASE WHEN NOT {terms.valid_point_sql("start_lng", "start_lat")} THEN 'bad_start_point' END,
        CASE WHEN NOT {terms.valid_point_sql("end_lng", "end_lat")} THEN 'bad_stop_point' END) AS faults
    FROM rides)
WHERE faults <> ''"""


def unknown_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown start station IDs excluded from reports, with ride counts and a likely match."""
    return matching.find_unknown_stations(
        *read_tables(spark, data_dir, "rides", "stations")
    )


UNKNOWN_STATION_REPORT_SQL = """
WITH unlisted AS (
    SELECT start_station_id, count(*) AS rides, min(started_at) AS first_seen,
           max(started_at) AS last_seen
    FROM rides ANTI JOIN stations ON start_station_id = short_name
    WHERE start_station_id IS NOT NULL GROUP BY start_station_id),
usual AS (
    SELECT start_station_id, start_station_name AS usual_name FROM rides
    WHERE start_station_name IS NOT NULL GROUP BY start_station_id, start_station_name
    QUALIFY row_number() OVER (PARTITION BY start_station_id
                               ORDER BY count(*) DESC, start_station_name) = 1)
SELECT *, (SELECT min(short_name) FROM stations WHERE name = usual_name) AS likely_short_name
FROM unlisted LEFT JOIN usual USING (start_station_id)"""


def rides_station_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride to its start station as of its start time, so retired stations still match."""
    rides, fetches = read_tables(spark, data_dir, "rides", "station_feeds")
    parsed = get_valid_fetches(
        ensure_min_partitions(fetches), ["short_name", *history.AS_OF_FIELDS]
    )
    starts = rides.select("ride_id", "started_at", "start_station_id")
    return history.attach_station_as_of(starts, materialize_parsed_fetches(parsed))


RIDES_STATION_AS_OF_SQL = f"""
WITH {terms.FEED_ENTRIES_CTE},
instants AS (SELECT fetched_at, max(fetch_id) AS fetch_id FROM readable GROUP BY fetched_at),
listings AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY fetch_id, short_name ORDER BY station_id) = 1)
SELECT ride_id, started_at, start_station_id, i.fetch_id, station_id, name, lon, lat
FROM rides ASOF LEFT JOIN instants i ON started_at >= i.fetched_at
LEFT JOIN listings l ON l.fetch_id = i.fetch_id AND short_name = start_station_id"""


def station_id_repair_job(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Repair malformed station IDs, save all rides, and report the match rule for each ride end."""
    repaired = repair.repair_station_ids(
        *read_tables(spark, data_dir, "rides", "stations")
    )
    count_exprs = {
        f"{side}_{rule}": count_if(col(f"{side}_rule") == rule)
        for side in repair.SIDE_PREFIXES
        for rule in (*repair.MATCH_RULES, repair.UNRESOLVED)
    }
    path = table_path or new_scratch_path(spark, "repaired-rides")
    saved, counts = save_and_measure(repaired, path, **count_exprs)
    log.info(
        "saved the repaired rides in %s; rides per side and rule: %s", path, counts
    )
    return saved.selectExpr(
        "ride_id",
        "started_at",
        "original_start_station_id AS start_station_id",
        "original_end_station_id AS end_station_id",
        "start_short_name",
        "start_rule",
        "stop_short_name",
        "stop_rule",
    )


_PLAIN_ID_SQL = r"regexp_replace(lower(trim({}, ' ')), '^(\d+\.\d*?)0+$', '\1')"
_PLAIN_NAME_SQL = (
    r"trim(regexp_replace(nfc_normalize(lower({})), '[ \t]+', ' ', 'g'), ' ')"
)


def _station_match_sql(
    key_template: str, station_column: str, ride_column: str, rule: str
) -> str:
    return f"""(
        SELECT [min(short_name), '{rule}'] FROM stations
        WHERE {key_template.format(station_column)} = nullif({key_template.format(ride_column)}, '')
        HAVING count(DISTINCT short_name) = 1)"""


_RESOLVED_SQL = ", ".join(
    f"""coalesce({_station_match_sql("{}", "short_name", f"{prefix}_station_id", "exact")},
                 {_station_match_sql(_PLAIN_ID_SQL, "short_name", f"{prefix}_station_id", "id")},
                 {_station_match_sql(_PLAIN_NAME_SQL, "name", f"{prefix}_station_name", "name")},
                 [NULL, 'unresolved']) AS {side}_found"""
    for side, prefix in repair.SIDE_PREFIXES.items()
)
STATION_ID_REPAIR_JOB_SQL = f"""
SELECT ride_id, started_at, start_station_id, end_station_id,
       start_found[1] AS start_short_name, start_found[2] AS start_rule,
       stop_found[1] AS stop_short_name, stop_found[2] AS stop_rule
FROM (SELECT *, {_RESOLVED_SQL} FROM rides)"""
