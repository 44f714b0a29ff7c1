"""Ingestion queries that load published source files into typed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from spokework.functions.clock import timestamp_literal
from spokework.operators.lookup import Lookup
from spokework.plans.ingest import RideWarehouse
from spokework.plans.publish import Publication
from spokework.queries import terms
from spokework.schemas import RIDE_COLUMNS, STATION_SCHEMA
from spokework.sources import archives, monthly, station_feed, trip_csv, zone_geojson
from spokework.sources.monthly import MonthRange
from spokework.sources.tables import ensure_min_partitions, read_table
from spokework.storage.quarantine import write_with_quarantine
from spokework.storage.scratch import checkpoint, new_scratch_path, save_and_measure

log = logging.getLogger(__name__)


def _log_skipped(skipped: DataFrame, label: str) -> Lookup:
    path = new_scratch_path(skipped.sparkSession, label.replace(" ", "-"))
    lookup = Lookup.of(skipped, path)
    log.info("%d %s are listed in %s", lookup.row_count, label, path)
    return lookup


def month_range_scan(
    spark: SparkSession, data_dir: str, months: MonthRange = MonthRange()
) -> DataFrame:
    """Write all rides partitioned by feed and file month, then read back the given month range."""
    path = new_scratch_path(spark, "rides-by-month")
    monthly.write_by_month(read_table(spark, data_dir, "rides"), path)
    return monthly.read_months(spark, path, months).select(
        "ride_id", "started_at", "start_station_id", "source_file", "file_month"
    )


MONTH_RANGE_SCAN_SQL = """
SELECT ride_id, started_at, start_station_id, source_file, source_file[:6] AS file_month
FROM rides WHERE source_file[:6] IN ('202201', '202202')"""


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed rides from all intact ZIP deliveries, reporting and skipping corrupt ones."""
    deliveries = read_table(spark, data_dir, "ride_archives")
    corrupt = _log_skipped(
        archives.damaged_deliveries(deliveries), "damaged deliveries"
    )
    valid_records = archives.read_intact_records(deliveries, corrupt).filter(
        "reason IS NULL"
    )
    return valid_records.select("delivery_id", "member_name", *RIDE_COLUMNS)


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as corrupt, new, duplicate or revised, and summarize its contents."""
    deliveries = read_table(spark, data_dir, "ride_archives")
    metadata = checkpoint(archives.describe_deliveries(deliveries))
    corrupt = Lookup.of(metadata.filter("damage IS NOT NULL").select("delivery_id"))
    return archives.build_validation_report(
        metadata, archives.read_intact_records(deliveries, corrupt)
    )


def incremental_ingest(
    spark: SparkSession, data_dir: str, first_run_at: str = "2022-03-01"
) -> DataFrame:
    """Ingest archives in three runs (initial, restarted and no-op) and return the inventory."""
    deliveries = read_table(spark, data_dir, "ride_archives")
    warehouse = RideWarehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load(
        deliveries.filter(col("landed_at") < timestamp_literal(first_run_at)), run=1
    )
    warehouse.draft_load(deliveries, run=2)
    warehouse.load(deliveries, run=2)
    warehouse.load(deliveries, run=3)
    return warehouse.inventory().select(
        "file_name", "delivery_id", "load_run", "feed", "file_month", "rides"
    )


def republished_archive_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archive, replace republished ones, and count the added and removed rides."""
    deliveries = read_table(spark, data_dir, "ride_archives")
    warehouse = RideWarehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load(deliveries)
    warehouse.replace_republished(deliveries)
    inventory = warehouse.inventory().select("file_name", "delivery_id", "rides")
    return inventory.join(warehouse.revisions(), "file_name", "left").fillna(
        0, ["added", "removed"]
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trip records and quarantine the rest, returning their file, line and reason."""
    records = trip_csv.parse_files(read_table(spark, data_dir, "ride_csvs"))
    result = write_with_quarantine(
        records, "reason", new_scratch_path(spark, "trip-records")
    )
    return result.quarantined.select("file_path", "line_number", "reason", "raw_line")


CSV_QUARANTINE_SQL = f"""
WITH {terms.CSV_RECORDS_CTE}
SELECT file_path, line_number, reason, raw_line FROM csv_records WHERE reason IS NOT NULL"""


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in trip files: header variants, unexpected columns and name collisions.

    Headers with malformed quoting yield no column names and are reported separately.
    """
    headers, metrics = save_and_measure(
        trip_csv.count_files_by_header(read_table(spark, data_dir, "ride_csvs")),
        new_scratch_path(spark, "headers"),
        broken=count_if(trip_csv.is_header_malformed()),
    )
    if metrics["broken"]:
        _log_skipped(headers.filter(trip_csv.is_header_malformed()), "broken headers")
    return trip_csv.detect_header_drift(headers)


CLEAN_COLUMN_NAMES_SQL = f"""
WITH {terms.CSV_LINES_CTE}
SELECT raw_name, clean_name, clean_name IN {RIDE_COLUMNS} AS is_ride_column,
       count(DISTINCT file_path) AS files,
       count(DISTINCT file_path) FILTER (uses > 1) AS colliding_files
FROM (SELECT *, count(*) OVER (PARTITION BY file_path, clean_name) AS uses
      FROM (SELECT file_path, unnest(raw_names) AS raw_name, unnest(names) AS clean_name
            FROM headers))
GROUP BY raw_name, clean_name"""


def station_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per station per valid fetch, reporting and skipping invalid fetches."""
    fetches = ensure_min_partitions(read_table(spark, data_dir, "station_feeds"))
    fields = [name for name in STATION_SCHEMA.names if name != "capacity"]
    parsed = station_feed.materialize_parsed_fetches(
        station_feed.parse_fetches(fetches, fields)
    )
    _log_skipped(station_feed.get_invalid_fetches(parsed), "unreadable fetches")
    return station_feed.explode_stations(parsed)


STATION_FEED_SCAN_SQL = f"""
WITH {terms.FEED_ENTRIES_CTE} SELECT * EXCLUDE (position, capacity) FROM entries"""


def zone_geojson_scan(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Read the zones of every map edition into rows, optionally exporting cleaned GeoJSON."""
    zones = zone_geojson.read_zones(read_table(spark, data_dir, "zone_files"))
    if save_to:
        Publication(spark, save_to).write_zones(zones)
    return zones


ZONE_GEOJSON_SCAN_SQL = f"WITH {terms.EDITION_ZONES_CTE} SELECT * FROM edition_zones"
