"""Data quality audits of the inputs: completeness and zone attribution of the reported rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import audits
from spokework.queries import terms
from spokework.sources.station_feed import parse_fetches
from spokework.sources.tables import ensure_min_partitions, read_table, read_tables


def late_filing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's rides by file month, showing late-arriving data a date range would miss."""
    return audits.audit_filing_delays(read_table(spark, data_dir, "rides"))


LATE_FILING_REPORT_SQL = r"""
SELECT *, date_diff('month', ride_month, strptime(file_month, '%Y%m'))::INT AS months_late,
       rides / sum(rides) OVER (PARTITION BY feed, ride_month) AS share
FROM (SELECT if(source_file LIKE 'JC-%', 'jc', 'main') AS feed,
             date_trunc('month', started_at)::DATE AS ride_month,
             regexp_extract(source_file, '\d{6}') AS file_month, count(*) AS rides
      FROM rides WHERE started_at IS NOT NULL GROUP BY ALL)"""


def zone_attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by actual start zone, split into ranked there, ranked elsewhere and unranked."""
    return audits.audit_zone_attribution(
        *read_tables(spark, data_dir, "rides", "stations", "zones")
    )


ZONE_ATTRIBUTION_AUDIT_SQL = f"""
WITH starts AS (
    SELECT start_station_id, start_lng AS lon, start_lat AS lat FROM rides
    WHERE {terms.valid_point_sql("start_lng", "start_lat")}),
points AS (SELECT lon, lat FROM starts UNION SELECT lon, lat FROM stations),
{terms.covering_zones_cte("points")},
credits AS (SELECT short_name, ntacode FROM stations JOIN covering USING (lon, lat))
SELECT ntacode, count(*) AS rides, count(*) FILTER (here) AS ranked_here,
       count(*) FILTER (NOT here) AS ranked_elsewhere, count(*) FILTER (here IS NULL) AS unranked
FROM (SELECT c.ntacode, (SELECT bool_or(credits.ntacode = c.ntacode) FROM credits
                         WHERE short_name = start_station_id) AS here
      FROM starts JOIN covering c USING (lon, lat))
GROUP BY ntacode"""


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the station feed's failed fetches and minimum and maximum station count per day."""
    fetches = ensure_min_partitions(read_table(spark, data_dir, "station_feeds"))
    return audits.summarize_feed_health(parse_fetches(fetches, ["station_id"]))


FEED_HEALTH_REPORT_SQL = f"""
WITH {terms.FEED_ENTRIES_CTE}
SELECT fetched_at::DATE AS fetch_date, count(*) AS fetches, count(*) - count(listed) AS unreadable,
       min(len(listed))::INT AS fewest_stations, max(len(listed))::INT AS most_stations
FROM station_feeds LEFT JOIN readable USING (fetch_id, fetched_at) GROUP BY ALL"""
