"""Common table expressions shared by the SQL statements of the queries (DuckDB dialect)."""

from __future__ import annotations

from spokework.schemas import RIDE_COLUMNS

DEPARTURES_CTE = """
departures AS (
    SELECT start_station_id AS short_name, started_at AS time FROM rides
    WHERE started_at IS NOT NULL AND start_station_id IN (SELECT short_name FROM stations))"""

# Depends on the `departures` CTE.
HOURLY_SERIES_CTE = """
busy_hours AS (
    SELECT short_name, date_trunc('hour', time) AS hour_start, count(*) AS counts
    FROM departures GROUP BY ALL),
hourly_series AS (
    SELECT short_name, hour_start, coalesce(counts, 0) AS counts
    FROM (SELECT short_name,
                 unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                     AS hour_start
          FROM busy_hours GROUP BY short_name)
    LEFT JOIN busy_hours USING (short_name, hour_start))"""

PROFILE_CTE = f"""{DEPARTURES_CTE}, {HOURLY_SERIES_CTE},
profile AS (
    SELECT short_name, hour(hour_start)::INT AS start_hour, sum(counts)::BIGINT AS counts
    FROM hourly_series GROUP BY ALL)"""

# Depends on the `hourly_series` CTE.
HOURLY_MEANS_CTE = """
weekly AS (
    SELECT short_name, (isodow(hour_start) - 1)::INT AS start_weekday,
           hour(hour_start)::INT AS start_hour, sum(counts)::BIGINT AS counts
    FROM hourly_series GROUP BY ALL),
means AS (
    SELECT short_name, start_hour, round_even(avg(start_weekday) * 10, 0) / 10 AS start_weekday,
           round_even(avg(counts) * 10, 0) / 10 AS mean_rides
    FROM weekly GROUP BY ALL)"""

TRIPS_CTE = """
trips AS (
    SELECT start_station_id AS start_short_name, end_station_id AS stop_short_name,
           (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
    FROM rides
    WHERE start_station_id IN (SELECT short_name FROM stations)
      AND end_station_id IN (SELECT short_name FROM stations))"""


def valid_point_sql(lon: str, lat: str) -> str:
    """Return a SQL predicate that checks whether two columns hold valid coordinates."""
    return (
        f"coalesce({lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90"
        f" AND NOT isnan({lon} + {lat}) AND ({lon} <> 0 OR {lat} <> 0), false)"
    )


def distance(lon: str, lat: str, other_lon: str, other_lat: str) -> str:
    """Return a SQL expression for the haversine distance between two points, in metres."""
    return (
        f"2 * 6371000 * asin(least(1, sqrt(pow(sin(radians({other_lat} - {lat}) / 2), 2)"
        f" + cos(radians({lat})) * cos(radians({other_lat}))"
        f" * pow(sin(radians({other_lon} - {lon}) / 2), 2))))"
    )


def covering_zones_cte(
    points_table: str, zones_table: str = "zones", zone_keys: str = "ntacode"
) -> str:
    """Build the point-in-polygon CTEs that define `covering`.

    `covering` pairs each distinct (`lon`, `lat`) in `points_table` with every zone that covers it.
    """
    return f"""
rings AS (
    SELECT {zone_keys}, polygon, generate_subscripts(outlines, 1) AS ring, unnest(outlines) AS vertices
    FROM (SELECT {zone_keys}, generate_subscripts(geometry, 1) AS polygon, unnest(geometry) AS outlines
          FROM {zones_table})),
edges AS (
    SELECT {zone_keys}, polygon, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT {zone_keys}, polygon, ring, unnest(vertices[:-2]) AS a, unnest(vertices[2:]) AS b
          FROM rings)),
ring_tests AS (
    SELECT lon, lat, {zone_keys}, polygon, ring,
           bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
                   AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches,
           count(*) FILTER ((y1 > lat) <> (y2 > lat)
                            AND lon - x1 < (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1 AS inside
    FROM (SELECT DISTINCT lon, lat FROM {points_table})
    JOIN edges ON lat >= least(y1, y2) AND lat <= greatest(y1, y2)
    GROUP BY lon, lat, {zone_keys}, polygon, ring),
covering AS (
    SELECT DISTINCT lon, lat, {zone_keys} FROM ring_tests GROUP BY lon, lat, {zone_keys}, polygon
    HAVING bool_or(touches)
        OR (bool_or(inside AND ring = 1) AND NOT bool_or(inside AND ring > 1)))"""


STATION_ZONES_CTE = f"""{covering_zones_cte("stations")},
station_zones AS (
    SELECT station_id, short_name, name, lon, lat, boroname, ntaname, ntacode
    FROM stations LEFT JOIN covering USING (lon, lat) LEFT JOIN zones USING (ntacode)),
members AS (
    SELECT DISTINCT short_name, ntacode, ntaname, boroname FROM station_zones
    WHERE short_name IS NOT NULL AND ntacode IS NOT NULL)"""

RANKING_CTE = f"""{STATION_ZONES_CTE},
ranking AS (
    SELECT ntacode, short_name, count(*) AS rides,
           dense_rank() OVER (PARTITION BY ntacode ORDER BY count(*) DESC)::INT AS station_rank,
           (SELECT count(*) FROM station_zones s WHERE s.ntacode = m.ntacode) AS stations_count
    FROM rides JOIN members m ON start_station_id = short_name GROUP BY ntacode, short_name)"""

FEED_ENTRIES_CTE = """
readable AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, fetch_id) AS position
    FROM (SELECT fetch_id, fetched_at,
                 from_json(json_extract(if(json_valid(body), body, NULL), '$.data.stations'),
                           '[{"station_id": "VARCHAR", "short_name": "VARCHAR", "name": "VARCHAR",
                              "legacy_id": "VARCHAR", "lon": "DOUBLE", "lat": "DOUBLE",
                              "capacity": "INTEGER"}]') AS listed
          FROM station_feeds)
    WHERE len(listed) > 0),
entries AS (
    SELECT fetch_id, fetched_at, position, unnest(listed, recursive := true) FROM readable)"""

EDITION_ZONES_CTE = """
features AS (
    SELECT edition, feature->>'$.geometry.type' AS geometry_type,
           feature->>'$.geometry.coordinates' AS coordinates,
           map_from_entries([(lower(p.key), p.value) FOR p IN
                             map_entries((feature->'properties')::MAP(VARCHAR, VARCHAR))]) AS named
    FROM (SELECT edition, unnest(json_extract(body, '$.features[*]')) AS feature FROM zone_files)),
edition_zones AS (
    SELECT edition, named['ntacode'] AS ntacode, named['ntaname'] AS ntaname,
           named['boroname'] AS boroname, geometry_type,
           if(geometry_type = 'Polygon', '[' || coordinates || ']', coordinates)
               ::JSON::DOUBLE[][][][] AS geometry
    FROM features)"""

CSV_LINES_CTE = r"""
numbered AS (
    SELECT file_path, generate_subscripts(pieces, 1) AS line_number, unnest(pieces) AS raw_line
    FROM (SELECT file_path,
                 regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS pieces
          FROM ride_csvs)),
csv_lines AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN
                  [if(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2])
                   FOR f IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^,"]*),')]
              END AS fields
    FROM numbered WHERE raw_line <> ''),
headers AS (
    SELECT file_path, fields AS raw_names,
           [regexp_replace(lower(f), '[ ./_-]+', '_', 'g') FOR f IN fields] AS names
    FROM csv_lines WHERE line_number = 1)"""

_RAW_FIELDS_SQL = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in RIDE_COLUMNS
)
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

CSV_RECORDS_CTE = rf"""{CSV_LINES_CTE},
csv_records AS (
    SELECT *, CASE
        WHEN len(list_distinct(names)) < len(names) THEN 'header'
        WHEN NOT coalesce(len(fields) = len(names), false) THEN 'field_count'
        WHEN len([t FOR t IN [started_at, ended_at] IF t IS NOT NULL AND (
                  NOT regexp_full_match(t, '{_TIMESTAMP_PATTERN}') OR t LIKE '0000%'
                  OR try_cast(t AS TIMESTAMP) IS NULL)]) > 0 THEN 'time'
        WHEN len([c FOR c IN [start_lat, start_lng, end_lat, end_lng]
                  IF NOT regexp_full_match(c, '-?\d+(\.\d+)?')]) > 0 THEN 'coordinate'
        END AS reason
    FROM (SELECT *, {_RAW_FIELDS_SQL}
          FROM csv_lines LEFT JOIN headers USING (file_path) WHERE line_number > 1))"""
