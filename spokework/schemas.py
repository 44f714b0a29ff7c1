"""Explicit schemas for all inputs, so IDs such as `1500.10` are never inferred as numbers."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()
# Nested as polygons > rings > vertices > [lon, lat]. A polygon's first ring is its exterior;
# the rest are holes.
MULTI_POLYGON = ArrayType(ArrayType(ArrayType(ArrayType(DOUBLE))))


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RIDE_SCHEMA = record(
    ride_id=TEXT,
    rideable_type=TEXT,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    start_station_name=TEXT,
    start_station_id=TEXT,
    end_station_name=TEXT,
    end_station_id=TEXT,
    start_lat=DOUBLE,
    start_lng=DOUBLE,
    end_lat=DOUBLE,
    end_lng=DOUBLE,
    member_casual=TEXT,
)
RIDE_COLUMNS = tuple(RIDE_SCHEMA.names)

STATION_SCHEMA = record(
    station_id=TEXT,
    short_name=TEXT,
    name=TEXT,
    legacy_id=TEXT,
    lon=DOUBLE,
    lat=DOUBLE,
    capacity=INT,
)

TABLE_SCHEMAS = {
    "rides": record(RIDE_SCHEMA, source_file=TEXT),
    "legacy_rides": record(
        bikeid=LONG,
        tripduration=INT,
        starttime=TIMESTAMP_NTZ,
        stoptime=TIMESTAMP_NTZ,
        start_station_id=TEXT,
        start_station_name=TEXT,
        start_station_latitude=DOUBLE,
        start_station_longitude=DOUBLE,
        end_station_id=TEXT,
        end_station_name=TEXT,
        end_station_latitude=DOUBLE,
        end_station_longitude=DOUBLE,
        usertype=TEXT,
        birth_year=INT,
        gender=INT,
        source_file=TEXT,
    ),
    "ride_archives": record(
        delivery_id=LONG,
        file_name=TEXT,
        landed_at=TIMESTAMP_NTZ,
        declared_bytes=LONG,
        content=BinaryType(),
    ),
    "ride_csvs": record(file_path=TEXT, landed_at=TIMESTAMP_NTZ, body=TEXT),
    "stations": STATION_SCHEMA,
    "station_feeds": record(fetch_id=LONG, fetched_at=TIMESTAMP_NTZ, body=TEXT),
    "zones": record(ntacode=TEXT, ntaname=TEXT, boroname=TEXT, geometry=MULTI_POLYGON),
    "zone_files": record(edition=LONG, body=TEXT),
    "lookup_requests": record(
        request_id=LONG, requested_at=TIMESTAMP_NTZ, short_name=TEXT
    ),
}
