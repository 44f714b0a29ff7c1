"""Helpers for building synthetic test rows and files."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokework.schemas import TABLE_SCHEMAS


def at(timestamp: str | None) -> datetime | None:
    """Parse an ISO timestamp as a naive datetime, passing None through."""
    return timestamp and datetime.fromisoformat(timestamp)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of `make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema string and tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ride(
    start: str | None, started_at: str | None, stop: str | None = None, **overrides
) -> dict:
    """Build a ride row, defaulting to a ten-minute ride from the January file."""
    return {
        "ride_id": "ride",
        "started_at": at(started_at),
        "ended_at": started_at and at(started_at) + timedelta(minutes=10),
        "start_station_id": start,
        "end_station_id": stop,
        "source_file": "202201-trips.csv",
        **overrides,
    }


def station(
    station_id: str, short_name: str | None, lon: float, lat: float, **overrides
) -> dict:
    """Build a station row whose name defaults to its ID."""
    identifiers = {
        "station_id": station_id,
        "short_name": short_name,
        "name": station_id,
    }
    return {**identifiers, "lon": float(lon), "lat": float(lat), **overrides}


def ring(*vertices: tuple[float, float]) -> list[list[float]]:
    """Build a closed polygon ring from the given vertices."""
    return [[float(x), float(y)] for x, y in (*vertices, vertices[0])]


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    """Build a closed rectangular ring."""
    return ring((west, south), (east, south), (east, north), (west, north))


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a deterministic ZIP archive from the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_delivery(
    delivery_id: int,
    file_name: str,
    landed_at: str,
    content: bytes,
    size: int | None = None,
) -> dict:
    """Build a `ride_archives` row."""
    return {
        "delivery_id": delivery_id,
        "file_name": file_name,
        "landed_at": at(landed_at),
        "declared_bytes": size,
        "content": content,
    }


def fetch(fetch_id: int, fetched_at: str, body: list[dict] | str | None) -> dict:
    """Build a `station_feeds` row from a list of stations or a raw response body."""
    payload = (
        json.dumps({"data": {"stations": body}}) if isinstance(body, list) else body
    )
    return {"fetch_id": fetch_id, "fetched_at": at(fetched_at), "body": payload}


def make_feature_collection(*features: tuple[dict, str | None, list | None]) -> str:
    """Build a GeoJSON string from (properties, geometry type, coordinates) tuples."""
    geojson_features = [
        {
            "type": "Feature",
            "properties": properties,
            "geometry": geometry_type
            and {"coordinates": coordinates, "type": geometry_type},
        }
        for properties, geometry_type, coordinates in features
    ]
    return json.dumps(
        {"type": "FeatureCollection", "features": geojson_features}, indent=1
    )
