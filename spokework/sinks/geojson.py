"""GeoJSON reports, as newline-delimited features in part files or a single FeatureCollection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from spokework.functions.values import to_json_with_nulls
from spokework.schemas import DOUBLE, record
from spokework.sinks.documents import Framing, write_document, write_part_files

_FEATURE_COLLECTION_FRAMING = Framing(
    lambda _: b'{"type":"FeatureCollection","features":[', b",", b"]}"
)


def _build_geometry(
    geometry_type: str, coordinates: Column, has_geometry: Column
) -> Column:
    return when(
        has_geometry,
        struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates")),
    )


def _write_features(
    df: DataFrame,
    properties: list[str],
    geometry: Column,
    path: str,
    single_document: bool,
) -> None:
    feature = struct(
        lit("Feature").alias("type"),
        struct(*properties).alias("properties"),
        geometry.alias("geometry"),
    )
    if single_document:
        write_document(
            df.orderBy(*properties).select(to_json_with_nulls(feature)),
            path,
            _FEATURE_COLLECTION_FRAMING,
        )
    else:
        write_part_files(df.select(to_json_with_nulls(feature)), path, "text")


def write_points(df: DataFrame, path: str, single_document: bool = False) -> None:
    """Write a Point feature per row at `lon`, `lat`. The other columns become its properties."""
    properties = [name for name in df.columns if name not in ("lon", "lat")]
    is_finite = F.abs("lon") + F.abs("lat") < float("inf")
    geometry = _build_geometry("Point", array("lon", "lat"), is_finite)
    _write_features(df, properties, geometry, path, single_document)


def write_zones(zones: DataFrame, path: str, single_document: bool = False) -> None:
    """Write a MultiPolygon feature per row. Non-geometry columns become its properties."""
    properties = [
        name for name in zones.columns if name not in ("geometry", "geometry_type")
    ]
    geometry = _build_geometry("MultiPolygon", col("geometry"), isnotnull("geometry"))
    _write_features(zones, properties, geometry, path, single_document)


def read_points(
    spark: SparkSession, path: str, properties_schema: StructType
) -> DataFrame:
    """Read `write_points` output in either layout into property columns plus `lon` and `lat`."""
    feature_schema = record(
        properties=properties_schema, geometry=record(coordinates=ArrayType(DOUBLE))
    )
    reader = spark.read.schema(
        record(feature_schema, features=ArrayType(feature_schema))
    )
    features = coalesce("features", array(struct("properties", "geometry")))
    return (
        reader.json(path, mode="FAILFAST")
        .select(inline(features))
        .selectExpr(
            "properties.*",
            "geometry.coordinates[0] AS lon",
            "geometry.coordinates[1] AS lat",
        )
    )
