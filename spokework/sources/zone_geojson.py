"""Parse editions of the neighbourhood map, published as GeoJSON feature collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    from_json,
    inline,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    raise_error,
    regexp_replace,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from spokework.functions.naming import cleaned, has_duplicates
from spokework.functions.values import compute_once
from spokework.schemas import MULTI_POLYGON, TEXT, record

ZONE_PROPERTIES = ("ntacode", "ntaname", "boroname")

# Nesting depth depends on the geometry type, so coordinates are first read as a JSON string.
_FEATURE_SCHEMA = record(
    properties=MapType(TEXT, TEXT), geometry=record(type=TEXT, coordinates=TEXT)
)
_FEATURE_COLLECTION_SCHEMA = record(features=ArrayType(_FEATURE_SCHEMA))


def _normalize_properties() -> Column:
    normalized_keys = transform(map_keys("properties"), cleaned)
    error_message = concat(
        lit("two properties of a feature clean to the same name: "),
        array_join(map_keys("properties"), ", "),
    )
    return when(has_duplicates(normalized_keys), raise_error(error_message)).otherwise(
        map_from_arrays(normalized_keys, map_values("properties"))
    )


def _parse_multi_polygon() -> Column:
    geometry_type = col("geometry.type")
    coordinates = col("geometry.coordinates")
    multi_polygon_json = when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", concat(lit("["), coordinates, lit("]"))
    )
    # Drop the optional altitude that GeoJSON allows after each longitude and latitude.
    coordinates_2d = regexp_replace(
        multi_polygon_json, r"(\[[^\[\],]++,[^\[\],]++),[^\[\]]++", "$1"
    )
    return from_json(coordinates_2d, MULTI_POLYGON, {"mode": "FAILFAST"})


def read_zones(zone_files: DataFrame) -> DataFrame:
    """Parse each (`edition`, `body`) into one row per feature, with geometries as multi-polygons.

    Properties are looked up by normalized name; the job fails if two collide within a feature.
    """
    collection = from_json("body", _FEATURE_COLLECTION_SCHEMA, {"mode": "FAILFAST"})
    features = zone_files.select("edition", inline(collection["features"]))
    return features.withColumn("cleaned", compute_once(_normalize_properties())).select(
        "edition",
        *[try_element_at("cleaned", lit(name)).alias(name) for name in ZONE_PROPERTIES],
        col("geometry.type").alias("geometry_type"),
        _parse_multi_polygon().alias("geometry"),
    )


def get_latest_zones(zone_files: DataFrame) -> DataFrame:
    """Return the zones from the latest edition."""
    latest_edition = zone_files.select(F.max("edition")).scalar()
    zones = read_zones(zone_files.filter(col("edition") == latest_edition))
    return zones.select(*ZONE_PROPERTIES, "geometry")
