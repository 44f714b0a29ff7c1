"""Resolve malformed or missing station ids to known stations.

Each distinct (id, name) pair is resolved once, and the results are joined back to the rides.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    lower,
    min_by,
    regexp_replace,
    struct,
    trim,
)

from spokework.operators.lookup import Lookup

UNRESOLVED = "unresolved"
# Maps each side of a ride to its column prefix.
SIDE_PREFIXES = {"start": "start", "stop": "end"}


def _normalize_id(text: Column) -> Column:
    return regexp_replace(lower(trim(text)), r"^(\d+\.\d*?)0+\z", "$1")


def _normalize_name(text: Column) -> Column:
    # Spark has no built-in function for Unicode normalization.
    @arrow_udf("string")
    def normalize_nfc(names: pa.Array) -> pa.Array:
        normalized = [
            name and unicodedata.normalize("NFC", name) for name in names.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return trim(regexp_replace(normalize_nfc(lower(text)), r"[ \t]+", " "))


# Match rules in priority order, each as (column to compare, normalization function).
MATCH_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "exact": ("short_name", lambda text: text),
    "id": ("short_name", _normalize_id),
    "name": ("name", _normalize_name),
}


def _unpivot_match_keys(df: DataFrame, identifier: Column) -> DataFrame:
    match_keys = [
        normalize(col(column)).alias(rule)
        for rule, (column, normalize) in MATCH_RULES.items()
    ]
    return df.select(identifier.alias("kept"), *match_keys).unpivot(
        "kept", list(MATCH_RULES), "rule", "form"
    )


def _resolve_variants(variants: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each resolvable `spelling` with its first unambiguous match and the `rule` used."""
    unambiguous_keys = (
        _unpivot_match_keys(
            stations.filter("short_name IS NOT NULL"), col("short_name")
        )
        .groupBy("rule", "form")
        .agg(F.min("kept").alias("found"), F.max("kept").alias("rival"))
        .filter("found = rival AND form != ''")
    )
    priority = array_position(lit(list(MATCH_RULES)), col("rule"))
    return (
        _unpivot_match_keys(variants, struct("short_name", "name"))
        .join(unambiguous_keys, ["rule", "form"])
        .groupBy(col("kept").alias("spelling"))
        .agg(min_by(struct("found", "rule"), priority).alias("first"))
        .select("spelling", "first.*")
    )


def resolve_stations(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `<side>_short_name` and `<side>_rule` for both ends of every ride.

    Match on the exact id first, then on the id ignoring surrounding spaces, case and trailing
    decimal zeros, and finally on the station name ignoring case, spacing and Unicode form. A rule
    that matches multiple stations is skipped. Nulls and empty strings never match.
    """
    variant_by_side = {
        side: struct(
            col(f"{prefix}_station_id").alias("short_name"),
            col(f"{prefix}_station_name").alias("name"),
        )
        for side, prefix in SIDE_PREFIXES.items()
    }
    variants = rides.select(inline(array(*variant_by_side.values()))).distinct()
    resolved = Lookup.of(_resolve_variants(variants, stations))
    for side, variant in variant_by_side.items():
        rides = resolved.attach_to(
            rides.withColumn("spelling", variant), ["spelling"]
        ).select(
            *rides.columns,
            col("found").alias(f"{side}_short_name"),
            coalesce("rule", lit(UNRESOLVED)).alias(f"{side}_rule"),
        )
    return rides


def repair_station_ids(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Run `resolve_stations` and replace resolved ids, keeping the input ids in `original_*`."""
    rides = resolve_stations(rides, stations)
    for side, prefix in SIDE_PREFIXES.items():
        column = f"{prefix}_station_id"
        rides = rides.withColumns(
            {
                f"original_{column}": col(column),
                column: coalesce(f"{side}_short_name", column),
            }
        )
    return rides
