"""Low-cardinality ride features shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, lower, rint, when

from spokework.functions.clock import is_weekend
from spokework.functions.geo import haversine_metres, is_valid_point, make_point

SHORTEST_SECONDS, LONGEST_SECONDS = 60.0, 10_800.0

# A ride ending this close to its start is a loop, so its endpoints do not indicate its length.
_LOOP_METRES = 75
# Longer distances are implausible for a shared bike and indicate a GPS error at one endpoint.
_MAX_DISTANCE_METRES = 100_000
_LOG_STEP = 0.05
_BIKE_TYPES = ("classic_bike", "electric_bike", "docked_bike")
# Start hours of the morning rush, midday, evening rush and evening periods.
_DAY_PARTS = (6, 10, 16, 20)

TRAITS = ("bike", "weekend", "day_part", "is_loop", "log_km")
FEATURES = (
    *[f"bike = '{bike_type}'" for bike_type in _BIKE_TYPES],
    "weekend",
    *[f"day_part = {hour}" for hour in _DAY_PARTS],
    *[f"weekend AND day_part = {hour}" for hour in _DAY_PARTS],
    "is_loop",
    "is_loop IS NULL",
    "log_km",
    "log_km * log_km",
)


def quantized_log(value: Column) -> Column:
    """Return the natural log of `value`, rounded to steps of about 5% of `value`."""
    return rint(log(value) / _LOG_STEP) * _LOG_STEP


def with_traits(rides: DataFrame) -> DataFrame:
    """Add the `TRAITS` columns, using null for missing or unrecognised values."""
    start_cols = ("start_lng", "start_lat")
    end_cols = ("end_lng", "end_lat")
    has_valid_coords = is_valid_point(*start_cols) & is_valid_point(*end_cols)
    enriched = rides.withColumns(
        {
            "metres": when(
                has_valid_coords,
                haversine_metres(make_point(*start_cols), make_point(*end_cols)),
            ),
            "hour": F.hour("started_at"),
        }
    )
    metres = col("metres")
    bike_type = col("rideable_type")
    day_part_exprs = ", ".join(f"if(hour >= {hour}, {hour}, 0)" for hour in _DAY_PARTS)
    return enriched.withColumns(
        {
            "bike": when(bike_type.isin(*_BIKE_TYPES), bike_type),
            "weekend": is_weekend("started_at"),
            "day_part": expr(f"greatest({day_part_exprs})"),
            "is_loop": when(metres <= _MAX_DISTANCE_METRES, metres < _LOOP_METRES),
            "log_km": when(
                metres.between(_LOOP_METRES, _MAX_DISTANCE_METRES),
                quantized_log(metres / 1000),
            ),
        }
    )


def is_casual() -> Column:
    """Return true for 'casual' riders, false for 'member' and null otherwise (case-insensitive)."""
    rider_type = lower("member_casual")
    return when(rider_type == "casual", True).when(rider_type == "member", False)
