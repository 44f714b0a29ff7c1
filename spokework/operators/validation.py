"""Data quality checks on loaded rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, nullif, when

from spokework.functions.geo import is_valid_point
from spokework.operators.matching import match_stations


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition. A missing end station is allowed."""
    return {
        "no_start_time": isnull("started_at"),
        "no_stop_time": isnull("ended_at"),
        "ends_before_start": col("ended_at") < col("started_at"),
        "no_start_station": isnull("start_station_id"),
        "unknown_start_station": isnotnull("start_station_id")
        & isnull("start_short_name"),
        "unknown_stop_station": isnotnull("end_station_id") & isnull("stop_short_name"),
        "bad_start_point": ~is_valid_point("start_lng", "start_lat"),
        "bad_stop_point": ~is_valid_point("end_lng", "end_lat"),
    }


def validate_rides(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `faults`, a comma-separated list of the rules each ride fails; null for a valid ride."""
    failed_rules = concat_ws(
        ",", *[when(condition, name) for name, condition in _validation_rules().items()]
    )
    return match_stations(rides, stations).select(
        *rides.columns, nullif(failed_rules, lit("")).alias("faults")
    )
