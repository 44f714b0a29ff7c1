"""Row-level ride transformations: column names, calendar fields, labels and schema alignment."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, hour, lit, weekday

from spokework.functions.naming import clean_name
from spokework.functions.values import code_to_label

SIDES = ("start", "stop")

# Maps source column names to analysis column names.
ANALYSIS_NAMES = {
    "started_at": "start_time",
    "ended_at": "stop_time",
    "starttime": "start_time",
    "stoptime": "stop_time",
    "end_station_id": "stop_station_id",
    "end_station_name": "stop_station_name",
    "end_station_latitude": "stop_station_latitude",
    "end_station_longitude": "stop_station_longitude",
}

# Maps legacy column names to their equivalents in the current file layout.
CURRENT_LAYOUT_NAMES = {
    "starttime": "started_at",
    "stoptime": "ended_at",
    "start_station_latitude": "start_lat",
    "start_station_longitude": "start_lng",
    "end_station_latitude": "end_lat",
    "end_station_longitude": "end_lng",
}

# Gender codes used in the legacy file layout.
GENDER_LABELS = {0: "unknown", 1: "male", 2: "female"}


def clean_column_names(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising `ValueError` if this produces duplicates."""
    names = [clean_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"several columns clean to the same name: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def rename_ride_columns(rides: DataFrame) -> DataFrame:
    """Rename source columns to their `start_*` and `stop_*` analysis names. Idempotent."""
    existing_cols = set(rides.columns)
    renames = {old: new for old, new in ANALYSIS_NAMES.items() if old in existing_cols}
    return rides.withColumnsRenamed(renames)


def add_calendar_parts(rides: DataFrame) -> DataFrame:
    """Add the hour, day of month and weekday (Monday is 0) of `start_time` and `stop_time`."""
    parts = {"hour": hour, "day": dayofmonth, "weekday": weekday}
    return rides.withColumns(
        {
            f"{side}_{part}": func(f"{side}_time")
            for side in SIDES
            for part, func in parts.items()
        }
    )


def tag_batch(df: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Add a `uuid` column identifying the batch, generating one if `batch_id` is not given."""
    return df.withColumn("uuid", lit(batch_id or str(uuid.uuid4())))


def recode(df: DataFrame, column: str, labels: Mapping[int, str]) -> DataFrame:
    """Map the codes in `column` to labels, leaving other columns unchanged."""
    return df.withColumn(column, code_to_label(col(column), labels))


def prepare_rides(rides: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Standardize column names of either layout and add a batch id, calendar fields and labels."""
    prepared = add_calendar_parts(
        tag_batch(rename_ride_columns(clean_column_names(rides)), batch_id)
    )
    return (
        recode(prepared, "gender", GENDER_LABELS)
        if "gender" in prepared.columns
        else prepared
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_layouts(rides: DataFrame, legacy_rides: DataFrame) -> DataFrame:
    """Union current and legacy rides under the current column names, tagged with their `layout`."""
    return union_by_name(
        rides.withColumn("layout", lit("current")),
        legacy_rides.withColumnsRenamed(CURRENT_LAYOUT_NAMES).withColumn(
            "layout", lit("legacy")
        ),
    )
