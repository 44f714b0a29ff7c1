"""Station history: SCD Type 2 versioning and point-in-time joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from spokework.operators.ordering import GlobalWindow
from spokework.operators.timeline import Timeline
from spokework.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP_NTZ, record

# A change in any of these columns starts a new version of a station.
TRACKED = record(short_name=TEXT, name=TEXT, lon=DOUBLE, lat=DOUBLE, capacity=INT)
# A version spans `first_fetch` through `last_fetch`, both sequence numbers of readable fetches.
VERSIONS = record(
    record(station_id=TEXT, version=INT),
    TRACKED,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    first_fetch=LONG,
    last_fetch=LONG,
)
AS_OF_FIELDS = ("station_id", "name", "lon", "lat")

_FETCHES_PER_STRETCH = 4096


def build_fetch_timeline(fetches: DataFrame, offset: int = 0) -> DataFrame:
    """Assign each readable fetch a chronological `position`, starting at `offset` + 1."""
    ordered = GlobalWindow(
        fetches.select("fetched_at", "fetch_id"), "fetched_at", "fetch_id"
    )
    position = ordered.row_number() + offset
    return ordered.rows.select("fetch_id", "fetched_at", position.alias("position"))


def _merge_adjacent_runs(runs: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge each station's consecutive runs that have identical tracked attributes."""
    window = Window.partitionBy("station_id", *partition_cols).orderBy("first_fetch")
    attrs = struct(*TRACKED.names)
    same_run = (
        lag("last_fetch").over(window) + 1 == col("first_fetch")
    ) & attrs.eqNullSafe(lag(attrs).over(window))
    return (
        runs.withColumn("opens", when(same_run, 0).otherwise(1))
        .withColumn("version", F.sum("opens").over(window).cast("int"))
        .groupBy("station_id", *partition_cols, "version", *TRACKED.names)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "last_fetch").alias("valid_to"),
            F.min("first_fetch").alias("first_fetch"),
            F.max("last_fetch").alias("last_fetch"),
        )
        .drop(*partition_cols)
    )


def extend_versions(
    versions: DataFrame, fetches: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Extend, close and insert versions from later fetches, numbered by `build_fetch_timeline`.

    Snapshots are first merged within buckets of consecutive fetches, so the window over a station's
    full history processes about one row per version rather than one per fetch.
    """
    snapshots = fetches.join(timeline.drop("fetched_at"), "fetch_id").select(
        inline("stations"),
        col("fetched_at").alias("valid_from"),
        lit(None).cast(TIMESTAMP_NTZ).alias("valid_to"),
        col("position").alias("first_fetch"),
        col("position").alias("last_fetch"),
        floor(col("position") / _FETCHES_PER_STRETCH).alias("stretch"),
    )
    merged = _merge_adjacent_runs(
        versions.unionByName(_merge_adjacent_runs(snapshots, "stretch"))
    )
    successors = timeline.selectExpr(
        "position - 1 AS last_fetch", "fetched_at AS next_fetched_at"
    )
    return (
        merged.join(successors, "last_fetch", "left")
        .withColumn("valid_to", coalesce("valid_to", "next_fetched_at"))
        .select(*VERSIONS.names)
    )


def attach_station_as_of(rides: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add the `fetch_id` and start station attributes as of each ride's start time."""
    timeline = Timeline.of(fetches, "fetched_at", "fetch_id")
    snapshots = fetches.select("fetch_id", inline("stations")).select(
        "fetch_id", col("short_name").alias("start_station_id"), *AS_OF_FIELDS
    )
    states = timeline.states(
        snapshots, "start_station_id", F.min(struct(*AS_OF_FIELDS))
    )
    joined = timeline.attach_state(rides, "started_at", states, "start_station_id")
    return joined.select(*rides.columns, "fetch_id", "state.*")
