"""Incremental tables that merge new months or fetches without recomputing earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from spokework.functions.naming import file_month
from spokework.operators import history
from spokework.operators.matching import filter_known_stations, get_station_events
from spokework.operators.prepare import union_by_name
from spokework.operators.profiles import fill_profile_gaps, count_events_by_hour
from spokework.schemas import INT, LONG, TABLE_SCHEMAS, TEXT, TIMESTAMP_NTZ, record
from spokework.sources.station_feed import (
    fetch_sort_key,
    get_valid_fetches,
    materialize_parsed_fetches,
)
from spokework.storage.store import COMMIT, Store


class MonthlyProfile:
    """The hourly profile, merged incrementally one file month at a time.

    Each row stores its counts and the first and last clock hour observed. That is enough to fill
    gaps with zero-count rows when a later month extends a station's active period.
    """

    _STORED = record(
        short_name=TEXT,
        hour=INT,
        counts=LONG,
        first_hour=LONG,
        last_hour=LONG,
        last_file_month=TEXT,
    )

    def __init__(self, spark: SparkSession, root: str):
        self._store = Store(spark, root)

    def merged_months(self) -> list[str]:
        """Return the months merged so far, in commit order."""
        return [commit.label for commit in self._store.commits()]

    def merge(self, month: str, rides: DataFrame, stations: DataFrame) -> None:
        """Merge all rides of one file month (YYYYMM), skipping the month if already merged."""
        if month in self.merged_months():
            return
        hourly_counts = filter_known_stations(
            count_events_by_hour(get_station_events(rides)), stations
        )
        combined = (
            hourly_counts.withColumn("last_file_month", lit(month))
            .unionByName(self._store.read_latest("profile", self._STORED))
            .groupBy("short_name", "hour")
            .agg(
                F.sum("counts").alias("counts"),
                F.min("first_hour").alias("first_hour"),
                F.max("last_hour").alias("last_hour"),
                F.max("last_file_month").alias("last_file_month"),
            )
        )
        filled = fill_profile_gaps(
            combined, others=("first_hour", "last_hour", "last_file_month")
        )
        with self._store.transaction(month) as change:
            change.write("profile", filled)

    def read(self) -> DataFrame:
        """Return the stored profile, with the latest file month that contributed to each row."""
        profile = self._store.read_latest("profile", self._STORED)
        return profile.selectExpr(
            "short_name", "hour AS start_hour", "counts", "last_file_month"
        )


class CurrentRides:
    """One row per `ride_id`, upserted as monthly files republish rides.

    Rides are deduplicated by latest file month, then latest `ended_at`, with the other columns as
    tie-breakers in order. An upsert appends that month's rides and a small set of tombstones for
    the stored rows they supersede. It reads only IDs and counts from earlier months and never
    rewrites them.
    """

    _RIDES = record(TABLE_SCHEMAS["rides"], times_seen=LONG)
    _SUPERSEDED = record(ride_id=TEXT, written_by=TEXT, times_seen=LONG)
    _ROW_KEY = ["ride_id", "written_by"]

    def __init__(self, spark: SparkSession, root: str):
        self._store = Store(spark, root)

    def upsert(self, month: str, rides: DataFrame) -> None:
        """Idempotently upsert all rides of a file month (YYYYMM). Months may arrive in any order."""
        applied_months = [commit.label for commit in self._store.commits()]
        if month in applied_months:
            return
        stored_versions = self._every_version()
        # A ride's last written version is the current one, so earlier tombstones are not needed.
        superseded = (
            stored_versions.join(rides.select("ride_id").distinct(), "ride_id", "semi")
            .groupBy("ride_id")
            .agg(F.max(struct("written_by", "times_seen")).alias("current"))
            .select("ride_id", "current.*")
        )
        with self._store.transaction(month) as change:
            existing = change.write("superseded", superseded)
            # Full stored rows are only needed for an out-of-order month, when they may take precedence.
            if any(applied_month > month for applied_month in applied_months):
                existing = stored_versions.join(
                    existing, self._ROW_KEY, "semi"
                ).withColumn("month", file_month("source_file"))
            incoming = rides.withColumns({"month": lit(month), "times_seen": lit(1)})
            change.write("rides", self._winners(union_by_name(incoming, existing)))

    def read(self) -> DataFrame:
        """Return the current version of each ride, with the number of rows seen for its ID."""
        superseded = self._store.read("superseded", self._SUPERSEDED)
        current = self._every_version().join(superseded, self._ROW_KEY, "anti")
        return current.select(*self._RIDES.names)

    def _every_version(self) -> DataFrame:
        return self._store.read("rides", self._RIDES).withColumnRenamed(
            COMMIT, "written_by"
        )

    def _winners(self, versions: DataFrame) -> DataFrame:
        tie_breakers = [
            name
            for name in TABLE_SCHEMAS["rides"].names
            if name not in ("ride_id", "ended_at")
        ]
        return (
            versions.groupBy("ride_id")
            .agg(
                F.max(struct("month", "ended_at", *tie_breakers)).alias("winner"),
                F.sum("times_seen").alias("times_seen"),
            )
            .select("ride_id", "winner.*", "times_seen")
            .select(*self._RIDES.names)
        )


class StationHistory:
    """Station version history (SCD Type 2), updated incrementally from new feed fetches."""

    _TIMELINE = record(fetch_id=LONG, fetched_at=TIMESTAMP_NTZ, position=LONG)

    def __init__(self, spark: SparkSession, root: str):
        self._store = Store(spark, root)

    def merge(self, fetches: DataFrame) -> None:
        """Merge fetches newer than the stored history, skipping any that are already merged."""
        merged_fetches = self._store.read("fetches", self._TIMELINE)
        new_fetches = fetches.join(
            merged_fetches.select("fetch_id"), "fetch_id", "anti"
        )
        fields = ["station_id", *history.TRACKED.names]
        valid_fetches = materialize_parsed_fetches(
            get_valid_fetches(new_fetches, fields)
        )
        merged_count = merged_fetches.count()
        if merged_count:
            high_watermark = merged_fetches.select(F.max(fetch_sort_key())).scalar()
            if not valid_fetches.filter(fetch_sort_key() < high_watermark).isEmpty():
                raise ValueError(
                    "a fetch is older than the stored history, which must be rebuilt"
                )
        stored_versions = self._store.read_latest("versions", history.VERSIONS)
        with self._store.transaction("merge") as change:
            timeline = change.write(
                "fetches", history.build_fetch_timeline(valid_fetches, merged_count)
            )
            change.write(
                "versions",
                history.extend_versions(stored_versions, valid_fetches, timeline),
            )

    def read(self) -> DataFrame:
        """Return one row per version, with its validity period and how many `fetches` listed it."""
        versions = self._store.read_latest("versions", history.VERSIONS)
        return versions.withColumn(
            "fetches", expr("last_fetch - first_fetch + 1")
        ).drop("first_fetch", "last_fetch")
