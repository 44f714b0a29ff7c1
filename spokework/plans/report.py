"""The report job: fetch, summarize, export. Each stage saves its output and can run independently."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce

from spokework.operators.matching import filter_known_stations
from spokework.operators.prepare import prepare_rides, rename_ride_columns
from spokework.operators.profiles import (
    fill_profile_gaps,
    nest_by_station,
    count_events_by_hour,
)
from spokework.operators.ranking import attach_ranks, rank_in_zones
from spokework.operators.spatial import locate_stations
from spokework.plans.ingest import RideWarehouse, load_trip_folder
from spokework.plans.publish import Publication
from spokework.schemas import RIDE_COLUMNS
from spokework.session import run_concurrently
from spokework.sinks.database import Database, replace_summary
from spokework.sources.monthly import MonthRange
from spokework.sources.station_feed import get_latest_stations
from spokework.sources.trip_folder import DEFAULT_PATTERN
from spokework.sources.zone_geojson import get_latest_zones
from spokework.storage import files
from spokework.storage.quarantine import split_by_verdict
from spokework.storage.scratch import checkpoint
from spokework.storage.store import Change, Store

_FETCHED, _SUMMARIZED = "fetched", "summarized"


@dataclass(frozen=True)
class Downloads:
    """The three published sources, each with the schema of the table of the same name."""

    ride_archives: DataFrame
    station_feeds: DataFrame
    zone_files: DataFrame


@dataclass(frozen=True)
class FetchOutput:
    """Tables saved by the fetch stage."""

    rides: DataFrame
    zones: DataFrame
    station_zones: DataFrame


@dataclass(frozen=True)
class SummaryOutput:
    """Tables saved by the summary stage. The export needs no other input."""

    profile: DataFrame
    ranking: DataFrame
    station_zones: DataFrame


class ReportJob:
    """The report stages, sharing one working directory across runs."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.warehouse = RideWarehouse(spark, files.join(work_dir, "warehouse"))
        self._stages = Store(spark, files.join(work_dir, "stages"))

    def run(
        self,
        downloads: Downloads,
        publication: Publication,
        months: MonthRange = MonthRange(),
        database: Database | None = None,
    ) -> DataFrame:
        """Run all stages and return each station with its zone, rank and `hourly` profile."""
        fetched = self.fetch(downloads, months)
        summary = self.summarize(fetched.rides, fetched.station_zones)
        export(summary, publication, database)
        hourly = nest_by_station(
            summary.profile, "short_name", ["start_hour", "counts"]
        )
        ranked = attach_ranks(fetched.station_zones, summary.ranking)
        return ranked.join(hourly, "short_name", "left").select(
            *ranked.columns, coalesce("records", array()).alias("hourly")
        )

    def fetch(
        self,
        downloads: Downloads,
        months: MonthRange = MonthRange(),
        batch_id: str | None = None,
    ) -> FetchOutput:
        """Save the prepared rides for `months`, the latest zones and the latest stations' zones.

        Archives loaded by an earlier run are not extracted again. Corrupt deliveries and invalid
        records are quarantined in `warehouse`.
        """
        in_range = downloads.ride_archives.filter(months.selects_name("file_name"))
        if in_range.isEmpty():
            raise FileNotFoundError(f"no trip archive falls in {months}")

        def load_rides(_: Change) -> DataFrame:
            self.warehouse.load(in_range)
            return self.warehouse.rides().filter(months.selects_partition())

        return self._fetch(
            load_rides, downloads.station_feeds, downloads.zone_files, batch_id
        )

    def fetch_folder(
        self,
        trip_folder: str,
        station_feeds: DataFrame,
        zone_files: DataFrame,
        pattern: str = DEFAULT_PATTERN,
        batch_id: str | None = None,
    ) -> FetchOutput:
        """Run the fetch stage on the extracted trip files under `trip_folder` matching `pattern`.

        Invalid records are quarantined with their file, line and reason; see `last_bad_records`.
        """

        def load_rides(change: Change) -> DataFrame:
            table_path = self._stages.folder("records", change.pending)
            return load_trip_folder(
                self._stages.spark, trip_folder, table_path, pattern
            ).accepted

        return self._fetch(load_rides, station_feeds, zone_files, batch_id)

    def summarize(self, rides: DataFrame, station_zones: DataFrame) -> SummaryOutput:
        """Compute and save the hourly profile and the ranking from a single scan of the rides."""
        departures = rename_ride_columns(rides).selectExpr(
            "start_station_id AS short_name", "start_time AS time"
        )
        # Rides with no start time get a null hour: they count toward the ranking but not the profile.
        hourly_counts = checkpoint(
            filter_known_stations(count_events_by_hour(departures), station_zones)
        )
        profile = fill_profile_gaps(hourly_counts.filter("hour IS NOT NULL"))
        station_counts = hourly_counts.groupBy("short_name").agg(
            F.sum("counts").alias("rides")
        )
        tables = {
            "profile": profile.withColumnRenamed("hour", "start_hour"),
            "ranking": rank_in_zones(station_counts, station_zones),
            "station_zones": station_zones,
        }
        with self._stages.transaction(_SUMMARIZED) as change:
            write_tasks = [partial(change.write, *item) for item in tables.items()]
            return SummaryOutput(*run_concurrently(rides.sparkSession, *write_tasks))

    def last_fetched(self) -> FetchOutput:
        """Return the tables saved by the last completed `fetch`."""
        return FetchOutput(
            *[self._stages.read_saved(f.name, _FETCHED) for f in fields(FetchOutput)]
        )

    def last_bad_records(self) -> DataFrame:
        """Return the records quarantined by the last completed `fetch_folder`."""
        records = self._stages.read_saved("records", _FETCHED)
        return split_by_verdict(records).quarantined.drop(*RIDE_COLUMNS)

    def last_summary(self) -> SummaryOutput:
        """Return the tables saved by the last completed `summarize`."""
        return SummaryOutput(
            *[
                self._stages.read_saved(f.name, _SUMMARIZED)
                for f in fields(SummaryOutput)
            ]
        )

    def _fetch(
        self,
        load_rides: Callable[[Change], DataFrame],
        station_feeds: DataFrame,
        zone_files: DataFrame,
        batch_id: str | None,
    ) -> FetchOutput:
        with self._stages.transaction(_FETCHED) as change:

            def save_rides() -> DataFrame:
                rides = load_rides(change).select(*RIDE_COLUMNS)
                return change.write("rides", prepare_rides(rides, batch_id))

            def save_zone_tables() -> tuple[DataFrame, DataFrame]:
                zones = change.write("zones", get_latest_zones(zone_files))
                station_zones = locate_stations(
                    get_latest_stations(station_feeds), zones
                )
                return zones, change.write("station_zones", station_zones)

            rides, zone_tables = run_concurrently(
                self._stages.spark, save_rides, save_zone_tables
            )
        return FetchOutput(rides, *zone_tables)


def export(
    summary: SummaryOutput, publication: Publication, database: Database | None = None
) -> None:
    """Publish all five outputs, and replace the serving table if a database is given."""
    ranked_stations = attach_ranks(summary.station_zones, summary.ranking)
    run_concurrently(
        publication.spark,
        partial(publication.write_station_map, ranked_stations),
        partial(publication.write_profile_json, summary.profile),
        partial(publication.write_profile_msgpack, summary.profile),
        partial(publication.write_ranking_json, summary.ranking),
        partial(publication.write_ranking_msgpack, summary.ranking),
    )
    if database:
        replace_summary(summary.profile, database)
