"""The command line: the report job and its stages, the station lookup, and any single query."""

from __future__ import annotations

import argparse
import importlib
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokework.functions.naming import FEED_PREFIXES
from spokework.operators.profiles import look_up_station
from spokework.plans.publish import Publication
from spokework.plans.report import Downloads, ReportJob, export
from spokework.session import build_session
from spokework.sinks.database import URL_SETTING, Database, read_summary
from spokework.sources import downloads
from spokework.sources.monthly import MonthRange
from spokework.sources.tables import read_table
from spokework.sources.trip_folder import DEFAULT_PATTERN

_FILE_READERS = {
    "ride_archives": downloads.read_archive_files,
    "station_feeds": downloads.read_feed_files,
    "zone_files": downloads.read_zone_files,
}


def _read_source_table(
    spark: SparkSession, args: argparse.Namespace, table_name: str
) -> DataFrame:
    pattern = getattr(args, table_name)
    if pattern:
        return _FILE_READERS[table_name](spark, pattern)
    if not args.data:
        raise ValueError(f"give --data or --{table_name.replace('_', '-')}")
    return read_table(spark, args.data, table_name)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    job = ReportJob(spark, args.work)
    feeds_df, zone_files_df = (
        _read_source_table(spark, args, name)
        for name in ("station_feeds", "zone_files")
    )
    if args.trip_folder:
        job.fetch_folder(
            args.trip_folder, feeds_df, zone_files_df, args.pattern, args.batch_id
        )
    else:
        sources = Downloads(
            _read_source_table(spark, args, "ride_archives"), feeds_df, zone_files_df
        )
        job.fetch(sources, MonthRange(args.start, args.end, args.feed), args.batch_id)


def _run_summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    job = ReportJob(spark, args.work)
    fetched = job.last_fetched()
    job.summarize(fetched.rides, fetched.station_zones)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    job = ReportJob(spark, args.work)
    summary = job.last_summary()
    publication = Publication(spark, args.out, args.single_documents)
    export(summary, publication, Database.configured(spark))
    if args.with_zones:
        publication.write_zones(job.last_fetched().zones)
        publication.write_station_zones(summary.station_zones)


def _run_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    database = Database.configured(spark)
    if args.work:
        profile_df = ReportJob(spark, args.work).last_summary().profile
    elif database:
        profile_df = read_summary(spark, database, args.short_name)
    else:
        raise ValueError(f"give --work or set {URL_SETTING}")
    print(
        json.dumps(
            look_up_station(profile_df, args.short_name).first().asDict(recursive=True)
        )
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    module_name, _, function_name = args.name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"spokework.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise ValueError(
            f"there is no query {args.name!r} in spokework.queries"
        ) from None
    result_df = query(spark, args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    work = argparse.ArgumentParser(add_help=False)
    work.add_argument(
        "--work", required=True, help="folder that keeps tables between runs"
    )

    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--data", help="folder of input tables, for sources not given as files"
    )
    inputs.add_argument("--ride-archives", metavar="GLOB", help="ZIP files of trips")
    inputs.add_argument(
        "--trip-folder", help="folder of unpacked trip files, instead of ZIP files"
    )
    inputs.add_argument(
        "--pattern", default=DEFAULT_PATTERN, help="which files in the trip folder"
    )
    inputs.add_argument(
        "--station-feeds", metavar="GLOB", help="JSON files of the station feed"
    )
    inputs.add_argument(
        "--zone-files", metavar="GLOB", help="GeoJSON files of the zone map"
    )
    inputs.add_argument(
        "--start", default=MonthRange.start, help="first month, YYYY-MM[-DD]"
    )
    inputs.add_argument(
        "--end", default=MonthRange.end, help="last month, which is included"
    )
    inputs.add_argument(
        "--feed", default=MonthRange.feed, choices=sorted(FEED_PREFIXES)
    )
    inputs.add_argument(
        "--batch-id", help="tag for the prepared rides; a new UUID by default"
    )

    outputs = argparse.ArgumentParser(add_help=False)
    outputs.add_argument(
        "--out", required=True, help="folder for the published outputs"
    )
    outputs.add_argument(
        "--single-documents", action="store_true", help="one file per output"
    )
    outputs.add_argument(
        "--with-zones", action="store_true", help="also write zones as GeoJSON"
    )

    parser = argparse.ArgumentParser(prog="spokework", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, help_text: str, steps: list, parents: list
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(steps=steps)
        return subparser

    add_command(
        "report",
        "all three stages",
        [_fetch, _run_summarize, _run_export],
        [work, inputs, outputs],
    )
    add_command("fetch", "load rides, stations and zones", [_fetch], [work, inputs])
    add_command(
        "summarize", "compute the profile and the ranking", [_run_summarize], [work]
    )
    add_command("export", "publish the outputs", [_run_export], [work, outputs])

    lookup_parser = add_command(
        "lookup", "print one station's hourly profile", [_run_lookup], []
    )
    lookup_parser.add_argument("short_name")
    lookup_parser.add_argument(
        "--work", help="answer from this folder rather than the database"
    )

    query_parser = add_command("query", "run one ready-made query", [_run_query], [])
    query_parser.add_argument("name", help="such as profiles.hour_of_day_profile")
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--out", help="new Parquet table for the result; else a preview is shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spokework").setLevel(logging.INFO)
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    try:
        for step in args.steps:
            step(spark, args)
    except (ValueError, OSError) as error:
        parser.exit(1, f"spokework: {error}\n")
