"""File names, schemas, writers and readers for the published outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, inline, lit

from spokework.operators.prepare import union_by_name
from spokework.operators.profiles import PROFILE_SCHEMA, nest_by_station
from spokework.operators.ranking import ranking_sort_order
from spokework.schemas import DOUBLE, INT, LONG, TEXT, record
from spokework.sinks import geojson, json_report, msgpack_report
from spokework.storage import files

# Output file names that clients depend on.
PROFILE_JSON = "df_summary_hourly.json"
PROFILE_MSGPACK = "df_summary_hourly.msgpack"
RANKING_JSON = "df_station_ranking.json"
RANKING_MSGPACK = "df_station_ranking.msgpack"
STATION_MAP = "station_geo_ranked.geojson"
MEANS_JSON = "aggs_by_hour.json"
STATION_ZONES_MAP = "stations-with-nta.geojson"
ZONES_MAP = "ntas_orig.geojson"

_RANK_SCHEMA = record(
    short_name=TEXT, ntacode=TEXT, station_rank=INT, stations_count=LONG
)
_MEAN_SCHEMA = record(
    start_short_name=TEXT, start_hour=INT, start_weekday=DOUBLE, mean_rides=DOUBLE
)
_STATION_PROPERTIES_SCHEMA = record(
    station_id=TEXT,
    short_name=TEXT,
    name=TEXT,
    boroname=TEXT,
    ntaname=TEXT,
    ntacode=TEXT,
    station_rank=INT,
    stations_count=LONG,
)


@dataclass(frozen=True)
class Publication:
    """An output folder. Each output is a folder of part files, or one file if `single_documents`."""

    spark: SparkSession
    folder: str
    single_documents: bool = False

    def path(self, output_name: str) -> str:
        """Return the path of an output."""
        return files.join(self.folder, output_name)

    def write_profile_json(self, profile: DataFrame) -> None:
        """Write the hourly profile as JSON, keyed by station."""
        nested = nest_by_station(profile, "short_name", PROFILE_SCHEMA.names)
        json_report.write_keyed(nested, "short_name", *self._target(PROFILE_JSON))

    def write_profile_msgpack(self, profile: DataFrame) -> None:
        """Write the hourly profile as MessagePack, keyed by station."""
        nested = nest_by_station(profile, "short_name", PROFILE_SCHEMA.names)
        msgpack_report.write_keyed(nested, "short_name", *self._target(PROFILE_MSGPACK))

    def write_ranking_json(self, ranking: DataFrame) -> None:
        """Write the ranking as JSON records in the published sort order."""
        records = ranking.select(*_RANK_SCHEMA.names)
        json_report.write_records(
            records, ranking_sort_order(), *self._target(RANKING_JSON)
        )

    def write_ranking_msgpack(self, ranking: DataFrame) -> None:
        """Write the ranking as MessagePack records in the published sort order."""
        msgpack_report.write_records(
            ranking.select(*_RANK_SCHEMA.names),
            ["short_name", "ntacode"],
            ranking_sort_order(),
            *self._target(RANKING_MSGPACK),
        )

    def write_station_map(self, ranked_stations: DataFrame) -> None:
        """Write the ranked stations as GeoJSON points."""
        features = ranked_stations.select(
            *_STATION_PROPERTIES_SCHEMA.names, "lon", "lat"
        )
        geojson.write_points(features, *self._target(STATION_MAP))

    def write_means(self, means: DataFrame) -> None:
        """Write the result of `mean_by_hour` as JSON, keyed by station."""
        key = _MEAN_SCHEMA.names[0]
        nested = nest_by_station(
            means.withColumnRenamed("short_name", key), key, _MEAN_SCHEMA.names
        )
        json_report.write_keyed(nested, key, *self._target(MEANS_JSON))

    def write_station_zones(self, station_zones: DataFrame) -> None:
        """Write the stations with their zones as GeoJSON points."""
        geojson.write_points(station_zones, *self._target(STATION_ZONES_MAP))

    def write_zones(self, zones: DataFrame) -> None:
        """Write the cleaned zones as GeoJSON polygons."""
        geojson.write_zones(zones, *self._target(ZONES_MAP))

    def read_profile_json(self) -> DataFrame:
        """Read the published JSON profile as `short_name` and `records` columns."""
        return json_report.read_keyed(
            self.spark, self.path(PROFILE_JSON), "short_name", PROFILE_SCHEMA
        )

    def read_station_map(self) -> DataFrame:
        """Read the ranked stations from the published GeoJSON."""
        return geojson.read_points(
            self.spark, self.path(STATION_MAP), _STATION_PROPERTIES_SCHEMA
        )

    def read_means(self) -> DataFrame:
        """Read the published mean ride counts, one row per record."""
        nested = json_report.read_keyed(
            self.spark, self.path(MEANS_JSON), "station", _MEAN_SCHEMA
        )
        return nested.select(inline("records"))

    def read_outputs(self) -> dict[str, DataFrame]:
        """Read the five main outputs, each flattened to one row per record or feature."""
        spark, path = self.spark, self.path
        nested_profile = msgpack_report.read_keyed(
            spark, path(PROFILE_MSGPACK), "short_name", PROFILE_SCHEMA
        )
        return {
            PROFILE_JSON: self.read_profile_json().select(inline("records")),
            PROFILE_MSGPACK: nested_profile.select(inline("records")),
            RANKING_JSON: json_report.read_records(
                spark, path(RANKING_JSON), _RANK_SCHEMA
            ),
            RANKING_MSGPACK: msgpack_report.read_records(
                spark, path(RANKING_MSGPACK), _RANK_SCHEMA
            ),
            STATION_MAP: self.read_station_map(),
        }

    def account(self) -> DataFrame:
        """Return each main output's record count (`records`) and sum of counts or ranks (`total`)."""

        def summarize_output(output_name: str, records: DataFrame) -> DataFrame:
            total = F.sum("counts" if "counts" in records.columns else "station_rank")
            return records.select(
                lit(output_name).alias("output_name"),
                count("*").alias("records"),
                coalesce(total, lit(0)).alias("total"),
            )

        return union_by_name(
            *[summarize_output(*item) for item in self.read_outputs().items()]
        )

    def _target(self, output_name: str) -> tuple[str, bool]:
        return self.path(output_name), self.single_documents
