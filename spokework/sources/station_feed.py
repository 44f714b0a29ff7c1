"""Parse station feed fetches: JSON documents with a station list at `data.stations`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from spokework.functions.values import compute_once
from spokework.schemas import STATION_SCHEMA, TEXT, record
from spokework.session import scan_wide_rows
from spokework.storage.scratch import new_scratch_path

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Number of recent fetches `get_latest_stations` tries before falling back to parsing all fetches.
_RECENT_FETCH_COUNT = 8


def fetch_sort_key() -> Column:
    """Return the sort key that orders fetches from earliest to latest."""
    return struct("fetched_at", "fetch_id")


def parse_fetches(fetches: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace `body` with `stations`, null unless the body is valid JSON with a non-empty list."""
    station_schema = StructType([STATION_SCHEMA[name] for name in fields])
    document_schema = record(data=record(stations=ArrayType(station_schema)), seal=TEXT)
    # `from_json` ignores trailing content and may partially parse truncated JSON. Wrap the body in an
    # array with a sentinel (`seal`), which is the second element only after exactly one complete
    # document. The sentinel is the body's own hash, so the body cannot spoof it.
    envelope_schema = record(documents=ArrayType(document_schema))
    sentinel = F.hex(xxhash64("body"))
    envelope_json = concat(
        lit('{"documents":['), "body", lit(',{"seal":"'), "seal", lit('"}]}')
    )
    parsed_fetches = fetches.withColumn("seal", sentinel).select(
        "fetch_id",
        "fetched_at",
        "seal",
        compute_once(
            from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)
        ).alias("envelope"),
    )
    stations = get("envelope.documents", 0)["data"]["stations"]
    is_complete = get("envelope.documents", 1)["seal"] == col("seal")
    return parsed_fetches.select(
        "fetch_id",
        "fetched_at",
        when(is_complete & (size(stations) > 0), stations).alias("stations"),
    )


def materialize_parsed_fetches(parsed_fetches: DataFrame) -> DataFrame:
    """Materialize parsed fetches in shared scratch storage so consumers do not reparse them."""
    scratch_path = new_scratch_path(parsed_fetches.sparkSession, "fetches")
    parsed_fetches.write.parquet(scratch_path)
    return scan_wide_rows(
        parsed_fetches.sparkSession,
        lambda session: session.read.schema(parsed_fetches.schema).parquet(
            scratch_path
        ),
    )


def get_valid_fetches(
    fetches: DataFrame, fields: Sequence[str] = tuple(STATION_SCHEMA.names)
) -> DataFrame:
    """Return one row per valid fetch, with a `stations` array containing the requested `fields`."""
    return parse_fetches(fetches, fields).filter("stations IS NOT NULL")


def get_invalid_fetches(parsed_fetches: DataFrame) -> DataFrame:
    """Return fetches with a missing body, truncated JSON, an error page or an empty station list."""
    return parsed_fetches.filter("stations IS NULL").drop("stations")


def explode_stations(parsed_fetches: DataFrame) -> DataFrame:
    """Explode each parsed fetch into one row per station."""
    return parsed_fetches.select("fetch_id", "fetched_at", inline("stations"))


def parse_feed_entries(
    fetches: DataFrame, fields: Sequence[str] = tuple(STATION_SCHEMA.names)
) -> DataFrame:
    """Parse each valid fetch into one row per station. Also supports streaming DataFrames."""
    return explode_stations(parse_fetches(fetches, fields))


def get_latest_stations(fetches: DataFrame) -> DataFrame:
    """Return the stations from the latest valid fetch.

    It is almost always among the most recent fetches, so older ones are parsed only as a fallback.
    """
    sorted_fetches = fetches.select("fetch_id", "fetched_at").orderBy(
        fetch_sort_key().desc()
    )
    recent_ids = [row.fetch_id for row in sorted_fetches.take(_RECENT_FETCH_COUNT)]
    for candidates in (fetches.filter(col("fetch_id").isin(recent_ids)), fetches):
        valid_fetches = get_valid_fetches(candidates, ["station_id"])
        latest_id = valid_fetches.agg(max_by("fetch_id", fetch_sort_key())).first()[0]
        if latest_id is not None:
            return parse_feed_entries(
                fetches.filter(col("fetch_id") == latest_id)
            ).select(*STATION_SCHEMA.names)
    raise ValueError("no fetch of the station feed is readable")
