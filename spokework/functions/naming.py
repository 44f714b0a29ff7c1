"""Normalise column names, and parse the feed and month from trip file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    substring_index,
    when,
)

# Runs of these characters become one underscore in a cleaned name.
_SEPARATORS = r"[ ./_-]+"

# The file name prefix that precedes YYYYMM for each feed.
FEED_PREFIXES = {"main": "", "jc": "JC-"}


def clean_name(name: str) -> str:
    """Normalise a name, e.g. `Start Station ID` to `start_station_id`. Idempotent."""
    return re.sub(_SEPARATORS, "_", name.lower())


def cleaned(name: Column) -> Column:
    """Apply the `clean_name` rules to column values, e.g. CSV headers or GeoJSON property names."""
    return regexp_replace(lower(name), _SEPARATORS, "_")


def has_duplicates(names: Column) -> Column:
    """Return whether an array contains duplicate names."""
    return size(array_distinct(names)) < size(names)


def file_month(path: Column | str) -> Column:
    """Extract the leading YYYYMM from a trip file name, after any feed prefix; null if absent."""
    prefixes = "|".join(map(re.escape, FEED_PREFIXES.values()))
    month = regexp_extract(
        substring_index(path, "/", -1), rf"^(?:{prefixes})(\d{{6}})", 1
    )
    return nullif(month, lit(""))


def feed_from_path(path: Column | str) -> Column:
    """Return the feed that published a trip file."""
    is_jc = substring_index(path, "/", -1).startswith(FEED_PREFIXES["jc"])
    return when(is_jc, "jc").otherwise("main")
