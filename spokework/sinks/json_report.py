"""JSON reports, as JSON Lines part files or a single document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, from_json, struct
from pyspark.sql.types import ArrayType, MapType, StructType

from spokework.functions.values import to_json_with_nulls
from spokework.schemas import TEXT
from spokework.sinks.documents import Framing, write_document, write_part_files

_OBJECT_FRAMING = Framing(lambda _: b"{", b",", b"}")
_ARRAY_FRAMING = Framing(lambda _: b"[", b",", b"]")
_FAILFAST_OPTIONS = {"mode": "FAILFAST"}


def write_keyed(
    nested_df: DataFrame, key: str, path: str, single_document: bool = False
) -> None:
    """Write `records` keyed by `key`, as one `{"1500.10": [...]}` per line or a single object."""
    entries = nested_df.orderBy(key).select(
        to_json_with_nulls(create_map(key, "records")).alias("entry")
    )
    if single_document:
        write_document(
            entries.selectExpr("substring(entry, 2, length(entry) - 2)"),
            path,
            _OBJECT_FRAMING,
        )
    else:
        write_part_files(entries, path, "text")


def write_records(
    df: DataFrame, sort_cols: Sequence[Column], path: str, single_document: bool = False
) -> None:
    """Write rows sorted by `sort_cols`, as JSON Lines or a single JSON array."""
    entries = df.orderBy(*sort_cols).select(to_json_with_nulls(struct(*df.columns)))
    if single_document:
        write_document(entries, path, _ARRAY_FRAMING)
    else:
        write_part_files(entries, path, "text")


def read_keyed(
    spark: SparkSession, path: str, key: str, record_schema: StructType
) -> DataFrame:
    """Read `write_keyed` output in either layout into `key` and `records` columns."""
    entries = from_json(
        "value", MapType(TEXT, ArrayType(record_schema)), _FAILFAST_OPTIONS
    )
    return spark.read.text(path).select(explode(entries).alias(key, "records"))


def read_records(
    spark: SparkSession, path: str, record_schema: StructType
) -> DataFrame:
    """Read `write_records` output from part files or a single document."""
    return spark.read.schema(record_schema).options(**_FAILFAST_OPTIONS).json(path)
