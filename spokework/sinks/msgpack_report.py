"""MessagePack reports, as a Parquet table with one `payload` per entry or a single document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, inline, struct
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from spokework import schemas
from spokework.functions.msgpack import ARRAY, MAP, header_bytes, to_msgpack
from spokework.schemas import TEXT
from spokework.sinks.documents import Framing, write_document, write_part_files
from spokework.sources.msgpack import from_msgpack
from spokework.storage import files

_MAP_FRAMING = Framing(lambda entry_count: header_bytes(entry_count, MAP))
_ARRAY_FRAMING = Framing(lambda entry_count: header_bytes(entry_count, ARRAY))


def write_keyed(
    nested_df: DataFrame, key: str, path: str, single_document: bool = False
) -> None:
    """Serialize each row's `records` and write `key` and `payload` columns, or a single map."""
    payload = to_msgpack(col("records"), nested_df.schema["records"].dataType)
    if single_document:
        entries = nested_df.orderBy(key).select(
            concat(to_msgpack(col(key), TEXT), payload)
        )
        write_document(entries, path, _MAP_FRAMING)
    else:
        write_part_files(
            nested_df.select(key, payload.alias("payload")), path, "parquet"
        )


def write_records(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[Column],
    path: str,
    single_document: bool = False,
) -> None:
    """Write rows sorted by `sort_cols`, as `keys` and `payload` columns or a single array."""
    sorted_df = df.orderBy(*sort_cols)
    payload = to_msgpack(struct(*df.columns), df.schema)
    if single_document:
        write_document(sorted_df.select(payload), path, _ARRAY_FRAMING)
    else:
        write_part_files(
            sorted_df.select(*keys, payload.alias("payload")), path, "parquet"
        )


def read_payloads(spark: SparkSession, path: str, *keys: str) -> DataFrame:
    """Read the string `keys` columns and raw `payload` from a report written as part files."""
    schema = schemas.record(**dict.fromkeys(keys, TEXT), payload=BinaryType())
    return spark.read.schema(schema).parquet(path)


def _read_document(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("content").alias("payload"))
    )


def read_keyed(
    spark: SparkSession, path: str, key: str, record_schema: StructType
) -> DataFrame:
    """Read `write_keyed` output in either layout into `key` and `records` columns."""
    if files.is_folder(spark, path):
        records = from_msgpack("payload", ArrayType(record_schema))
        return read_payloads(spark, path, key).select(key, records.alias("records"))
    entries = from_msgpack("payload", MapType(TEXT, ArrayType(record_schema)))
    return _read_document(spark, path).select(explode(entries).alias(key, "records"))


def read_records(
    spark: SparkSession, path: str, record_schema: StructType
) -> DataFrame:
    """Read `write_records` output from part files or a single document."""
    read_fn = read_payloads if files.is_folder(spark, path) else _read_document
    return read_fn(spark, path).select(
        inline(from_msgpack("payload", ArrayType(record_schema)))
    )
