"""Validate deliveries of zipped trip files and read their records.

Spark has no ZIP reader, so decompression is the only step done in Python. It streams each member in
blocks of complete lines and leaves all parsing to the JVM. A task reads archives directly from the
input Arrow batch and buffers about a megabyte of decompressed data.
"""

from __future__ import annotations

import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from spokework.operators.lookup import Lookup
from spokework.schemas import LONG, TEXT, TIMESTAMP_NTZ, record
from spokework.sources.trip_csv import parse_blocks

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHECKED_DELIVERY_SCHEMA = record(
    delivery_id=LONG, file_name=TEXT, landed_at=TIMESTAMP_NTZ, damage=TEXT
)
MEMBER_SCHEMA = record(delivery_id=LONG, file_name=TEXT, member_name=TEXT)

_BLOCK_SCHEMA = record(MEMBER_SCHEMA, header=TEXT, first_line=LONG, text=TEXT)
_ARROW_BLOCK_SCHEMA = to_arrow_schema(_BLOCK_SCHEMA)
_BLOCK_BYTES = 1 << 19
# Keep batches small: each is copied several times on its way to the JVM, and workers retain memory.
_BATCH_BYTES = 1 << 19
_BATCH_ROWS = 1 << 10
# All exceptions `zipfile` raises for truncated, corrupt, encrypted or otherwise unreadable input.
_UNPACK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _open_archive(content: pa.BinaryScalar) -> zipfile.ZipFile:
    return zipfile.ZipFile(pa.BufferReader(content.as_buffer() or b""))


def _open_if_intact(content: pa.BinaryScalar) -> zipfile.ZipFile | None:
    """Return the archive if every member decompresses with a valid checksum, otherwise None."""
    try:
        archive = _open_archive(content)
        for member in archive.infolist():
            with archive.open(member) as stream:
                while stream.read(_BLOCK_BYTES):
                    pass
    except _UNPACK_ERRORS:
        return None
    return archive


def _list_trip_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [
        member
        for member in archive.infolist()
        if member.filename.endswith(".csv") and "/" not in member.filename
    ]


def _count_trip_members(contents: pa.Array) -> pa.Array:
    archives = (_open_if_intact(content) for content in contents)
    counts = [
        None if archive is None else len(_list_trip_members(archive))
        for archive in archives
    ]
    return pa.array(counts, pa.int32())


def _iter_blocks(
    content: pa.BinaryScalar, known_intact: bool
) -> Iterator[tuple[str, str, int, str]]:
    archive = _open_archive(content) if known_intact else _open_if_intact(content)
    for member in _list_trip_members(archive) if archive else ():
        with archive.open(member) as stream:
            header = stream.readline().removesuffix(b"\n").decode(errors="replace")
            first_line = 2
            while block := stream.read(_BLOCK_BYTES) + stream.readline():
                yield member.filename, header, first_line, block.decode(
                    errors="replace"
                )
                first_line += block.count(b"\n")


def _unpack_archives(
    batches: Iterator[pa.RecordBatch], known_intact: bool
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=_ARROW_BLOCK_SCHEMA)

    buffer, buffer_size = [], 0
    for batch in batches:
        for delivery_id, file_name, content in zip(*batch.columns):
            for block in _iter_blocks(content, known_intact):
                buffer.append((delivery_id.as_py(), file_name.as_py(), *block))
                buffer_size += sum(
                    len(value) for value in buffer[-1] if isinstance(value, str)
                )
                if buffer_size >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                    yield to_record_batch(buffer)
                    buffer, buffer_size = [], 0
    if buffer:
        yield to_record_batch(buffer)


def _matches_declared_size() -> Column:
    return expr("coalesce(declared_bytes, 0) IN (0, octet_length(content))")


def check_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add `trip_members` and `damage`: 'size_mismatch', 'corrupt', or null if intact."""
    # Nondeterministic so a filter on `damage` does not duplicate the UDF and add a worker per task.
    count_members = arrow_udf(_count_trip_members, "int").asNondeterministic()
    size_matches = _matches_declared_size()
    with_counts = deliveries.withColumns(
        {
            "right_size": size_matches,
            "trip_members": count_members(when(size_matches, col("content"))),
        }
    )
    damage = when(~col("right_size"), "size_mismatch").when(
        isnull("trip_members"), "corrupt"
    )
    return with_counts.withColumn("damage", damage).drop("right_size")


def damaged_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that `read_records` skips, with the reason in `damage`."""
    return (
        check_deliveries(deliveries)
        .select(*CHECKED_DELIVERY_SCHEMA.names)
        .where("damage IS NOT NULL")
    )


def read_records(deliveries: DataFrame, known_intact: bool = False) -> DataFrame:
    """Read valid and invalid records from intact deliveries, with the `MEMBER_SCHEMA` columns.

    Damaged deliveries are skipped, which takes an extra pass per archive unless `known_intact` is set.
    """
    contents = deliveries.where(_matches_declared_size()).select(
        "delivery_id", "file_name", "content"
    )
    blocks = contents.mapInArrow(
        partial(_unpack_archives, known_intact=known_intact), _BLOCK_SCHEMA
    )
    return parse_blocks(blocks, MEMBER_SCHEMA.names)


def read_intact_records(deliveries: DataFrame, damaged: Lookup) -> DataFrame:
    """Read records from deliveries not listed in `damaged`, without revalidating the archives."""
    intact = damaged.select("delivery_id").attach_to(
        deliveries, ["delivery_id"], "anti"
    )
    return read_records(intact, known_intact=True)


def arrival_order() -> Column:
    """Return the sort key that orders deliveries from earliest to latest."""
    return F.struct("landed_at", "delivery_id")


def deduplicate_by_file_name(
    checked_deliveries: DataFrame, keep_latest: bool = False
) -> DataFrame:
    """Return the earliest intact delivery per file name, or the latest if `keep_latest` is set."""
    agg_func = F.max if keep_latest else F.min
    intact = checked_deliveries.where("damage IS NULL")
    deduplicated = intact.groupBy("file_name").agg(
        agg_func(arrival_order()).alias("chosen")
    )
    return deduplicated.select("file_name", "chosen.*")


def build_validation_report(
    checked_deliveries: DataFrame, records: DataFrame
) -> DataFrame:
    """Report the status and record counts of each delivery from `describe_deliveries`.

    An intact delivery is 'new' if it is the first with its file name, a 'repeat' if its content
    matches that first delivery, and 'revised' otherwise.
    """
    first_deliveries = (
        checked_deliveries.where("damage IS NULL")
        .groupBy("file_name")
        .agg(min_by(F.struct("delivery_id", "digest"), arrival_order()).alias("first"))
    )
    record_counts = records.groupBy("delivery_id").agg(
        count_if(isnull("reason")).alias("good_records"),
        count("reason").alias("bad_records"),
    )
    intact_status = (
        when(col("delivery_id") == col("first.delivery_id"), "new")
        .when(col("digest") == col("first.digest"), "repeat")
        .otherwise("revised")
    )
    count_columns = [
        when(isnull("damage"), coalesce(name, lit(0))).alias(name)
        for name in ("good_records", "bad_records")
    ]
    return (
        checked_deliveries.join(first_deliveries, "file_name", "left")
        .join(record_counts, "delivery_id", "left")
        .select(
            "delivery_id",
            "file_name",
            "actual_bytes",
            coalesce("damage", intact_status).alias("status"),
            "trip_members",
            *count_columns,
        )
    )


def describe_deliveries(deliveries: DataFrame) -> DataFrame:
    """Validate deliveries and replace their content with its size and SHA-256 digest."""
    return check_deliveries(deliveries).select(
        *CHECKED_DELIVERY_SCHEMA.names,
        "trip_members",
        octet_length("content").cast("long").alias("actual_bytes"),
        sha2("content", 256).alias("digest"),
    )
