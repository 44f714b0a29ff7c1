"""Read downloaded files into the `ride_archives`, `station_feeds` and `zone_files` schemas.

These readers let jobs run directly on a directory of ZIP, JSON and GeoJSON files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_millis, xxhash64

from spokework.sources.patterns import load_matching


def _read_downloads(spark: SparkSession, pattern: str) -> DataFrame:
    modified_utc = expr(
        "convert_timezone('UTC', CAST(modificationTime AS TIMESTAMP_NTZ))"
    )
    return load_matching(spark, spark.read.format("binaryFile"), pattern).select(
        xxhash64("path", "modificationTime", "length").alias("download_id"),
        # Filters on this column prune the file listing, so files for other months are not opened.
        "_metadata.file_name",
        unix_millis("modificationTime").alias("modified_millis"),
        modified_utc.alias("modified_at"),
        "content",
    )


def read_archive_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read ZIP files as deliveries with no declared size. A modified file is a new delivery."""
    return _read_downloads(spark, pattern).select(
        col("download_id").alias("delivery_id"),
        "file_name",
        col("modified_at").alias("landed_at"),
        lit(None).cast("long").alias("declared_bytes"),
        "content",
    )


def read_feed_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read station feed files as fetches, using the modification time as `fetched_at`."""
    return _read_downloads(spark, pattern).select(
        col("download_id").alias("fetch_id"),
        col("modified_at").alias("fetched_at"),
        col("content").cast("string").alias("body"),
    )


def read_zone_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read GeoJSON zone files, using the modification time as the `edition` number."""
    return _read_downloads(spark, pattern).select(
        col("modified_millis").alias("edition"),
        col("content").cast("string").alias("body"),
    )
