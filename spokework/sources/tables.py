"""Read input tables from a data directory, where each is stored as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokework.schemas import TABLE_SCHEMAS
from spokework.session import scan_wide_rows
from spokework.storage import files

# Tables that store an entire file in each row.
_DOCUMENT_TABLES = ("ride_archives", "ride_csvs", "station_feeds", "zone_files")


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return files.join(data_dir, f"{name}.parquet")


def configure_table_scan(
    spark: SparkSession, name: str, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Build a batch or streaming `scan` with a reader batch size suited to the input table."""
    return scan_wide_rows(spark, scan) if name in _DOCUMENT_TABLES else scan(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = table_path(data_dir, name)
    return configure_table_scan(
        spark,
        name,
        lambda session: session.read.schema(TABLE_SCHEMAS[name]).parquet(path),
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions for the cluster, before expensive per-row work.

    A scan that already has enough partitions, as any large one does, is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )
