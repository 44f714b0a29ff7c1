"""Exactly-once streaming ingestion of trips into append-only tables."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter

from spokework.plans.ingest import read_stored_records, write_records
from spokework.schemas import DOUBLE, RIDE_SCHEMA, RIDE_COLUMNS, TEXT, record
from spokework.sources.trip_folder import parse_text_lines
from spokework.storage.quarantine import ValidationResult, split_by_verdict
from spokework.storage.store import Store
from spokework.streaming.live import LiveTable

# Pickle the mapInArrow function by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LandedTrips(LiveTable):
    """Trip records ingested from a `stream_folder` source, partitioned by feed and file month."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._store = Store(spark, self.table_path)

    def settings(self) -> Mapping[str, str]:
        """Cap file listing parallelism, since Spark would otherwise launch one task per file."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)
        }

    def tables(self) -> ValidationResult:
        """Return the valid rides and the quarantined records."""
        return split_by_verdict(self._records())

    def read(self) -> DataFrame:
        """Return ingestion statistics for each file with at least one record."""
        return (
            self._records()
            .groupBy("file_path")
            .agg(
                count_if(isnull("reason")).alias("rides"),
                count("reason").alias("quarantined"),
                F.min("started_at").alias("first_start"),
                F.max("started_at").alias("last_start"),
            )
        )

    def _records(self) -> DataFrame:
        return read_stored_records(self._store, record(file_path=TEXT))

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._append)

    def _append(self, lines_df: DataFrame, batch_id: int) -> None:
        # Spark only replays the last batch, so checking the latest commit makes this idempotent.
        label = f"batch{batch_id}"
        latest_commit = self._store.latest()
        if latest_commit and latest_commit.label == label:
            return
        with self._store.transaction(label) as change:
            write_records(change, parse_text_lines(lines_df), "file_path")


class DistinctRides(LiveTable):
    """Deduplicated rides, however late a duplicate arrives. A corrected ride is a distinct row.

    The state must cover every ride ever seen, so it holds only a SHA-256 digest per ride and is
    stored on disk in RocksDB.
    """

    state_grows = True

    def read(self) -> DataFrame:
        return self.spark.read.schema(RIDE_SCHEMA).parquet(self.table_path)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        hashed_df = stream_df.select(*RIDE_COLUMNS, _ride_digest().alias("digest"))
        locally_deduped_df = hashed_df.mapInArrow(
            _drop_local_duplicates, hashed_df.schema
        )
        writer = (
            locally_deduped_df.dropDuplicates(["digest"]).drop("digest").writeStream
        )
        return writer.format("parquet").option("path", self.table_path)


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch up front, since streaming deduplication shuffles every row."""
    for batch in batches:
        digests = batch.column("digest")
        yield batch.take(pc.index_in(digests.unique(), digests))


def _ride_digest() -> Column:
    # Adding zero normalizes -0.0 to 0.0, so these equal values get the same hash.
    normalized_cols = [
        (col(field.name) + 0.0 if field.dataType == DOUBLE else col(field.name)).alias(
            str(i)
        )
        for i, field in enumerate(RIDE_SCHEMA)
    ]
    ride_json = to_json(
        struct(*normalized_cols), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return unhex(sha2(ride_json, 256))
