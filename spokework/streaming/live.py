"""Base classes for live tables: starting queries, processing backlogs and storing aggregates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spokework.session import use_default_settings, with_settings
from spokework.storage import files
from spokework.storage.keyed import KeyedTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_STATE_PARTITIONS = 8
_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(ABC):
    """A table stored under `root` alongside the checkpoint of the streaming query that writes it.

    `state_partitions` cannot change after the first start, so size it for the expected state
    growth. It defaults to the session's shuffle partitions if set, otherwise to one per core.
    """

    # State that grows with time or ride volume is stored on disk in RocksDB instead of on the heap.
    state_grows: ClassVar[bool] = False

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.state_partitions = state_partitions
        self.table_path = files.join(root, "table")
        self.checkpoint_path = files.join(root, "checkpoint")

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, using `trigger_interval` (e.g. '1 minute') or availableNow."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(stream_df).option(
            "checkpointLocation", self.checkpoint_path
        )
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with with_settings(self.spark, overrides), use_default_settings(
            self.spark, self.settings()
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def settings(self) -> Mapping[str, str]:
        """Return the query's default settings, applied unless the session already sets them.

        Every state partition writes files in every micro-batch, and Spark cannot coalesce them as
        it does in a batch job, so the partition count follows the core count.
        """
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
        )
        return {
            _SHUFFLE_PARTITIONS_KEY: str(num_partitions),
            **(_ROCKSDB_CONFIG if self.state_grows else {}),
        }

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that populates the table."""


class LiveAggregate(LiveTable):
    """A streaming aggregation whose updated groups are upserted after each micro-batch.

    The stream emits totals rather than deltas, so replaying a batch is idempotent.
    """

    schema: ClassVar[StructType]
    keys: ClassVar[Sequence[str]]

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ):
        super().__init__(spark, root, state_partitions)
        self._table = KeyedTable(spark, self.table_path, self.schema, self.keys)

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Build the stateful aggregation, which keeps one state row per group."""

    def _rows(self, updates_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for the groups updated in a micro-batch."""
        return updates_df

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self._aggregate(stream_df).writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda updates_df, _: self._table.upsert(self._rows(updates_df))
        )
