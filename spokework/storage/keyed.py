"""A stored table with one row per key, updated by upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from spokework.storage.store import COMMIT, Commit, Store

_ROWS = "rows"
_CHANGED, _FULL = "changed", "full"


class KeyedTable:
    """A merge-on-read table: upserts write only incoming rows; reads take the latest row per key.

    After `compact_every` upserts the table is compacted into a full snapshot, which bounds both the
    directories read and the versions per key. Superseded directories are retained for at least
    another `compact_every` upserts so that in-flight reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self._store = Store(spark, root, keep=2 * compact_every)
        self._schema = schema
        self._keys = list(keys)
        self._compact_every = compact_every

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows from `df`, which must have one row per key. Idempotent."""
        df = df.select(*self._schema.names)
        live_commits = self._live_commits()
        should_compact = len(live_commits) >= self._compact_every
        with self._store.transaction(_FULL if should_compact else _CHANGED) as txn:
            if should_compact:
                incoming = df.withColumn(COMMIT, lit(txn.pending.name))
                df = self._newest(incoming.unionByName(self._versions(live_commits)))
            txn.write(_ROWS, df)

    def read(self) -> DataFrame:
        """Return the latest row per key. Filters on key columns push down to the Parquet scan."""
        return self._newest(self._versions(self._live_commits()))

    def _live_commits(self) -> list[Commit]:
        live_commits = []
        for commit in self._store.newest_first():
            live_commits.append(commit)
            if commit.label == _FULL:
                break
        return live_commits

    def _versions(self, commits: Sequence[Commit]) -> DataFrame:
        return self._store.read(_ROWS, self._schema, commits)

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_columns = [name for name in self._schema.names if name not in self._keys]
        latest = versions.groupBy(*self._keys).agg(
            max_by(struct(*value_columns), COMMIT).alias("row")
        )
        return latest.select(*self._keys, "row.*").select(*self._schema.names)
