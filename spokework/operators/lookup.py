"""Broadcast or salted lookup joins for large, skewed fact tables, chosen by lookup size."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from spokework.storage import files
from spokework.storage.scratch import new_scratch_path, save_and_measure

# Parquet can be far smaller than the hash table built from it, so cap the row count as well.
MAX_BROADCAST_ROWS = 2_000_000
# Keys that may account for this fraction of the rows are salted into SALTS buckets.
HOT_KEY_SHARE = 0.002
SALTS = 256
# Hot keys cannot be detected up front in a stream, so every key gets a few salt buckets.
STREAM_SALTS = 16

_SALT = "_salt"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its row count and broadcast eligibility."""

    rows: DataFrame
    row_count: int
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, path: str | None = None) -> Lookup:
        """Compute `rows` once and compare them with `spark.sql.autoBroadcastJoinThreshold`.

        They are stored in the new folder `path`, or else in the shared folder.
        """
        spark = rows.sparkSession
        path = path or new_scratch_path(spark, "lookup")
        materialized, metrics = save_and_measure(
            rows, path, rows_written=F.count(lit(1))
        )
        byte_limit = (
            spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        )
        count = metrics["rows_written"]
        is_small = (
            count <= MAX_BROADCAST_ROWS
            and files.get_size_bytes(spark, path) <= byte_limit
        )
        return cls(materialized, count, is_small)

    def select(self, *columns: Column | str) -> Lookup:
        """Project or alias columns so the lookup can be reused in another join."""
        return replace(self, rows=self.rows.select(*columns))

    def attach_to(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        where: Column | None = None,
    ) -> DataFrame:
        """Join `facts` to the lookup on the shared columns `keys` and an optional `where` condition.

        A small lookup is broadcast to avoid shuffling the facts. A large one uses a sort-merge
        join, with hot keys salted in the facts and their lookup rows replicated for each salt.
        """
        if self.is_small:
            return _join_lookup(facts, broadcast(self.rows), keys, how, where)
        cast_keys = [col(key).cast(self.rows.schema[key].dataType) for key in keys]
        num_salts = _salt_count_per_key(facts, xxhash64(*cast_keys))
        # Unlike a random salt, the partition id and row values are stable across task retries.
        hashable = [
            name for name, dtype in facts.dtypes if not re.search("map<|variant", dtype)
        ]
        row_hash = xxhash64(spark_partition_id(), *hashable)
        salted = facts.withColumn(_SALT, pmod(row_hash, num_salts).cast("int"))
        replicas = self.rows.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
        return _join_lookup(
            salted, replicas.hint("merge"), [*keys, _SALT], how, where
        ).drop(_SALT)


def _salt_count_per_key(facts: DataFrame, key: Column) -> Column:
    if facts.isStreaming:
        return lit(STREAM_SALTS)
    hot_keys = (
        facts.select(key.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    return when(key.isin(hot_keys), SALTS).otherwise(1)


def _join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return facts.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
